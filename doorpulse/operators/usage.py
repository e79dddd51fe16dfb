"""Door usage aggregations: readings roll up to door days, then to totals, from which metrics are derived.

Totals are mergeable aggregates, so the batch, weekly, incremental and streaming jobs all share this
code. Readings are partially aggregated before the shuffle, which limits skew from high-volume doors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorpulse.functions.rounding import to_decimal
from doorpulse.functions.sql import exprs, literal, literals
from doorpulse.functions.temporal import week_start
from doorpulse.functions.text import equals_ignore_case
from doorpulse.schemas import LOGS

DOOR_KEY = ("door_id",)
DOOR_DAY_KEY = ("door_id", "event_date")
DOOR_WEEK_KEY = ("door_id", "week_start")

_TEMP_STD = "IF(temp_count > 1, sqrt(temp_spread / (temp_count - 1)), NULL)"

# Maps each door behavior metric to its stored data type and SQL expression.
BEHAVIOR_METRICS = {
    "avg_cycles_per_day": ("decimal(8,1)", "open_cycles / active_days"),
    "peak_usage_cycles": ("decimal(8,1)", "peak_open_cycles"),
    "avg_motor_temp": ("decimal(5,1)", "try_divide(temp_sum, temp_count)"),
    "temp_variability": ("decimal(5,2)", _TEMP_STD),
    "sensor_activation_rate": ("decimal(5,3)", "active_readings / readings"),
}
BEHAVIOR_TOTALS = (
    "readings",
    "active_readings",
    "active_days",
    "open_cycles",
    "peak_open_cycles",
    "temp_count",
    "temp_sum",
    "temp_spread",
)

# Anomaly detection takes cycles from the controller's counter, not from the logged commands.
ANOMALY_METRICS = {
    "avg_cycles_per_day": "try_divide(counter_sum, counted_days)",
    "peak_cycles": "peak_counter",
    "avg_motor_temp": "try_divide(temp_sum, temp_count)",
    "temp_std": f"coalesce({_TEMP_STD}, 0)",
    "avg_vibration": "try_divide(vibration_sum, vibration_count)",
    "sensor_activation_rate": "active_readings / readings",
}

_SUM_COLUMNS = (
    "readings",
    "active_readings",
    "open_cycles",
    "temp_count",
    "temp_sum",
    "vibration_count",
    "vibration_sum",
)
_DAILY_SUM_COLUMNS = ("active_days", "counted_days", "counter_sum")
_MAX_AGG_COLUMNS = ("peak_open_cycles", "peak_counter", "last_upload_date")


def aggregate_door_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per door and calendar day. Spark prunes aggregates unused downstream."""
    return readings.groupBy(*DOOR_DAY_KEY).agg(
        *exprs(
            "count(*) AS readings",
            f"count_if({equals_ignore_case('motor_command', 'open')}) AS open_cycles",
            "max(cycle_counter) AS counter_cycles",
            "sum(sensor_activated) AS active_readings",
            "count_if(emergency_stop_activated) AS emergency_stops",
            "count(motor_temperature) AS temp_count",
            "sum(motor_temperature) AS temp_sum",
            "var_pop(motor_temperature) * count(motor_temperature) AS temp_spread",
            "max(motor_temperature) AS temp_max",
            "count(vibration_level) AS vibration_count",
            "sum(vibration_level) AS vibration_sum",
            "max(upload_date) AS last_upload_date",
            f"bit_or(shiftleft(1, int(array_position(array({literals(LOGS)}), log_name)))) AS log_bits",
        )
    )


def compute_daily_deltas(
    door_days: DataFrame, existing_days: DataFrame | None = None
) -> DataFrame:
    """Compute each door day's contribution to that door's totals.

    ``existing_days`` holds the ``open_cycles`` and ``counter_cycles`` of days already included in the
    totals. Late-arriving readings for such a day update its aggregates without counting the day twice.
    """
    if existing_days is None:
        door_days = door_days.selectExpr(
            "*", "bigint(NULL) AS known_open", "int(NULL) AS known_counter"
        )
    else:
        existing_cycles = existing_days.groupBy(*DOOR_DAY_KEY).agg(
            *exprs(
                "sum(open_cycles) AS known_open", "max(counter_cycles) AS known_counter"
            )
        )
        door_days = door_days.join(existing_cycles, list(DOOR_DAY_KEY), "left")
    return door_days.selectExpr(
        *DOOR_DAY_KEY,
        *_SUM_COLUMNS,
        "temp_spread",
        "int(known_open IS NULL) AS active_days",
        "int(known_counter IS NULL AND counter_cycles IS NOT NULL) AS counted_days",
        "bigint(greatest(counter_cycles, known_counter)) - coalesce(known_counter, 0) AS counter_sum",
        "open_cycles + coalesce(known_open, 0) AS peak_open_cycles",
        "counter_cycles AS peak_counter",
        "last_upload_date",
        "log_bits",
    )


def merge_totals(partial_totals: DataFrame, key: Sequence[str] = DOOR_KEY) -> DataFrame:
    """Merge partial totals by key. Expects at most one row per key and calendar day.

    ``temp_spread`` is the sum of squared deviations. It is merged using each partial mean's offset
    from the overall mean, which avoids the precision loss of a naive sum of squares.
    """
    window_clause = f"OVER (PARTITION BY {', '.join(key)})"
    offset_expr = f"try_divide(temp_sum, temp_count) - try_divide(sum(temp_sum) {window_clause}, sum(temp_count) {window_clause})"
    return (
        partial_totals.withColumn("temp_offset", expr(offset_expr))
        .groupBy(*key)
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in (*_SUM_COLUMNS, *_DAILY_SUM_COLUMNS)
                ),
                *(f"max({name}) AS {name}" for name in _MAX_AGG_COLUMNS),
                "sum(temp_spread + temp_count * temp_offset * temp_offset) AS temp_spread",
                "bit_or(log_bits) AS log_bits",
            )
        )
    )


def compute_door_totals(readings: DataFrame) -> DataFrame:
    """Compute totals per door in a single scan of the readings."""
    return merge_totals(compute_daily_deltas(aggregate_door_days(readings)))


def compute_weekly_totals(readings: DataFrame, first_week: date) -> DataFrame:
    """Compute totals per door and week, Monday (``week_start``) to Sunday, from ``first_week`` onward."""
    if first_week.weekday():
        raise ValueError(f"weeks start on a Monday, and {first_week} isn't one")
    start_time = literal(datetime.combine(first_week, time()))
    daily_deltas = compute_daily_deltas(
        aggregate_door_days(readings.filter(f"event_time >= {start_time}"))
    )
    return merge_totals(
        daily_deltas.withColumn("week_start", expr(week_start("event_date"))),
        DOOR_WEEK_KEY,
    )


def compute_behavior_metrics(
    totals: DataFrame, keep: Sequence[str] = DOOR_KEY
) -> DataFrame:
    """Compute the five behavior metrics, rounded to their stored data types."""
    metric_exprs = (
        f"{to_decimal(formula, dtype)} AS {name}"
        for name, (dtype, formula) in BEHAVIOR_METRICS.items()
    )
    return totals.selectExpr(*keep, *metric_exprs)


def compute_anomaly_metrics(
    totals: DataFrame, keep: Sequence[str] = DOOR_KEY
) -> DataFrame:
    """Compute the six anomaly detection features, without rounding."""
    return totals.selectExpr(
        *keep, *(f"{formula} AS {name}" for name, formula in ANOMALY_METRICS.items())
    )


def build_behavior_table(totals: DataFrame, registry: DataFrame) -> DataFrame:
    """Return behavior metrics enriched with ``environment`` and ``door_type`` (null for unregistered doors)."""
    door_attributes = registry.selectExpr(
        "door_id", "installation_environment AS environment", "door_type"
    )
    return compute_behavior_metrics(totals).join(door_attributes, "door_id", "left")
