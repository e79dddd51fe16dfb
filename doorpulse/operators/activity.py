"""A common schema for readings and incidents that can be aggregated per door over any time range.

An activity row represents either a single event or an aggregate of events. Spark prunes the measures
that a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorpulse.functions.sql import exprs
from doorpulse.operators.frames import union_all
from doorpulse.operators.telemetry import filter_valid_events

EVENT_KEY = ("door_id", "event_time")

# Door attributes on each reading. Group by these to keep them: aggregating strings forces a sort-based aggregation.
CATEGORY_COLUMNS = ("door_type", "usage_scenario")

# Measure name -> (expression for a single reading, aggregate function used to merge it).
MEASURES = {
    "readings": ("1L", "sum"),
    "incidents": ("0L", "sum"),
    "last_reading_time": ("event_time", "max"),
    "temp_count": ("bigint(motor_temperature IS NOT NULL)", "sum"),
    "temp_sum": ("motor_temperature", "sum"),
    "temp_max": ("motor_temperature", "max"),
    "torque_count": ("bigint(motor_torque IS NOT NULL)", "sum"),
    "torque_sum": ("motor_torque", "sum"),
    "torque_max": ("motor_torque", "max"),
    "emergency_stops": ("IF(emergency_stop_activated, 1L, 0L)", "sum"),
    "photocell_blocks": ("IF(safety_photocell_blocked, 1L, 0L)", "sum"),
}

MEASURE_MERGE_EXPRS = tuple(
    f"{agg_func}({name}) AS {name}" for name, (_, agg_func) in MEASURES.items()
)
TORQUE_MEAN = "try_divide(torque_sum, torque_count)"

# Door condition metrics for a time range, derived from the aggregated measures.
CONDITION_METRICS = {
    "motor_temp_mean": "try_divide(temp_sum, temp_count)",
    "motor_temp_max": "temp_max",
    "motor_torque_mean": TORQUE_MEAN,
    "motor_torque_max": "torque_max",
    "emergency_stops_count": "coalesce(emergency_stops, 0)",
    "photocell_blocks_count": "coalesce(photocell_blocks, 0)",
}
CONDITION_COLUMNS = tuple(
    f"{expr} AS {name}" for name, expr in CONDITION_METRICS.items()
)


def to_activity(readings: DataFrame, incidents: DataFrame | None = None) -> DataFrame:
    """Return one activity row per reading, plus one per incident with a non-null door ID and event time."""
    activity = readings.selectExpr(
        *EVENT_KEY,
        *CATEGORY_COLUMNS,
        *(f"{expr} AS {name}" for name, (expr, _) in MEASURES.items()),
    )
    if incidents is None:
        return activity
    return union_all(
        [
            activity,
            filter_valid_events(incidents).selectExpr(
                *EVENT_KEY, "0L AS readings", "1L AS incidents"
            ),
        ]
    )


def merge_activity(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate activity measures to one row per group."""
    return activity.groupBy(*group_cols).agg(*exprs(*MEASURE_MERGE_EXPRS))
