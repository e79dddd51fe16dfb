"""Telemetry jobs: the unified log table, daily aggregates and approximate statistics for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from doorpulse.functions.sql import exprs
from doorpulse.functions.temporal import week_start
from doorpulse.operators.quality import validate_row_count
from doorpulse.operators.telemetry import HAS_DOOR_AND_TIME, union_logs, to_readings
from doorpulse.operators.usage import DOOR_DAY_KEY, aggregate_door_days
from doorpulse.reporting import log
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Warehouse

TELEMETRY = "telemetry"
TELEMETRY_COLUMNS = (
    "log_name",
    "event_date",
    "door_id",
    "event_time",
    "motor_command",
    "cycle_counter",
    "motor_torque",
    "motor_temperature",
    "motor_current",
    "vibration_level",
    "emergency_stop_activated",
    "sensor_activated",
)
MEASURED_COLUMNS = ("motor_temperature", "motor_torque", "vibration_level")

# Sketch sizes. Errors are about 0.8% for distinct counts, 0.05% for quantile ranks and 3% for heavy-hitter counts.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 2_000
TRACKED_ITEMS_PER_HEAVY_HITTER = 100

# Pre-merge the per-task top-k sketches into this many groups to avoid merging them all in a single task.
MERGE_GROUPS = 512


def unified_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all readings to one table partitioned by date, and validate its row count."""
    logs = Tables(spark, data_dir).logs()
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(
        TELEMETRY,
        to_readings(logs).selectExpr(*TELEMETRY_COLUMNS),
        partition_by=["event_date"],
    )
    stored_df = warehouse.read(TELEMETRY)
    total_count, dropped_count = (
        union_logs(logs)
        .selectExpr("count(*)", f"count_if(NOT ({HAS_DOOR_AND_TIME}))")
        .first()
    )
    validate_row_count(TELEMETRY, total_count - dropped_count, stored_df.count())
    log.info(
        "Telemetry: stored %d of %d rows; %d have no door or time",
        total_count - dropped_count,
        total_count,
        dropped_count,
    )
    return stored_df


def daily_door_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings, opening cycles, peak counter, sensor activity, stops and temperature per door and day."""
    return aggregate_door_days(to_readings(Tables(spark, data_dir).logs())).selectExpr(
        *DOOR_DAY_KEY,
        "readings",
        "open_cycles",
        "counter_cycles",
        "active_readings",
        "emergency_stops",
        "try_divide(temp_sum, temp_count) AS avg_motor_temp",
        "temp_max AS max_motor_temp",
    )


def approx_active_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active doors per day, per week and overall with HyperLogLog.

    Only one sketch per day and task is shuffled; weekly and overall counts come from unions of the daily sketches.
    """
    daily_sketches = (
        to_readings(Tables(spark, data_dir).logs())
        .groupBy("event_date")
        .agg(
            *exprs(
                "count(*) AS readings",
                f"hll_sketch_agg(xxhash64(door_id), {HLL_LG_CONFIG_K}) AS doors",
            )
        )
    )
    periods_expr = (
        f"map('day', event_date, 'week', {week_start('event_date')}, 'all', NULL)"
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode({periods_expr}) AS (period_kind, period)"
        )
        .groupBy("period_kind", "period")
        .agg(
            *exprs(
                "coalesce(period, min(event_date)) AS period_start",
                "sum(readings) AS readings",
                "hll_sketch_estimate(hll_union_agg(doors)) AS active_doors",
            )
        )
        .drop("period")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p90 and p99 of temperature, torque and vibration for imputation and alert thresholds."""
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS value_count,
                   percentile_approx({name}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p)"""
        for name in MEASURED_COLUMNS
    )
    return (
        to_readings(Tables(spark, data_dir).logs())
        .groupBy("log_name", "event_date")
        .agg(expr(f"array({stats_sql}) AS figures"))
        .selectExpr("log_name", "event_date", "inline(figures)")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def approx_chattering_doors(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter doors that send at least ``share`` of a log's readings, in one pass with bounded memory.

    The threshold is 25% below ``share`` so that sketch error does not cause false negatives.
    """
    threshold = 0.75 * share
    max_items_tracked = round(TRACKED_ITEMS_PER_HEAVY_HITTER / share)
    top_k_expr = f"approx_top_k_estimate(doors, {int(2 / threshold)})"
    return (
        to_readings(Tables(spark, data_dir).logs())
        .selectExpr(
            "log_name",
            "door_id",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .groupBy("log_name", "merge_group")
        .agg(
            *exprs(
                "count(*) AS readings",
                f"approx_top_k_accumulate(door_id, {max_items_tracked}) AS doors",
            )
        )
        .groupBy("log_name")
        .agg(
            *exprs(
                "sum(readings) AS log_readings",
                f"approx_top_k_combine(doors, {max_items_tracked}) AS doors",
            )
        )
        .selectExpr(
            "log_name",
            f"inline({top_k_expr}) AS (door_id, estimated_readings)",
            "log_readings",
        )
        .filter(f"estimated_readings >= {threshold} * log_readings")
    )
