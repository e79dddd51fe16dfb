"""Streaming jobs that update tables as telemetry arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from doorpulse.functions.sql import exprs, literal, literals
from doorpulse.functions.temporal import time_bucket
from doorpulse.operators.cleaning import filter_valid_rows, get_quarantined_rows
from doorpulse.operators.frames import union_all
from doorpulse.operators.intervals import find_span_gaps, merge_spans
from doorpulse.operators.snapshots import LOOKBACK
from doorpulse.operators.telemetry import to_readings
from doorpulse.operators.usage import (
    DOOR_KEY,
    DOOR_DAY_KEY,
    build_behavior_table,
    aggregate_door_days,
)
from doorpulse.plans.behavior import BEHAVIOR
from doorpulse.plans.deliveries import QUARANTINE, checked_lines
from doorpulse.plans.incremental import update_running_totals
from doorpulse.schemas import LANDING, LOGS, REGISTRY, TABLES
from doorpulse.session import materialize, run_concurrently
from doorpulse.sources.warehouse import Progress, Warehouse, by_day
from doorpulse.streaming.runtime import Streams, replay

DAILY_CYCLES = "daily_cycles"
LOOKBACK_FEATURES = "lookback_features"
SILENCE_GAPS = "silence_gaps"
ACTIVE_SPANS = "active_spans"
SLIDE_DURATION = timedelta(hours=12)


def start_telemetry_ingest(streams: Streams) -> StreamingQuery:
    """Clean and cast incoming CSV lines, appending valid rows to the three log tables and quarantining the rest."""

    def process_batch(lines_df: DataFrame, progress: Progress) -> None:
        def ingest_log(name: str) -> DataFrame:
            checked_df = materialize(checked_lines(lines_df, name))
            valid_df = filter_valid_rows(checked_df).select(
                *TABLES[name].columns, "upload_date", "file_name"
            )
            streams.warehouse.append(name, valid_df, progress=progress)
            return get_quarantined_rows(checked_df, TABLES[name])

        quarantined_dfs = run_concurrently(
            lines_df.sparkSession, [partial(ingest_log, name) for name in LOGS]
        )
        streams.warehouse.append(
            QUARANTINE, union_all(quarantined_dfs), progress=progress
        )

    landing_stream = streams.read(LANDING).filter(f"table_name IN ({literals(LOGS)})")
    return streams.for_each_batch("telemetry_ingest", landing_stream, process_batch)


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table into empty log tables and summarize the stored and quarantined rows per file."""
    output_tables = replay(spark, data_dir, [LANDING], start_telemetry_ingest)
    log_dfs = [
        output_tables[name].selectExpr(
            f"{literal(name)} AS table_name", "file_name", "event_time"
        )
        for name in LOGS
    ]
    return (
        union_all(
            [
                *log_dfs,
                output_tables[QUARANTINE].select("table_name", "file_name", "reason"),
            ]
        )
        .groupBy("table_name", "file_name")
        .agg(
            *exprs(
                "count_if(reason IS NULL) AS stored_rows",
                "count(reason) AS quarantined_rows",
                "min(event_time) AS first_event_time",
                "max(event_time) AS last_event_time",
            )
        )
    )


def start_daily_cycles(streams: Streams) -> StreamingQuery:
    """Maintain each door's daily cycle counts. Late readings count toward their event date."""
    merge_funcs = {"readings": "sum", "open_cycles": "sum", "counter_cycles": "max"}

    def process_batch(readings_df: DataFrame, progress: Progress) -> None:
        daily_df = aggregate_door_days(readings_df).select(*DOOR_DAY_KEY, *merge_funcs)
        merge_exprs = [
            f"{func}({column}) AS {column}" for column, func in merge_funcs.items()
        ]
        _upsert_aggregates(
            streams.warehouse,
            DAILY_CYCLES,
            daily_df,
            DOOR_DAY_KEY,
            merge_exprs,
            progress,
        )

    return streams.for_each_batch(
        DAILY_CYCLES, to_readings(streams.logs()), process_batch
    )


def stream_daily_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the daily cycle counts."""
    return replay(spark, data_dir, LOGS, start_daily_cycles)[DAILY_CYCLES]


def start_behavior_metrics(streams: Streams) -> StreamingQuery:
    """Maintain the behavior table. Rounded metrics are recomputed from unrounded totals after each batch."""

    def process_batch(readings_df: DataFrame, progress: Progress) -> None:
        totals_df = update_running_totals(
            streams.warehouse, BEHAVIOR, readings_df, progress
        )
        streams.warehouse.upsert(
            BEHAVIOR,
            build_behavior_table(totals_df, streams.tables[REGISTRY]),
            DOOR_KEY,
            progress=progress,
        )

    return streams.for_each_batch(BEHAVIOR, to_readings(streams.logs()), process_batch)


def stream_behavior_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the behavior table."""
    return replay(spark, data_dir, LOGS, start_behavior_metrics)[BEHAVIOR]


def start_lookback_features(
    streams: Streams, length: timedelta = LOOKBACK, slide: timedelta = SLIDE_DURATION
) -> StreamingQuery:
    """Maintain each door's sliding-window telemetry features (48 hours by default) for risk scoring."""
    window = F.window(
        "event_time",
        f"{length.total_seconds()} seconds",
        f"{slide.total_seconds()} seconds",
    )
    key_columns = ("door_id", "window_start", "window_end")
    agg_exprs = (
        "count(motor_torque) AS total_ops",
        "max(motor_temperature) AS temp_max",
        "avg(motor_torque) AS torque_mean",
        "count_if(emergency_stop_activated) AS emergency_stops",
    )
    merge_exprs = (
        "sum(total_ops) AS total_ops",
        "max(temp_max) AS temp_max",
        "try_divide(sum(torque_mean * total_ops), sum(total_ops)) AS torque_mean",
        "sum(emergency_stops) AS emergency_stops",
    )

    def process_batch(readings_df: DataFrame, progress: Progress) -> None:
        window_bounds = "window.start AS window_start", "window.end AS window_end"
        windowed_df = (
            readings_df.withColumn("window", window)
            .selectExpr("*", *window_bounds)
            .groupBy(*key_columns)
            .agg(*exprs(*agg_exprs))
        )
        _upsert_aggregates(
            streams.warehouse,
            LOOKBACK_FEATURES,
            windowed_df,
            key_columns,
            merge_exprs,
            progress,
        )

    input_columns = (
        "door_id",
        "event_time",
        "motor_torque",
        "motor_temperature",
        "emergency_stop_activated",
    )
    return streams.for_each_batch(
        LOOKBACK_FEATURES,
        to_readings(streams.logs()).select(*input_columns),
        process_batch,
    )


def stream_lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the sliding-window features."""
    return replay(spark, data_dir, LOGS, start_lookback_features)[LOOKBACK_FEATURES]


def start_silence_gaps(
    streams: Streams, longest_pause: timedelta = LOOKBACK
) -> StreamingQuery:
    """Maintain the table of long telemetry gaps, during which a door drops out of risk scoring.

    The only state stored per door is its activity spans (n + 1 spans for n gaps). A late reading
    extends, adds or merges spans, and the door's gaps are then recomputed.
    """
    warehouse = streams.warehouse

    def process_batch(readings_df: DataFrame, progress: Progress) -> None:
        # A time bucket of length longest_pause can't contain a gap, so only its first and last readings are needed.
        grouped_readings = readings_df.groupBy(
            "door_id", expr(f"{time_bucket('event_time', longest_pause)} AS slice")
        )
        span_bounds = exprs(
            "min(event_time) AS first_time", "max(event_time) AS last_time"
        )
        new_spans_df = materialize(grouped_readings.agg(*span_bounds).drop("slice"))
        doors_df = new_spans_df.select(*DOOR_KEY).distinct()
        existing_spans_df = warehouse.read_parts(ACTIVE_SPANS, new_spans_df).join(
            doors_df, "door_id", "semi"
        )
        merged_spans_df = materialize(
            merge_spans(existing_spans_df.unionByName(new_spans_df), longest_pause)
        )
        warehouse.upsert(
            SILENCE_GAPS,
            find_span_gaps(merged_spans_df),
            DOOR_KEY,
            replaced=doors_df,
            progress=progress,
        )
        warehouse.upsert(ACTIVE_SPANS, merged_spans_df, DOOR_KEY, progress=progress)

    return streams.for_each_batch(
        SILENCE_GAPS,
        to_readings(streams.logs()).select("door_id", "event_time"),
        process_batch,
    )


def stream_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and return the telemetry gaps longer than 48 hours."""
    return replay(spark, data_dir, LOGS, start_silence_gaps)[SILENCE_GAPS]


def _upsert_aggregates(
    warehouse: Warehouse,
    table: str,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    merge_exprs: Sequence[str],
    progress: Progress,
) -> None:
    """Merge a batch's aggregates into the affected daily partitions. The last key column determines the day."""
    updates_df = materialize(updates_df)
    merge = (
        lambda existing_df: existing_df.unionByName(updates_df)
        .groupBy(*key_columns)
        .agg(*exprs(*merge_exprs))
    )
    warehouse.rewrite_parts(table, updates_df, by_day(key_columns[-1]), merge, progress)
