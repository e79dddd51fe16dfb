"""Streaming jobs that update tables as incidents arrive."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from doorpulse.functions.temporal import in_lookback, interval, time_bucket
from doorpulse.operators.frames import union_all
from doorpulse.operators.intervals import with_prev_next_times
from doorpulse.operators.joins import lookup_join
from doorpulse.operators.telemetry import filter_valid_events, to_readings
from doorpulse.schemas import ALERT_TYPES, CONTEXTS, INCIDENTS, LOGS, REGISTRY
from doorpulse.session import materialize, run_concurrently
from doorpulse.sources.warehouse import Progress, by_day
from doorpulse.streaming.runtime import Streams, replay

FAILURE_INTERVALS = "failure_intervals"
INCIDENT_CONTEXT = "incident_context"
STOPS_BEFORE_INCIDENTS = "stops_before_incidents"
SEEN_STOPS = "seen_emergency_stops"
SEEN_INCIDENTS = "seen_incidents"
STOP_LOOKBACK = timedelta(minutes=10)

_INCIDENT_COLUMNS = ("incident_id", "door_id", "event_time")


def start_failure_intervals(streams: Streams) -> StreamingQuery:
    """Maintain each door's intervals between failures. A late incident also updates the previous and next ones."""
    warehouse = streams.warehouse

    def process_batch(incidents_df: DataFrame, progress: Progress) -> None:
        incidents_df = materialize(incidents_df)
        doors_df = incidents_df.select("door_id").distinct()
        existing_df = warehouse.read_parts(FAILURE_INTERVALS, incidents_df).select(
            *_INCIDENT_COLUMNS
        )
        merged_df = materialize(
            incidents_df.unionByName(
                lookup_join(existing_df, doors_df, ["door_id"], "semi")
            ).distinct()
        )
        warehouse.upsert(
            FAILURE_INTERVALS,
            with_prev_next_times(merged_df),
            ["door_id"],
            replaced=doors_df,
            progress=progress,
        )

    return streams.for_each_batch(
        FAILURE_INTERVALS,
        filter_valid_events(streams.read(INCIDENTS)).select(*_INCIDENT_COLUMNS),
        process_batch,
    )


def stream_failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return the intervals between failures."""
    return replay(spark, data_dir, [INCIDENTS], start_failure_intervals)[
        FAILURE_INTERVALS
    ]


def start_incident_context(streams: Streams) -> StreamingQuery:
    """Enrich each incident with its severity, site criticality and SLA category, and append it for dispatch."""
    tables = streams.tables
    incident_columns = ("incident_id", "event_time", "door_id")
    severity_columns = ("alert_type", "technical_severity", "safety_related")
    service_columns = ("criticality_level", "sla_category")

    def process_batch(incidents_df: DataFrame, progress: Progress) -> None:
        doors_df = tables[REGISTRY].selectExpr(
            "door_id", "context_criticality_id", "true AS registered"
        )
        with_severity_df = lookup_join(
            incidents_df, tables[ALERT_TYPES], ["alert_type_id"]
        )
        with_context_df = lookup_join(
            lookup_join(with_severity_df, doors_df, ["door_id"]),
            tables[CONTEXTS],
            ["context_criticality_id"],
        )
        enriched_df = with_context_df.selectExpr(
            *incident_columns,
            *severity_columns,
            "registered IS NOT NULL AS is_registered",
            *service_columns,
        )
        streams.warehouse.append(INCIDENT_CONTEXT, enriched_df, progress=progress)

    return streams.for_each_batch(
        INCIDENT_CONTEXT,
        streams.read(INCIDENTS).select(*incident_columns, "alert_type_id"),
        process_batch,
    )


def stream_incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return the enriched records."""
    return replay(spark, data_dir, [INCIDENTS], start_incident_context)[
        INCIDENT_CONTEXT
    ]


def start_stops_before_incidents(
    streams: Streams, lead: timedelta = STOP_LOOKBACK
) -> StreamingQuery:
    """Join each incident to the emergency stops within ``lead`` before it, regardless of arrival order.

    Both sides are stored in daily partitions, and a batch reads only those that could contain matches. Joining
    on door and time bucket reduces skew from busy doors and limits each incident to the stops in two buckets.
    """
    warehouse = streams.warehouse

    def read_join_candidates(
        table: str, probe_df: DataFrame, offset: timedelta
    ) -> DataFrame:
        dates_expr = f"explode(sequence(date(event_time), date(event_time + {interval(offset)})))"
        dates_df = probe_df.withColumn("event_time", expr(dates_expr))
        return warehouse.read_parts(
            table,
            dates_df.withColumn("event_time", col("event_time").cast("timestamp_ntz")),
        )

    def process_batch(events_df: DataFrame, progress: Progress) -> None:
        events_df = materialize(events_df)
        stops_df = events_df.filter("log_name IS NOT NULL")
        incidents_df = events_df.filter("log_name IS NULL")
        matched_dfs = [
            _join_preceding_stops(
                incidents_df,
                stops_df.unionByName(
                    read_join_candidates(SEEN_STOPS, incidents_df, -lead)
                ),
                lead,
            ),
            _join_preceding_stops(
                read_join_candidates(SEEN_INCIDENTS, stops_df, lead), stops_df, lead
            ),
        ]
        # Commit the matches first, so a retried batch never joins against its own stored rows.
        warehouse.append(
            STOPS_BEFORE_INCIDENTS, union_all(matched_dfs), progress=progress
        )
        append_history = partial(
            warehouse.append, progress=progress, split_by=by_day("event_time")
        )
        write_tasks = [
            partial(append_history, SEEN_STOPS, stops_df),
            partial(append_history, SEEN_INCIDENTS, incidents_df),
        ]
        run_concurrently(warehouse.spark, write_tasks)

    stops_stream = to_readings(streams.logs()).filter("emergency_stop_activated")
    incidents_stream = filter_valid_events(streams.read(INCIDENTS)).select(
        *_INCIDENT_COLUMNS
    )
    input_streams = [
        stops_stream.select("door_id", "event_time", "log_name", "motor_torque"),
        incidents_stream,
    ]
    return streams.for_each_batch(
        STOPS_BEFORE_INCIDENTS, union_all(input_streams), process_batch
    )


def stream_stops_before_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and incidents and return the emergency stops in the ten minutes before each incident."""
    return replay(spark, data_dir, [*LOGS, INCIDENTS], start_stops_before_incidents)[
        STOPS_BEFORE_INCIDENTS
    ]


def _join_preceding_stops(
    incidents_df: DataFrame, stops_df: DataFrame, lead: timedelta
) -> DataFrame:
    bucket_expr = time_bucket("event_time", lead)
    bucketed_incidents_df = incidents_df.selectExpr(
        "incident_id",
        "door_id",
        "event_time AS incident_time",
        f"explode(array({bucket_expr} - 1, {bucket_expr})) AS slice",
    )
    bucketed_stops_df = stops_df.selectExpr(
        "door_id",
        "log_name",
        "event_time AS stop_time",
        "motor_torque",
        f"{bucket_expr} AS slice",
    )
    return (
        bucketed_incidents_df.join(bucketed_stops_df, ["door_id", "slice"])
        .filter(in_lookback("stop_time", "incident_time", lead))
        .select(
            "incident_id",
            "door_id",
            "incident_time",
            "log_name",
            "stop_time",
            "motor_torque",
        )
    )
