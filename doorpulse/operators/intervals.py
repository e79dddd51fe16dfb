"""Intervals between a door's failures and the telemetry features aggregated over them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorpulse.functions.labels import door_type_from_id
from doorpulse.functions.sql import exprs, literal
from doorpulse.functions.temporal import (
    SECONDS_PER_HOUR,
    days_between,
    interval,
    seconds_between,
)
from doorpulse.operators.activity import (
    CONDITION_COLUMNS,
    EVENT_KEY,
    TORQUE_MEAN,
    merge_activity,
    to_activity,
)
from doorpulse.operators.frames import union_all
from doorpulse.operators.joins import with_shuffle_hash_hint, lookup_join
from doorpulse.operators.telemetry import filter_valid_events
from doorpulse.operators.timeline import (
    trailing_activity,
    with_adjacent_times,
    with_surrounding_marks,
)
from doorpulse.operators.usage import DOOR_DAY_KEY
from doorpulse.session import materialize

DOOR_ATTRIBUTE_COLUMNS = ("door_type", "usage_scenario", "installation_environment")
SERVICE_FEATURES = ("maintenance_type", "number_of_past_failures")

# Defaults for door attributes that no incident provides.
DEFAULT_SCENARIO = "low"
UNKNOWN_ENVIRONMENT = "Unknown"


def with_prev_next_times(incidents: DataFrame) -> DataFrame:
    """Add ``prev_time``, ``next_time`` and ``days_to_next_failure``, breaking timestamp ties by incident ID."""
    adjacent_df = with_adjacent_times(incidents, "incident_id")
    days_expr = f"{days_between('event_time', 'next_time')} AS days_to_next_failure"
    return adjacent_df.selectExpr(
        *incidents.columns, "prev_time", "next_time", days_expr
    )


def to_intervals(
    incidents: DataFrame, maintenance: DataFrame, latest_time: datetime | None = None
) -> DataFrame:
    """Return one interval per incident, plus an open interval for each maintained door that never failed.

    Open intervals are timestamped with the fleet's latest incident time. Pass it as ``latest_time``
    when the input covers only a subset of doors.
    """
    failures = _add_missing_columns(filter_valid_events(incidents)).selectExpr(
        "incident_id", *EVENT_KEY, *DOOR_ATTRIBUTE_COLUMNS
    )
    censoring_time = (
        F.expr(literal(latest_time))
        if latest_time
        else failures.selectExpr("max(event_time)").scalar()
    )
    never_failed_df = (
        maintenance.select("door_id")
        .join(failures.select("door_id").distinct(), "door_id", "anti")
        .withColumn("event_time", censoring_time)
        .selectExpr(
            "*",
            f"{door_type_from_id('door_id')} AS door_type",
            f"'{DEFAULT_SCENARIO}' AS usage_scenario",
            f"'{UNKNOWN_ENVIRONMENT}' AS installation_environment",
        )
    )
    return union_all([with_prev_next_times(failures), never_failed_df])


def preaggregate_readings(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pre-aggregate readings into activity rows without crossing day or interval boundaries.

    A day on which none of the door's intervals ends collapses to a single row timestamped at midnight.
    """
    end_dates = (
        filter_valid_events(intervals)
        .selectExpr("door_id", "date(event_time) AS event_date", "true AS _has_end")
        .distinct()
    )
    bucket_time = F.expr("IF(_has_end, event_time, CAST(event_date AS timestamp_ntz))")
    activity = to_activity(readings).selectExpr("*", "date(event_time) AS event_date")
    return merge_activity(
        lookup_join(activity, end_dates, DOOR_DAY_KEY).withColumn(
            "event_time", bucket_time
        ),
        *DOOR_DAY_KEY,
        "event_time",
    )


def build_interval_features(
    intervals: DataFrame,
    events: DataFrame,
    maintenance: DataFrame,
    activity_fn: Callable[[DataFrame], DataFrame] = lambda activity: activity,
) -> DataFrame:
    """Build each interval's condition metrics over (``prev_time``, ``event_time``] and join the service features.

    A door's intervals don't overlap, so a reading belongs to the first one that ends at or after it.
    When two incidents share a timestamp, the second gets no readings. ``events`` holds either activity
    rows or narrower rows that ``activity_fn`` converts to activity after the shuffle.
    """
    keyed_intervals = intervals.selectExpr(
        "*", "IF(prev_time = event_time, NULL, event_time) AS window_end"
    )
    interval_ends = keyed_intervals.filter("window_end IS NOT NULL").selectExpr(
        *EVENT_KEY, "true AS mark"
    )
    # Sum in time order so that floating-point rounding in the means doesn't depend on the readings' storage order.
    assigned_events = (
        with_surrounding_marks(events, interval_ends)
        .filter("next_mark")
        .sortWithinPartitions("event_time")
    )
    aligned_events = assigned_events.withColumn("event_time", col("next_time"))
    window_aggs = merge_activity(
        activity_fn(aligned_events), *EVENT_KEY
    ).withColumnRenamed("event_time", "window_end")
    enriched_intervals = lookup_join(
        keyed_intervals, maintenance.select("door_id", *SERVICE_FEATURES), ["door_id"]
    )
    return lookup_join(
        enriched_intervals, window_aggs, ["door_id", "window_end"]
    ).selectExpr(
        "incident_id",
        *EVENT_KEY,
        "days_to_next_failure",
        *DOOR_ATTRIBUTE_COLUMNS,
        *CONDITION_COLUMNS,
        *SERVICE_FEATURES,
    )


def build_modeling_dataset(
    readings: DataFrame, incidents: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Return one row per interval with eleven features and the target ``days_to_next_failure``."""
    return build_interval_features(
        materialize(to_intervals(incidents, maintenance)),
        readings,
        maintenance,
        to_activity,
    )


def with_failure_intervals(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Tag each reading with the first incident at or after it, the days to that incident and since the previous one."""
    failures = filter_valid_events(incidents).selectExpr(
        *EVENT_KEY, "incident_id AS mark"
    )
    return with_surrounding_marks(readings, failures).selectExpr(
        *readings.columns,
        "next_mark AS next_incident_id",
        f"{days_between('event_time', 'next_time')} AS days_to_failure",
        f"{days_between('prev_time', 'event_time')} AS days_since_failure",
    )


def with_lookback_summary(
    incidents: DataFrame, readings: DataFrame, lookback: timedelta
) -> DataFrame:
    """Summarize the door's readings and other incidents in the lookback window before each incident."""
    failures = filter_valid_events(incidents).select("incident_id", *EVENT_KEY)
    lookback_activity = trailing_activity(
        to_activity(readings, failures), failures, lookback
    )
    return lookup_join(failures, lookback_activity, EVENT_KEY).selectExpr(
        *failures.columns,
        "readings",
        "temp_max",
        f"{TORQUE_MEAN} AS torque_mean",
        "coalesce(emergency_stops, 0) AS emergency_stops",
        "incidents - 1 AS other_incidents",
    )


def summarize_since_last_failure(
    readings: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute each door's condition metrics since its last incident, or over all readings if it never failed."""
    last_incidents = (
        filter_valid_events(incidents)
        .groupBy("door_id")
        .agg(F.expr("max(event_time) AS last_incident_time"))
    )
    recent_activity = lookup_join(
        to_activity(readings), with_shuffle_hash_hint(last_incidents), ["door_id"]
    ).filter("last_incident_time IS NULL OR event_time > last_incident_time")
    return merge_activity(
        union_all([recent_activity, last_incidents]), "door_id", "last_incident_time"
    ).selectExpr(
        "door_id",
        "last_incident_time",
        "coalesce(readings, 0) AS readings",
        "last_reading_time",
        *CONDITION_COLUMNS,
    )


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a door's spans (``first_time`` to ``last_time``) that are at most ``max_gap`` apart."""
    window_prefix = "PARTITION BY door_id ORDER BY first_time, last_time ROWS BETWEEN UNBOUNDED PRECEDING"
    is_new_span = f"first_time - max(last_time) OVER ({window_prefix} AND 1 PRECEDING) > {interval(max_gap)}"
    return (
        spans.distinct()
        .selectExpr("*", f"{is_new_span} AS after_pause")
        .selectExpr(
            "*", f"count_if(after_pause) OVER ({window_prefix} AND CURRENT ROW) AS span"
        )
        .groupBy("door_id", "span")
        .agg(*exprs("min(first_time) AS first_time", "max(last_time) AS last_time"))
        .drop("span")
    )


def find_span_gaps(spans: DataFrame) -> DataFrame:
    """Return the gaps between each door's merged spans."""
    previous_end = "lag(last_time) OVER (PARTITION BY door_id ORDER BY first_time)"
    return (
        spans.selectExpr(
            "door_id", f"{previous_end} AS gap_start", "first_time AS gap_end"
        )
        .filter("gap_start IS NOT NULL")
        .selectExpr(
            "*",
            f"{seconds_between('gap_start', 'gap_end')} / {SECONDS_PER_HOUR} AS gap_hours",
        )
    )


def _add_missing_columns(incidents: DataFrame) -> DataFrame:
    """Add fallbacks for the ID and environment columns, which older incident feeds may lack."""
    fallbacks = {
        "incident_id": "concat(door_id, '_', string(event_time))",
        "installation_environment": f"'{UNKNOWN_ENVIRONMENT}'",
    }
    available_cols = incidents.columns
    return incidents.withColumns(
        {
            name: F.expr(expr)
            for name, expr in fallbacks.items()
            if name not in available_cols
        }
    )
