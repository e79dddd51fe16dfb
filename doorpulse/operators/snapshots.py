"""Point-in-time feature snapshots and failure labels for each door."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorpulse.functions.sql import any_of, exprs, literal, literals
from doorpulse.functions.temporal import interval
from doorpulse.operators.activity import (
    CATEGORY_COLUMNS,
    MEASURE_MERGE_EXPRS,
    EVENT_KEY,
    TORQUE_MEAN,
    merge_activity,
    to_activity,
)
from doorpulse.operators.intervals import SERVICE_FEATURES
from doorpulse.operators.telemetry import filter_valid_events

LOOKBACK = timedelta(hours=48)
HORIZON = timedelta(days=30)
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

SNAPSHOT_KEY = ("cutoff_time", "door_id")
CATEGORICAL_FEATURES = ("door_type", "usage_scenario", "maintenance_type")
NUMERIC_FEATURES = (
    "total_ops",
    "temp_max",
    "torque_mean",
    "emergency_stops",
    "number_of_past_failures",
    "recent_failures",
)
CATEGORICAL_FILL_VALUE = "0"


class Cutoffs:
    """A small, explicit set of snapshot cutoff times."""

    def __init__(self, *times: datetime):
        self.times = sorted(set(times))

    def attach(
        self, events: DataFrame, start_offset: timedelta, end_offset: timedelta
    ) -> DataFrame:
        """Return one row per event and ``cutoff_time`` whose window contains it. Both offsets are inclusive."""
        # The first filter is implied by the last one, but it can be pushed down to the scan.
        in_any_window = any_of(
            f"event_time BETWEEN {literal(time + start_offset)} AND {literal(time + end_offset)}"
            for time in self.times
        )
        return (
            events.filter(in_any_window)
            .selectExpr("*", f"explode(array({literals(self.times)})) AS cutoff_time")
            .filter(
                f"event_time - cutoff_time BETWEEN {interval(start_offset)} AND {interval(end_offset)}"
            )
        )


@dataclass(frozen=True)
class DailyCutoffs:
    """One cutoff per calendar day, optionally limited to cutoffs later than ``after``."""

    time_of_day: timedelta = timedelta(hours=23, minutes=59, seconds=59)
    after: datetime | None = None

    def attach(
        self, events: DataFrame, start_offset: timedelta, end_offset: timedelta
    ) -> DataFrame:
        """Return one row per event and ``cutoff_time`` whose window contains it. Both offsets are inclusive."""
        first_date = f"date_add(date(event_time - {interval(end_offset + self.time_of_day + TIMESTAMP_RESOLUTION)}), 1)"
        last_date = f"date(event_time - {interval(start_offset + self.time_of_day)})"
        days_expr = f"IF({first_date} <= {last_date}, sequence(unix_date({first_date}), unix_date({last_date})), NULL)"
        cutoff_expr = f"CAST(date_from_unix_date(_day) AS timestamp_ntz) + {interval(self.time_of_day)}"
        exploded_df = events.selectExpr(
            "*", f"explode({days_expr}) AS _day"
        ).withColumn("cutoff_time", expr(cutoff_expr))
        if self.after:
            # The second predicate is implied by the first one, but it can be pushed down to the scan.
            pushdown_filter = f"event_time > {literal(self.after + start_offset)}"
            exploded_df = exploded_df.filter(
                f"cutoff_time > {literal(self.after)} AND {pushdown_filter}"
            )
        return exploded_df.drop("_day")


def compute_snapshot_features(activity: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Compute the nine features per ``cutoff_time`` and door with readings, from activity assigned to cutoffs."""
    return (
        merge_activity(activity, *SNAPSHOT_KEY, *CATEGORY_COLUMNS)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *exprs(
                *MEASURE_MERGE_EXPRS,
                *(f"max({name}) AS {name}" for name in CATEGORY_COLUMNS),
            )
        )
        .filter("readings > 0")
        .join(maintenance.select("door_id", *SERVICE_FEATURES), "door_id", "left")
        .selectExpr(
            *SNAPSHOT_KEY,
            *CATEGORY_COLUMNS,
            "torque_count AS total_ops",
            "temp_max",
            f"{TORQUE_MEAN} AS torque_mean",
            "emergency_stops",
            *SERVICE_FEATURES,
            "incidents AS recent_failures",
        )
        .fillna(0, list(NUMERIC_FEATURES))
        .fillna(CATEGORICAL_FILL_VALUE, list(CATEGORICAL_FEATURES))
    )


def build_snapshots(
    readings: DataFrame,
    incidents: DataFrame,
    maintenance: DataFrame,
    cutoffs: Cutoffs | DailyCutoffs,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Build the features for all cutoffs in one pass. Events after a cutoff never leak into its features."""
    activity = cutoffs.attach(to_activity(readings, incidents), -lookback, timedelta(0))
    return compute_snapshot_features(activity, maintenance)


def with_failure_label(
    snapshots: DataFrame,
    incidents: DataFrame,
    cutoffs: Cutoffs | DailyCutoffs,
    horizon: timedelta = HORIZON,
    include_cutoff: bool = True,
) -> DataFrame:
    """Add ``will_fail``: 1 if the door has an incident within the horizon after the cutoff, else 0.

    With ``include_cutoff``, an incident exactly at the cutoff counts toward both the features and the label.
    """
    positive_labels = (
        cutoffs.attach(
            filter_valid_events(incidents).select(*EVENT_KEY),
            timedelta(0) if include_cutoff else TIMESTAMP_RESOLUTION,
            horizon,
        )
        .selectExpr(*SNAPSHOT_KEY, "1 AS will_fail")
        .distinct()
    )
    # Force a sort-merge join: Spark's size estimate ignores that each incident explodes to one row per matching cutoff.
    return snapshots.join(
        positive_labels.hint("merge"), list(SNAPSHOT_KEY), "left"
    ).fillna(0, ["will_fail"])


def mask_censored_labels(
    labeled_df: DataFrame, incidents: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Set ``will_fail`` to null for cutoffs whose horizon extends past the fleet's latest known incident."""
    return (
        labeled_df.withColumn(
            "_latest",
            filter_valid_events(incidents).selectExpr("max(event_time)").scalar(),
        )
        .withColumn(
            "will_fail",
            expr(f"IF(cutoff_time + {interval(horizon)} <= _latest, will_fail, NULL)"),
        )
        .drop("_latest")
    )
