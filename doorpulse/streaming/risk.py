"""Streaming job that updates failure risk scores as telemetry and incidents arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorpulse.functions.labels import failure_risk_level
from doorpulse.functions.sql import exprs
from doorpulse.functions.temporal import in_lookback, interval
from doorpulse.ml.forests import CLASSIFIER_FOREST, ForestSettings
from doorpulse.operators.activity import (
    CATEGORY_COLUMNS,
    EVENT_KEY,
    merge_activity,
    to_activity,
)
from doorpulse.operators.joins import with_shuffle_hash_hint, lookup_join
from doorpulse.operators.snapshots import LOOKBACK, compute_snapshot_features
from doorpulse.operators.telemetry import to_readings
from doorpulse.operators.usage import DOOR_KEY
from doorpulse.plans.risk import load_or_train_classifier
from doorpulse.schemas import INCIDENTS, LOGS, MAINTENANCE
from doorpulse.session import materialize
from doorpulse.sources.warehouse import Progress, Warehouse, by_day
from doorpulse.streaming.runtime import Streams, replay

RISK_SCORES = "live_risk_scores"
ACTIVITY = "door_activity"
MODEL_DIR = "_models/failure_classifier"


def start_risk_scores(
    streams: Streams,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> StreamingQuery:
    """Rescore each door with new activity, using the lookback window that ends at its latest reading.

    The classifier is trained and saved on the first run, so restarts use the same model. Activity is
    appended to daily partitions, and a batch reads only those that its doors' lookback windows cover.
    A door's cutoff never decreases, so activity older than its lookback window can't affect any score and
    isn't stored. Increasing ``lookback`` therefore requires a new warehouse as well as a new classifier.
    """
    warehouse = streams.warehouse
    model = load_or_train_classifier(
        streams.tables,
        f"{warehouse.root}/{MODEL_DIR}",
        lookback=lookback,
        forest=forest,
    )

    def process_batch(activity_df: DataFrame, progress: Progress) -> None:
        cutoffs_df = materialize(_get_latest_cutoffs(warehouse, activity_df))
        unexpired_df = lookup_join(
            activity_df, with_shuffle_hash_hint(cutoffs_df), DOOR_KEY
        ).filter(
            f"cutoff_time IS NULL OR event_time >= cutoff_time - {interval(lookback)}"
        )
        merged_df = merge_activity(unexpired_df, *EVENT_KEY, *CATEGORY_COLUMNS)
        warehouse.append(
            ACTIVITY, merged_df, progress=progress, split_by=by_day("event_time")
        )
        dates_expr = f"explode(sequence(date(cutoff_time - {interval(lookback)}), date(cutoff_time))) AS event_time"
        recent_df = lookup_join(
            warehouse.read_parts(ACTIVITY, cutoffs_df.selectExpr(dates_expr)),
            cutoffs_df,
            DOOR_KEY,
            "inner",
        )
        lookback_df = recent_df.filter(
            in_lookback("event_time", "cutoff_time", lookback)
        )
        scores_df = model.score(
            compute_snapshot_features(lookback_df, streams.tables[MAINTENANCE])
        ).selectExpr(
            "door_id",
            "* EXCEPT (door_id)",
            f"{failure_risk_level('probability_score')} AS risk_level",
        )
        warehouse.upsert(
            RISK_SCORES, scores_df, DOOR_KEY, replaced=cutoffs_df, progress=progress
        )

    activity_stream = to_activity(to_readings(streams.logs()), streams.read(INCIDENTS))
    return streams.for_each_batch(RISK_SCORES, activity_stream, process_batch)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs and incidents and return each door's latest features and risk score."""
    return replay(spark, data_dir, [*LOGS, INCIDENTS], start_risk_scores)[RISK_SCORES]


def _get_latest_cutoffs(warehouse: Warehouse, activity_df: DataFrame) -> DataFrame:
    """Return the latest reading time, new or previously scored, for each door in the batch that has one."""
    batch_cutoffs_df = activity_df.groupBy(*DOOR_KEY).agg(
        *exprs("max(last_reading_time) AS cutoff_time")
    )
    previous_cutoffs_df = warehouse.read_parts(
        RISK_SCORES, batch_cutoffs_df
    ).selectExpr(*DOOR_KEY, "cutoff_time AS scored_at")
    latest_cutoff_expr = "greatest(cutoff_time, scored_at) AS cutoff_time"
    return (
        batch_cutoffs_df.join(previous_cutoffs_df, "door_id", "left")
        .selectExpr(*DOOR_KEY, latest_cutoff_expr)
        .dropna()
    )
