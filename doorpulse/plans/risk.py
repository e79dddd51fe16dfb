"""30-day door failure prediction: feature snapshots, model training, evaluation and publishing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from doorpulse.functions.labels import failure_risk_level, predicted_failure
from doorpulse.functions.sql import literal, literals
from doorpulse.ml.encoding import Encoding
from doorpulse.ml.evaluation import area_under_roc, class_report
from doorpulse.ml.forests import CLASSIFIER_FOREST, Classifier, ForestSettings
from doorpulse.ml.sampling import (
    TEST,
    TRAIN,
    count_by_class,
    with_balanced_weights,
    with_split,
)
from doorpulse.operators.frames import union_all
from doorpulse.operators.merge import update_matched
from doorpulse.operators.quality import validate_primary_key
from doorpulse.operators.ranking import get_top_n
from doorpulse.operators.snapshots import (
    HORIZON,
    LOOKBACK,
    NUMERIC_FEATURES,
    SNAPSHOT_KEY,
    CATEGORICAL_FEATURES,
    Cutoffs,
    DailyCutoffs,
    build_snapshots,
    with_failure_label,
    mask_censored_labels,
)
from doorpulse.operators.telemetry import to_readings
from doorpulse.reporting import report
from doorpulse.schemas import INCIDENTS, MAINTENANCE
from doorpulse.session import materialize, run_concurrently, new_scratch_dir
from doorpulse.sources.exports import Exports, read_csv
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Warehouse

TRAIN_CUTOFF = datetime(2025, 1, 1, 23, 59, 59)
SCORE_CUTOFF = datetime(2025, 1, 3, 23, 59, 59)
BACKTEST_CUTOFFS = tuple(datetime(2025, 1, day, 23, 59, 59) for day in (9, 16, 23))
BACKTEST_HORIZON = timedelta(days=7)
TRAIN_FRACTION = 0.8
CANDIDATE_LOOKBACK_HOURS = (24, 48, 168)

RISK_HISTORY = "risk_history"
RISK_COLUMNS = ("failed_next_30_days", "probability_score", "risk_level")
PREDICTION_SCHEMA = "door_id string, failed_next_30_days int, probability_score double, risk_level string"

RECENT_INCIDENTS_SQL = """
    SELECT door_id, count(*) AS recent_failures
    FROM {incident_events}
    WHERE door_id IS NOT NULL
      AND event_time BETWEEN to_timestamp_ntz(:cutoff) - :lookback AND to_timestamp_ntz(:cutoff)
    GROUP BY door_id
"""


def failure_snapshot(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAIN_CUTOFF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each door's features for the lookback window ending at the cutoff, with its 30-day failure label."""
    return _build_labeled_snapshots(
        Tables(spark, data_dir), Cutoffs(cutoff), lookback
    ).drop("cutoff_time")


def daily_failure_snapshots(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build labeled end-of-day snapshots. Censored labels, whose 30-day horizon is incomplete, are null."""
    tables = Tables(spark, data_dir)
    return mask_censored_labels(
        _build_labeled_snapshots(tables, DailyCutoffs(), lookback), tables[INCIDENTS]
    )


def recent_incident_count(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SCORE_CUTOFF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Count incidents per door in the lookback window ending at the cutoff, including doors without telemetry."""
    return Tables(spark, data_dir).sql(
        RECENT_INCIDENTS_SQL, {"cutoff": cutoff.isoformat(), "lookback": lookback}
    )


def balanced_class_weights(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Weight each training door so that the failing and healthy classes have equal total weight."""
    labels = materialize(
        failure_snapshot(spark, data_dir, cutoff).select("door_id", "will_fail")
    )
    return with_balanced_weights(
        labels, "will_fail", count_by_class(labels, "will_fail")
    )


def encoded_snapshot_features(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: datetime = TRAIN_CUTOFF,
    score_cutoff: datetime = SCORE_CUTOFF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the encoded scoring snapshot in long format, with one row per door and encoded feature."""
    snapshots = materialize(
        _build_fleet_snapshots(
            Tables(spark, data_dir), Cutoffs(train_cutoff, score_cutoff), lookback
        )
    )
    encoding = Encoding.fit(
        _filter_by_cutoff(snapshots, train_cutoff),
        CATEGORICAL_FEATURES,
        NUMERIC_FEATURES,
    )
    name_expr = f"array({literals(encoding.names)})[feature_index]"
    return (
        encoding.with_vectors(
            _filter_by_cutoff(snapshots, score_cutoff), single_precision=False
        )
        .withColumn("features", vector_to_array("features"))
        .selectExpr("door_id", "posexplode(features) AS (feature_index, feature_value)")
        .selectExpr(
            "door_id", "feature_index", f"{name_expr} AS feature_name", "feature_value"
        )
    )


def train_classifier(
    snapshot: DataFrame, forest: ForestSettings = CLASSIFIER_FOREST
) -> tuple[Classifier, DataFrame]:
    """Fit a classifier on 80% of a labeled snapshot's doors and return it with the full scored snapshot."""
    split_df = materialize(with_split(snapshot, "door_id", TRAIN_FRACTION))
    model = _fit_classifier(split_df.filter(f"split_name = '{TRAIN}'"), forest)
    return model, model.score(split_df).selectExpr(
        "*", f"{predicted_failure('probability_score')} AS predicted"
    )


def load_or_train_classifier(
    tables: Tables,
    model_dir: str,
    train_cutoff: datetime = TRAIN_CUTOFF,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> Classifier:
    """Load the classifier from ``model_dir``, training and saving it first if none exists."""
    if not Classifier.is_saved(tables.spark, model_dir):
        model, _ = train_classifier(
            _build_labeled_snapshots(tables, Cutoffs(train_cutoff), lookback), forest
        )
        model.save(tables.spark, model_dir)
    return Classifier.load(tables.spark, model_dir)


def failure_classifier_holdout(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAIN_CUTOFF,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Return predictions and true labels for the training and holdout sets, and log holdout metrics."""
    _, scored = train_classifier(
        failure_snapshot(spark, data_dir, cutoff, lookback), forest
    )
    predictions = materialize(
        scored.select(
            "door_id", "split_name", "will_fail", "probability_score", "predicted"
        )
    )
    _report_holdout_metrics(predictions)
    return predictions


def build_risk_predictions(probabilities: DataFrame) -> DataFrame:
    """Derive the three risk columns for each ``door_id`` from its ``probability_score``."""
    return probabilities.selectExpr(
        "door_id",
        f"{predicted_failure('probability_score')} AS failed_next_30_days",
        "probability_score",
        f"{failure_risk_level('probability_score')} AS risk_level",
    )


def failure_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_cutoff: datetime = TRAIN_CUTOFF,
    score_cutoff: datetime = SCORE_CUTOFF,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Train at one cutoff, score the fleet at another, and publish the maintenance table with risk scores.

    If ``output_dir`` already contains a maintenance table, only its three risk columns are updated.
    Doors without recent readings get probability 0. If the cutoffs are under 30 days apart, the training
    labels extend past the scoring cutoff; ``risk_model_backtest`` evaluates the model without this leakage.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshots = materialize(
        _build_labeled_snapshots(tables, Cutoffs(train_cutoff, score_cutoff), lookback)
    )
    model, predictions = train_classifier(
        _filter_by_cutoff(snapshots, train_cutoff), forest
    )
    publish = partial(
        _publish_risks,
        tables,
        warehouse,
        model.score(_filter_by_cutoff(snapshots, score_cutoff)),
    )
    return run_concurrently(
        spark, [publish, partial(_report_holdout_metrics, predictions)]
    )[0]


def tune_risk_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_hours: Sequence[int] = CANDIDATE_LOOKBACK_HOURS,
    train_cutoff: datetime = TRAIN_CUTOFF,
    score_cutoff: datetime = SCORE_CUTOFF,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Fit a classifier for each candidate lookback and publish the best model's risk scores.

    Returns every lookback's snapshot with its predictions. Lookbacks are compared by ``test_auc``, the ROC AUC
    on the holdout doors common to all candidates. Ties go to the shortest lookback. If no AUC can be computed,
    the candidate closest to the default lookback is used.
    """
    tables = Tables(spark, data_dir)
    candidate_hours = sorted(set(lookback_hours))

    def evaluate_lookback(hours: int) -> tuple[DataFrame, DataFrame]:
        snapshots = materialize(
            _build_labeled_snapshots(
                tables, Cutoffs(train_cutoff, score_cutoff), timedelta(hours=hours)
            )
        )
        model, predictions = train_classifier(
            _filter_by_cutoff(snapshots, train_cutoff), forest
        )
        predictions = materialize(
            predictions.selectExpr(
                f"{hours} AS lookback_hours", "* EXCEPT (cutoff_time)"
            )
        )
        _report_holdout_metrics(
            predictions, f"Held-out doors, looking back {hours} hours"
        )
        return predictions.drop("predicted"), model.score(
            _filter_by_cutoff(snapshots, score_cutoff)
        )

    prediction_dfs, fleet_score_dfs = zip(
        *run_concurrently(
            spark, [partial(evaluate_lookback, hours) for hours in candidate_hours]
        )
    )
    predictions = union_all(prediction_dfs)
    # Doors present in the shortest lookback window are also present in all longer ones.
    common_holdout = predictions.filter(f"split_name = '{TEST}'").join(
        prediction_dfs[0].select("door_id"), "door_id", "semi"
    )
    auc_by_lookback = dict(
        area_under_roc(
            common_holdout, "will_fail", "probability_score", "lookback_hours"
        )
        .dropna()
        .collect()
    )
    fallback_hours = min(
        candidate_hours, key=lambda hours: abs(timedelta(hours=hours) - LOOKBACK)
    )
    best_hours = max(
        sorted(auc_by_lookback), key=auc_by_lookback.get, default=fallback_hours
    )
    _publish_risks(
        tables,
        Warehouse(spark, output_dir),
        fleet_score_dfs[candidate_hours.index(best_hours)],
    )
    auc_expr = f"decode(lookback_hours, {literals(value for hours in candidate_hours for value in (hours, auc_by_lookback.get(hours)))})"
    return predictions.selectExpr(
        "*",
        f"double({auc_expr}) AS test_auc",
        f"lookback_hours = {best_hours} AS is_best",
    )


def apply_risk_predictions(
    warehouse: Warehouse, csv_path: str, csv_schema: str = PREDICTION_SCHEMA
) -> None:
    """Atomically update the stored maintenance table from CSV files of predictions.

    Missing risk columns are added. Only matched doors are updated, and duplicate door IDs fail validation.
    """
    predictions = read_csv(warehouse.spark, csv_path, csv_schema).select(
        "door_id", *RISK_COLUMNS
    )
    validate_primary_key(predictions, ["door_id"])
    warehouse.replace(
        MAINTENANCE, update_matched(warehouse.read(MAINTENANCE), predictions, "door_id")
    )


def saved_model_risk_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    train_cutoff: datetime = TRAIN_CUTOFF,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Score each day after the training cutoff with the saved model, storing current and previous risk levels."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    model = load_or_train_classifier(
        tables,
        model_dir or new_scratch_dir(spark, "model"),
        train_cutoff,
        lookback,
        forest,
    )
    scored = model.score(
        _build_fleet_snapshots(tables, DailyCutoffs(after=train_cutoff), lookback)
    )
    risk_level_expr = f"{failure_risk_level('probability_score')} AS risk_level"
    history = scored.selectExpr(*SNAPSHOT_KEY, "probability_score", risk_level_expr)
    previous_level_expr = "lag(risk_level) OVER (PARTITION BY door_id ORDER BY cutoff_time) AS previous_risk_level"
    warehouse.replace(RISK_HISTORY, history.selectExpr("*", previous_level_expr))
    return warehouse.read(RISK_HISTORY)


def risk_model_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = BACKTEST_CUTOFFS,
    lookback: timedelta = LOOKBACK,
    forest: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Backtest 7-day failure predictions at each cutoff, training on the preceding week to avoid label leakage."""
    tables = Tables(spark, data_dir)
    all_cutoffs = Cutoffs(*cutoffs, *(cutoff - BACKTEST_HORIZON for cutoff in cutoffs))
    snapshots = materialize(
        _build_labeled_snapshots(
            tables, all_cutoffs, lookback, BACKTEST_HORIZON, include_cutoff=False
        )
    )

    def backtest_cutoff(cutoff: datetime) -> DataFrame:
        scored = materialize(
            _fit_classifier(
                _filter_by_cutoff(snapshots, cutoff - BACKTEST_HORIZON), forest
            ).score(_filter_by_cutoff(snapshots, cutoff))
        )
        report(
            f"Backtest at {cutoff}",
            class_report(scored, "will_fail", predicted_failure("probability_score")),
        )
        return scored.selectExpr(
            *SNAPSHOT_KEY, "will_fail AS failed_in_7_days", "probability_score"
        )

    return union_all(
        run_concurrently(
            spark, [partial(backtest_cutoff, cutoff) for cutoff in cutoffs]
        )
    )


def _publish_risks(
    tables: Tables, warehouse: Warehouse, scored: DataFrame
) -> DataFrame:
    maintenance = (
        warehouse.read(MAINTENANCE)
        if warehouse.exists(MAINTENANCE)
        else tables[MAINTENANCE]
    )
    scores = maintenance.select("door_id").join(
        scored.select("door_id", "probability_score"), "door_id", "left"
    )
    warehouse.replace(
        MAINTENANCE,
        update_matched(
            maintenance, build_risk_predictions(scores.fillna(0.0)), "door_id"
        ),
    )
    published = warehouse.read(MAINTENANCE)
    highest_risk_doors = get_top_n(
        published.select("door_id", *RISK_COLUMNS), "probability_score", "door_id"
    )
    export = partial(Exports(warehouse).replace, MAINTENANCE, published)
    run_concurrently(
        tables.spark,
        [export, partial(report, "Doors most likely to fail", highest_risk_doors)],
    )
    return published


def _build_fleet_snapshots(
    tables: Tables, cutoffs: Cutoffs | DailyCutoffs, lookback: timedelta
) -> DataFrame:
    return build_snapshots(
        to_readings(tables.logs()),
        tables[INCIDENTS],
        tables[MAINTENANCE],
        cutoffs,
        lookback,
    )


def _build_labeled_snapshots(
    tables: Tables,
    cutoffs: Cutoffs | DailyCutoffs,
    lookback: timedelta,
    horizon: timedelta = HORIZON,
    include_cutoff: bool = True,
) -> DataFrame:
    snapshots = _build_fleet_snapshots(tables, cutoffs, lookback)
    return with_failure_label(
        snapshots, tables[INCIDENTS], cutoffs, horizon, include_cutoff
    )


def _filter_by_cutoff(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    return snapshots.filter(f"cutoff_time = {literal(cutoff)}")


def _fit_classifier(snapshot: DataFrame, forest: ForestSettings) -> Classifier:
    return Classifier.fit(
        snapshot, "will_fail", CATEGORICAL_FEATURES, NUMERIC_FEATURES, "door_id", forest
    )


def _report_holdout_metrics(
    predictions: DataFrame, title: str = "Held-out doors"
) -> None:
    report(
        title,
        class_report(
            predictions.filter(f"split_name = '{TEST}'"), "will_fail", "predicted"
        ),
    )
