"""Door segmentation by behavior: clustering, hyperparameter tuning and cluster evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from doorpulse.functions.sql import literal, literals
from doorpulse.ml.clustering import NOISE, search
from doorpulse.ml.clustering.dbscan import (
    Dbscan,
    dbscan_labels,
    graph_for,
    number_clusters,
)
from doorpulse.ml.clustering.density import DensityGraph
from doorpulse.ml.clustering.fitting import fit_together
from doorpulse.ml.clustering.hdbscan import Hdbscan, hdbscan_labels
from doorpulse.ml.clustering.kmeans import KMeans, nearest_centers
from doorpulse.ml.clustering.mixture import COVARIANCE_TYPES, Mixture, with_memberships
from doorpulse.ml.clustering.points import Points
from doorpulse.ml.clustering.profiles import (
    centroid_gaps,
    group_profiles,
    nearest_groups,
    noise_summary,
)
from doorpulse.ml.clustering.validity import Labelings
from doorpulse.ml.scaling import Standardizer, with_principal_components
from doorpulse.operators.joins import lookup_join
from doorpulse.operators.telemetry import to_readings
from doorpulse.operators.usage import (
    BEHAVIOR_METRICS,
    DOOR_WEEK_KEY,
    compute_behavior_metrics,
    compute_door_totals,
    compute_weekly_totals,
)
from doorpulse.plans.anomalies import BASELINE_WEEK
from doorpulse.plans.behavior import (
    SEGMENT_LABEL,
    SITE_COLUMNS,
    compute_behavior,
    store_behavior,
    write_segment_labels,
)
from doorpulse.reporting import log, report
from doorpulse.schemas import REGISTRY
from doorpulse.session import materialize, run_concurrently
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Warehouse

METRICS = list(BEHAVIOR_METRICS)
NUM_SEGMENTS = 6
DBSCAN_EPS = 0.8
DBSCAN_MIN_SAMPLES = 10
REGISTRY_GROUPINGS = ("installation_environment", "door_type", "usage_scenario")


def standardize(metrics: DataFrame) -> DataFrame:
    """Drop doors missing any of the five metrics and add the standardized metrics as ``features``."""
    complete_metrics = metrics.select("door_id", *METRICS).dropna()
    return Standardizer.fit(complete_metrics, METRICS).with_features(complete_metrics)


def standardized_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the five behavior metrics, the input features for all clustering jobs."""
    z_score_exprs = (
        f"features[{index}] AS z_{name}" for index, name in enumerate(METRICS)
    )
    return _load_standardized_metrics(spark, data_dir).selectExpr(
        "door_id", *z_score_exprs
    )


def behavior_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each door's first two principal components and their explained variance."""
    return with_principal_components(
        _load_standardized_metrics(spark, data_dir), len(METRICS)
    ).drop("features", *METRICS)


def kmeans_segments(
    spark: SparkSession, data_dir: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each door's k-means cluster and its distance to the centroid."""
    points = _load_points(spark, data_dir)
    return points.per_row(nearest_centers(points, KMeans(k))).drop("site")


def segment_map(
    spark: SparkSession, data_dir: str, components: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each door's two PCA coordinates and Gaussian mixture cluster for a scatter plot."""
    standardized = _load_standardized_metrics(spark, data_dir)
    models = fit_together(Points(standardized, "door_id"), [Mixture(components)])
    assignments = with_memberships(
        with_principal_components(standardized, len(METRICS)), models
    )
    return assignments.select("door_id", "pc1", "pc2", "cluster_id", "membership")


def mixture_memberships(
    spark: SparkSession, data_dir: str, components: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each door's Gaussian mixture cluster and membership probability for every covariance type."""
    points = _load_points(spark, data_dir)
    models = fit_together(
        points,
        [Mixture(components, covariance_type) for covariance_type in COVARIANCE_TYPES],
    )
    return with_memberships(points.rows, models).selectExpr(
        f"array({literals(COVARIANCE_TYPES)})[labeling] AS covariance_type",
        "* EXCEPT (features, labeling)",
    )


def dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    eps: float = DBSCAN_EPS,
    min_samples: int = DBSCAN_MIN_SAMPLES,
) -> DataFrame:
    """Cluster doors with DBSCAN. Clusters are numbered in order of their first core door; noise is labeled -1."""
    assignments = materialize(
        _run_dbscan(_load_points(spark, data_dir), Dbscan(eps, min_samples))
    )
    report("DBSCAN", noise_summary(assignments, "cluster_id"))
    return assignments


def dense_group_distances(
    spark: SparkSession,
    data_dir: str,
    eps: float = DBSCAN_EPS,
    min_samples: int = DBSCAN_MIN_SAMPLES,
) -> DataFrame:
    """Return each DBSCAN cluster's distance to its nearest neighbor, in original metric units, not PCA space."""
    standardized = _load_standardized_metrics(spark, data_dir)
    assignments = _run_dbscan(Points(standardized, "door_id"), Dbscan(eps, min_samples))
    return nearest_groups(
        assignments.filter(f"cluster_id <> {NOISE}").join(standardized, "door_id"),
        "cluster_id",
        METRICS,
    )


def hdbscan_segments(
    spark: SparkSession,
    data_dir: str,
    min_cluster_size: int = 25,
    min_samples: int = DBSCAN_MIN_SAMPLES,
    selection_distance: float = DBSCAN_EPS,
) -> DataFrame:
    """Cluster doors with HDBSCAN. Clusters are numbered in order of their first door; noise is labeled -1."""
    points = _load_points(spark, data_dir)
    params = Hdbscan(min_cluster_size, min_samples, selection_distance)
    labels = number_clusters(
        hdbscan_labels(DensityGraph(points, min_samples), [params])
    )
    assignments = materialize(_map_labels_to_doors(points, labels.drop("labeling")))
    report("HDBSCAN", noise_summary(assignments, "cluster_id"))
    return assignments


def tune_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = search.KMEANS_TRIALS,
) -> DataFrame:
    """Tune k-means by silhouette score and save the best trial's labels as ``kmeans_labels``."""
    points = _load_points(spark, data_dir)
    return _save_best_labels(
        "kmeans", points, search.search_kmeans(points, trials), output_dir
    ).drop("noise_pct")


def tune_dbscan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = search.DBSCAN_TRIALS,
) -> DataFrame:
    """Tune DBSCAN by silhouette score and save the best trial's labels as ``dbscan_labels``."""
    points = _load_points(spark, data_dir)
    return _save_best_labels(
        "dbscan", points, search.search_dbscan(points, trials), output_dir
    )


def tune_hdbscan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = search.HDBSCAN_TRIALS,
) -> DataFrame:
    """Tune HDBSCAN by silhouette score and save the best trial's labels as ``hdbscan_labels``."""
    points = _load_points(spark, data_dir)
    return _save_best_labels(
        "hdbscan", points, search.search_hdbscan(points, trials), output_dir
    )


def tune_mixture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = search.MIXTURE_TRIALS,
) -> DataFrame:
    """Tune GMM component count and covariance type by silhouette score and save the best labels as ``gmm_labels``."""
    points = _load_points(spark, data_dir)
    return _save_best_labels(
        "gmm", points, search.search_mixture(points, trials), output_dir
    ).drop("noise_pct")


def door_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kmeans_trials: int = search.KMEANS_TRIALS,
    dbscan_trials: int = search.DBSCAN_TRIALS,
    hdbscan_trials: int = search.HDBSCAN_TRIALS,
    mixture_trials: int = search.MIXTURE_TRIALS,
) -> DataFrame:
    """Tune and compare four clustering methods, and return the behavior table with each method's best labels.

    The Gaussian mixture labels are profiled and stored regardless of which method scores best, because
    a mixture can assign new doors to clusters and provides membership probabilities.
    """
    warehouse = Warehouse(spark, output_dir)
    behavior = store_behavior(Tables(spark, data_dir), warehouse)
    points = Points(standardize(behavior), "door_id")
    search_results = search.search_all(
        points, kmeans_trials, dbscan_trials, hdbscan_trials, mixture_trials
    )
    for method, result in search_results.items():
        log.info("Best %s settings: %s", method, result.best)
    label_columns = [f"cluster_{method}" for method in search_results]
    named_results = zip(label_columns, search_results.values())
    label_dfs = (
        result.labels.selectExpr("site", f"int(cluster) AS {name}")
        for name, result in named_results
    )
    labels = points.per_row(
        reduce(lambda left, right: left.join(right, "site", "left"), label_dfs)
    )
    segments = materialize(
        behavior.join(
            labels.fillna(NOISE, label_columns).drop("site"), "door_id", "left"
        )
    )
    run_concurrently(
        spark,
        [
            partial(write_segment_labels, warehouse, segments),
            lambda: report(
                "The four winners", search.compare_winners(points, search_results)
            ),
            partial(
                report,
                "Mixture segments",
                group_profiles(segments, SEGMENT_LABEL, METRICS, SITE_COLUMNS),
            ),
        ],
    )
    return segments


def door_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each door's silhouette score by registered environment; below 0, another environment fits better."""
    points = _load_points(spark, data_dir)
    assignments, labelings = _build_registry_labelings(
        points, Tables(spark, data_dir)[REGISTRY], ["installation_environment"]
    )
    silhouette_expr = (
        "silhouette"
        if labelings.sizes[0].has_silhouette
        else "double(NULL) AS silhouette"
    )
    scored = lookup_join(
        assignments, labelings.silhouettes(), ["labeling", "site", "cluster"]
    )
    return scored.selectExpr("door_id", "cluster AS environment", silhouette_expr)


def clustering_comparison(
    spark: SparkSession, data_dir: str, groupings: Sequence[str] = REGISTRY_GROUPINGS
) -> DataFrame:
    """Compare how well registry columns separate door behavior, using three cluster validity indices."""
    _, labelings = _build_registry_labelings(
        _load_points(spark, data_dir), Tables(spark, data_dir)[REGISTRY], groupings
    )
    return labelings.compare(groupings)


def cluster_profiles(
    spark: SparkSession, data_dir: str, grouping: str = "usage_scenario"
) -> DataFrame:
    """Return mean metrics and the most common environment and door type for each value of a registry column."""
    tables = Tables(spark, data_dir)
    segments = tables[REGISTRY].select("door_id", grouping).toDF("door_id", "segment")
    doors = materialize(compute_behavior(tables).join(segments, "door_id", "left"))
    return group_profiles(doors, "segment", METRICS, SITE_COLUMNS)


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distances between environment centroids, in original metric units."""
    return centroid_gaps(
        compute_behavior(Tables(spark, data_dir)), "environment", METRICS
    )


def weekly_segment_moves(
    spark: SparkSession,
    data_dir: str,
    baseline_week: date = BASELINE_WEEK,
    components: int = NUM_SEGMENTS,
) -> DataFrame:
    """Assign each door-week to a segment fitted on the baseline week, and flag segment changes."""
    totals = compute_weekly_totals(
        to_readings(Tables(spark, data_dir).logs()), baseline_week
    )
    weekly_metrics = materialize(
        compute_behavior_metrics(totals, keep=DOOR_WEEK_KEY).dropna()
    )
    baseline = weekly_metrics.filter(f"week_start = {literal(baseline_week)}")
    scaler = Standardizer.fit(baseline, METRICS)
    points = Points(scaler.with_features(baseline), "door_id")
    if points.count >= components:
        assignments = with_memberships(
            scaler.with_features(weekly_metrics),
            fit_together(points, [Mixture(components)]),
        )
    else:
        assignments = weekly_metrics.selectExpr(
            "*", "int(NULL) AS cluster_id", "double(NULL) AS membership"
        )
    previous_cluster_expr = "lag(cluster_id) OVER (PARTITION BY door_id ORDER BY week_start) AS previous_cluster_id"
    return assignments.selectExpr(
        *DOOR_WEEK_KEY, "cluster_id", "membership", previous_cluster_expr
    ).selectExpr("*", "coalesce(cluster_id <> previous_cluster_id, false) AS moved")


def _load_standardized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(
        materialize(
            compute_behavior_metrics(
                compute_door_totals(to_readings(Tables(spark, data_dir).logs()))
            )
        )
    )


def _load_points(spark: SparkSession, data_dir: str) -> Points:
    return Points(_load_standardized_metrics(spark, data_dir), "door_id")


def _map_labels_to_doors(points: Points, labels: DataFrame) -> DataFrame:
    assignments = points.per_row(labels).withColumn(
        "cluster_id", expr(f"int(coalesce(cluster, {NOISE}))")
    )
    return assignments.drop("site", "cluster")


def _run_dbscan(points: Points, params: Dbscan) -> DataFrame:
    labels = number_clusters(
        materialize(dbscan_labels(graph_for(points, [params]), [params]))
    )
    return _map_labels_to_doors(points, labels).selectExpr(
        "door_id", "cluster_id", "coalesce(is_core, false) AS is_core"
    )


def _save_best_labels(
    method: str, points: Points, search_result: search.Search, output_dir: str | None
) -> DataFrame:
    Warehouse(points.spark, output_dir).replace(
        f"{method}_labels", _map_labels_to_doors(points, search_result.labels)
    )
    log.info("Best %s settings: %s", method, search_result.best)
    return search_result.trials


def _build_registry_labelings(
    points: Points, registry: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Labelings]:
    """Use each registry column's values as cluster labels. Doors without a value are treated as noise."""
    assignments = (
        points.per_row()
        .join(registry, "door_id")
        .selectExpr(
            "door_id",
            "site",
            f"posexplode(array({', '.join(columns)})) AS (labeling, cluster)",
        )
        .filter("cluster IS NOT NULL")
    )
    labels = assignments.groupBy("labeling", "site", "cluster").agg(
        expr("count(*) AS weight")
    )
    return assignments, Labelings(points, labels, len(columns))
