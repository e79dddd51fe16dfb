"""Clustering input, with identical feature vectors deduplicated into weighted points."""

from __future__ import annotations

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorpulse.functions.sql import exprs, literal
from doorpulse.ml import SEED
from doorpulse.ml.arrays import to_matrix
from doorpulse.ml.sampling import deterministic_uniform
from doorpulse.operators.joins import lookup_join
from doorpulse.session import materialize, get_task_count

SAMPLE_SIZE = 4096
MIN_POINTS_PER_TASK = 1000

_SQUARED_NORM = "aggregate(features, 0D, (total, x) -> total + x * x)"


class WeightedSample(NamedTuple):
    """Sampled points with importance weights, so that weighted sums estimate sums over the full dataset."""

    points: np.ndarray
    weights: np.ndarray


class Points:
    """Rows with a unique key and ``features``, together with their distinct feature vectors (*sites*).

    All algorithms operate on ``sites`` (site, weight, features), so duplicate vectors are processed once
    and get the same label. Site ids are ordered by each site's minimum key.
    """

    def __init__(
        self, df: DataFrame, key: str, seed: int = SEED, sample_size: int = SAMPLE_SIZE
    ):
        self.rows = df.select(key, "features")
        self.key = key
        self.seed = seed
        self.sample_size = sample_size
        self.spark = df.sparkSession
        self.count = df.count()
        self.tasks = get_task_count(
            self.spark, math.ceil(self.count / MIN_POINTS_PER_TASK)
        )
        uniform_expr = f"{deterministic_uniform('first_key', seed)} AS draw"
        self._drawn_sites = materialize(
            self.rows.groupBy("features")
            .agg(*exprs("count(*) AS weight", f"min({key}) AS first_key"))
            .repartitionByRange(self.tasks, "first_key")
            .sortWithinPartitions("first_key")
            .selectExpr(
                "monotonically_increasing_id() AS site",
                "weight",
                "features",
                uniform_expr,
            )
        )
        self.sites = self._drawn_sites.drop("draw")
        self.site_count, self.dimensions, self._squares = self.sites.selectExpr(
            "count(*)",
            "coalesce(max(size(features)), 1)",
            f"sum(weight * {_SQUARED_NORM})",
        ).first()

    @cached_property
    def sample(self) -> WeightedSample:
        """An importance sample of about one to three times ``sample_size`` sites, used to initialize models.

        The sampling probability has three equal parts: uniform, by weight, and by squared distance from the
        origin (the mean of standardized features). This covers high-weight sites and outliers (Bachem et al., 2018).
        """
        distance_term = f"coalesce(try_divide(weight * {_SQUARED_NORM}, {literal(self._squares)}), 0)"
        probability = f"least(1, {self.sample_size} * (1 / {self.site_count} + weight / {self.count} + {distance_term}))"
        sample_df = self._drawn_sites.filter(f"draw < {probability}").withColumn(
            "weight", expr(f"weight / {probability}")
        )
        table = sample_df.toArrow().sort_by("site")
        return WeightedSample(to_matrix(table["features"]), table["weight"].to_numpy())

    def even_sample(self, size: int) -> np.ndarray:
        """Return a uniform sample of approximately ``size`` sites."""
        table = (
            self._drawn_sites.filter(f"draw * {self.site_count} < {size}")
            .select("features")
            .toArrow()
        )
        return (
            to_matrix(table["features"])
            if len(table)
            else np.empty((0, self.dimensions))
        )

    def per_row(self, site_values: DataFrame | None = None) -> DataFrame:
        """Return each row's key and ``site``, left-joined to ``site_values`` if given. Unmatched sites get nulls."""
        sites_df = self.sites.select("site", "features")
        if site_values is not None:
            sites_df = sites_df.join(site_values, "site", "left")
        return lookup_join(self.rows, sites_df, ["features"], "inner").drop("features")
