"""Feature standardization and principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from doorpulse.functions.sql import literal


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler holding each column's mean and population standard deviation (0 for constant columns)."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        mean_exprs = ", ".join(f"avg(double({name}))" for name in columns)
        stddev_exprs = ", ".join(
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)" for name in columns
        )
        stats = df.selectExpr(f"array({mean_exprs})", f"array({stddev_exprs})").first()
        return cls(dict(zip(columns, stats[0])), dict(zip(columns, stats[1])))

    def z_score(self, column: str) -> str:
        """Return a SQL expression for the column's z-score. Nulls are mean-imputed, and constant columns yield 0."""
        if not self.deviations[column]:
            return "0D"
        return f"coalesce((double({column}) - {literal(self.means[column])}) / {literal(self.deviations[column])}, 0)"

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the array of all standardized columns."""
        return df.selectExpr(
            "*", f"array({', '.join(map(self.z_score, self.means))}) AS features"
        )


def with_principal_components(
    df: DataFrame, num_features: int, num_components: int = 2
) -> DataFrame:
    """Add the projections ``pc1``, ``pc2``, ... of centered ``features`` and their explained variance ratios.

    The covariance matrix is computed in a single aggregation. Each component's sign is chosen so that its
    largest-magnitude loading is positive, which keeps plots from flipping between runs.
    """
    pairs = product(range(num_features), repeat=2)
    cov_exprs = ", ".join(
        f"coalesce(covar_pop(features[{min(pair)}], features[{max(pair)}]), 0)"
        for pair in pairs
    )
    covariance = np.reshape(
        df.selectExpr(f"array({cov_exprs})").first()[0], (num_features, num_features)
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = variances.clip(0)
    projection_exprs, variance_ratio_exprs = [], []
    for pc in range(1, num_components + 1):
        component = eigenvectors[:, -pc]
        component = component * np.sign(component[np.abs(component).round(12).argmax()])
        projection = " + ".join(
            f"features[{index}] * {literal(loading)}"
            for index, loading in enumerate(component)
        )
        projection_exprs.append(f"{projection} AS pc{pc}")
        variance_ratio_exprs.append(
            f"try_divide({literal(variances[-pc])}, {literal(variances.sum())}) AS pc{pc}_variance_ratio"
        )
    return df.selectExpr("*", *projection_exprs, *variance_ratio_exprs)
