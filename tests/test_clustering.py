"""Tests comparing clustering methods with brute force. Blocks, tiles and samples are kept small to force many of each."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pytest
from doorpulse.ml.clustering.components import connected_components
from doorpulse.ml.clustering.points import Points
from doorpulse.session import create_small_df


def as_points(spark, matrix, **options) -> Points:
    rows = [
        {"key": f"{index:05d}", "features": list(map(float, row))}
        for index, row in enumerate(matrix)
    ]
    return Points(
        create_small_df(spark, rows, "key string, features array<double>").repartition(
            3
        ),
        "key",
        **options,
    )


def collect_row_labels(points: Points, labels, num_labelings: int) -> list[np.ndarray]:
    """Return an array of per-row labels for each labeling, with clusters renumbered in cluster ID order."""
    sites = points.per_row().toPandas().sort_values("key")["site"]
    labels_pdf = labels.toPandas()
    clusters = (
        sites.map(labels_pdf[labels_pdf.labeling == index].set_index("site")["cluster"])
        for index in range(num_labelings)
    )
    return [
        (cluster.rank(method="dense").fillna(0) - 1).to_numpy(int)
        for cluster in clusters
    ]


@pytest.fixture(scope="module")
def blobs() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    true_labels = rng.integers(6, size=1500)
    centers = np.vstack([3 * np.eye(5), np.zeros(5)]) - 0.5
    return (
        centers[true_labels]
        + rng.normal(size=(1500, 5)) * (0.1 + 0.05 * true_labels[:, None]),
        true_labels,
    )


@pytest.fixture(scope="module")
def rough() -> np.ndarray:
    """Return blobs of varying density, a long chain, a grid with tied distances, duplicate points and outliers."""
    rng = np.random.default_rng(2)
    parts = [
        rng.normal(center, stddev, (120, 3))
        for center, stddev in [(0, 0.1), (0.6, 0.15), (3, 0.6), (-3, 0.3)]
    ]
    parts.append(np.column_stack([np.arange(80) * 0.11, np.full(80, 8), np.zeros(80)]))
    parts.append(np.indices((4, 4, 4)).reshape(3, -1).T * 0.25 + [6, -6, 0])
    parts += [np.tile([-6.0, 6, 0], (300, 1)), np.tile([-6.0, 6.5, 0], (7, 1))]
    parts += [rng.uniform(-9, 9, (40, 3)), [[200, 0, 0]]]
    return rng.permutation(np.vstack(parts))


def test_connected_components_of_chain_and_star_graphs_too_large_for_one_task(spark):
    chain = [(0, node, node + 1) for node in range(150) if node != 99]
    star = [(1, 500, node) for node in range(1, 100)]
    edges = spark.createDataFrame(chain + star, "graph int, src long, dst long")
    actual = sorted(
        map(
            tuple,
            connected_components(edges, 20)
            .select("graph", "node", "component")
            .collect(),
        )
    )
    chain_components = [(0, node, 0 if node < 100 else 100) for node in range(151)]
    assert actual == chain_components + [(1, node, 1) for node in [*range(1, 100), 500]]
