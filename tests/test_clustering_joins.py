"""Tests that tables with one row per site and trial are not broadcast, however small Spark's size estimate is."""

from __future__ import annotations

import numpy as np
from doorpulse.ml.clustering.components import relabel_nodes
from doorpulse.session import materialize_as_parquet
from tests.helpers import as_tuples, get_physical_plan, values


def test_many_rows_in_small_files_are_not_broadcast(spark):
    components = materialize_as_parquet(
        spark.range(300_000).selectExpr(
            "int(id / 1000) AS graph", "id % 1000 AS node", "0L component"
        )
    )
    nodes = values(spark, "(1, 5L), (1, 5000L)", "graph, src")
    relabeled_df = relabel_nodes(nodes, components, "src")
    assert "Broadcast" not in get_physical_plan(relabeled_df)
    assert as_tuples(relabeled_df) == [(1, 0), (1, 5000)]
    assert "Broadcast" in get_physical_plan(
        relabel_nodes(nodes, components.filter("graph = 1"), "src")
    )
