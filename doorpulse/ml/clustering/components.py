"""Connected components for multiple graphs at once.

Edges have columns ``graph``, ``src`` and ``dst``. The result has ``graph``, ``node`` and ``component`` for
every node that appears in an edge. Each component is identified by its smallest node id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from doorpulse.operators.joins import lookup_join_by_row_count, lookup_join
from doorpulse.session import materialize, materialize_as_parquet

MAX_EDGES_PER_TASK = 1_000_000

_SCHEMA = "graph int, node bigint, component bigint"


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Contract the graphs with joins until each fits in one task, then compute their components locally.

    Each contraction merges nodes that select the same neighbor (Lacki et al., 2018). Neighbors are selected
    by random priority, so even a long chain shrinks by a constant factor per iteration.
    """
    edges = materialize(edges.select("graph", "src", "dst"))
    contractions = []
    while max_graph_size(edges) > max_edges_per_task:
        mapping_df = materialize_as_parquet(
            _contract_by_neighbor(edges, seed=len(contractions))
        )
        contractions.append(mapping_df)
        edges = materialize_as_parquet(
            _deduplicate_edges(relabel_nodes(edges, mapping_df, "src", "dst"))
        )
    components_df = edges.groupBy("graph").applyInArrow(
        _compute_local_components, _SCHEMA
    )
    for mapping_df in reversed(contractions):
        components_df = relabel_nodes(
            mapping_df, materialize_as_parquet(components_df), "component"
        )
    return components_df


def components_by_block(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components for edges partitioned into bounded-size blocks by the ``block`` column.

    Components are computed within each block first. If blocks group nearby nodes, few cross-block edges remain.
    """
    local_components_df = materialize(
        edges.groupBy("graph", "block")
        .applyInArrow(_compute_local_components, _SCHEMA)
        .selectExpr(
            "*",
            "lag(component) OVER (PARTITION BY graph, node ORDER BY component) AS other",
        )
        .filter("NOT component <=> other")
    )
    cross_block_edges_df = _deduplicate_edges(
        local_components_df.selectExpr("graph", "component AS src", "other AS dst")
    )
    global_components_df = materialize_as_parquet(
        connected_components(cross_block_edges_df, max_edges_per_task)
    )
    return relabel_nodes(
        local_components_df.filter("other IS NULL").drop("other"),
        global_components_df,
        "component",
    )


def max_graph_size(df: DataFrame) -> int:
    """Return the row count of the largest graph."""
    return df.groupBy("graph").count().selectExpr("coalesce(max(count), 0)").first()[0]


def relabel_nodes(df: DataFrame, components_df: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in the given columns with their component ids, leaving unmatched nodes unchanged."""
    for column in columns:
        lookup_df = components_df.selectExpr(
            "graph", f"node AS {column}", "component AS _new"
        )
        df = (
            lookup_join_by_row_count(df, lookup_df, ["graph", column])
            .withColumn(column, coalesce("_new", column))
            .drop("_new")
        )
    return df


def index_nodes(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and each edge's source and destination as indices into them."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, indices[: len(src)], indices[len(src) :]


def minimum_spanning_forest(
    num_nodes: int, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the edge mask of a minimum spanning forest over nodes 0 to ``num_nodes`` - 1 (Boruvka's algorithm)."""
    in_forest = np.zeros(len(src), dtype=bool)
    edges = np.argsort(weights, kind="stable")
    src, dst = src[edges], dst[edges]
    while (crosses_components := src != dst).any():
        src = src[crosses_components]
        dst = dst[crosses_components]
        edges = edges[crosses_components]
        min_edge_idx = np.full(num_nodes, len(edges))
        for endpoints in (src, dst):
            np.minimum.at(min_edge_idx, endpoints, np.arange(len(edges)))
        selected_idx = min_edge_idx[min_edge_idx < len(edges)]
        in_forest[edges[selected_idx]] = True
        root = component_roots(num_nodes, src[selected_idx], dst[selected_idx])
        src, dst = root[src], root[dst]
    return in_forest


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``num_nodes`` - 1."""
    parent = np.arange(num_nodes)
    while (crosses_components := parent[src] != parent[dst]).any():
        src = parent[src[crosses_components]]
        dst = parent[dst[crosses_components]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, src, dst = index_nodes(edges["src"].to_numpy(), edges["dst"].to_numpy())
    graph_ids = pa.repeat(edges["graph"][0], len(nodes))
    return pa.table(
        {
            "graph": graph_ids,
            "node": nodes,
            "component": nodes[component_roots(len(nodes), src, dst)],
        }
    )


def _contract_by_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS ahead"
    )
    selected_neighbors_df = (
        edges.selectExpr("graph", "explode(array(src, dst)) AS node", min_hash_endpoint)
        .groupBy("graph", "node")
        .agg(expr(f"min_by(ahead, xxhash64({seed}, ahead)) AS pick"))
    )
    component_ids_df = selected_neighbors_df.groupBy("graph", "pick").agg(
        expr("min(node) AS component")
    )
    return lookup_join(
        selected_neighbors_df, component_ids_df, ["graph", "pick"], "inner"
    ).drop("pick")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("src <> dst").selectExpr(
        "graph", "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return canonical_df.distinct()
