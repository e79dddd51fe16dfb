"""Brute-force reference implementations of the clustering algorithms and metrics, using all pairs of points."""

from __future__ import annotations

import numpy as np
import pandas as pd


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each point with the smallest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def dbscan(
    points: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    is_neighbor = pairwise_distances(points) <= eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    core_labels = np.unique(
        connected_components(is_neighbor[is_core][:, is_core]), return_inverse=True
    )[1]
    return (
        np.array([min(core_labels[row[is_core]], default=-1) for row in is_neighbor]),
        is_core,
    )


def hdbscan(
    points: np.ndarray,
    min_cluster_size: int,
    min_samples: int,
    selection_distance: float,
) -> np.ndarray:
    """Compute HDBSCAN labels by splitting the mutual-reachability hierarchy top-down, one level at a time."""
    labels = np.full(len(points), -1)
    if len(points) <= min_samples:
        return labels
    distances = pairwise_distances(points)
    core_distances = np.sort(distances, axis=1)[:, min_samples]
    merge_distances = _minimax_distances(
        np.maximum(distances, np.maximum.outer(core_distances, core_distances))
    )

    def select_clusters(
        members: np.ndarray, birth_lambda: float | None
    ) -> tuple[float, list[np.ndarray]]:
        active, stability, children = members, 0.0, [members]
        while len(children) == 1:
            active = children[0]
            level, remaining, children = (
                merge_distances[active[0], active].max(),
                active,
                [],
            )
            while len(remaining):
                in_component = (merge_distances[remaining[0], remaining] < level) | (
                    remaining == remaining[0]
                )
                children += (
                    [remaining[in_component]]
                    if in_component.sum() >= min_cluster_size
                    else []
                )
                remaining = remaining[~in_component]
            num_removed = len(active) - (len(children[0]) if len(children) == 1 else 0)
            stability += num_removed * (1 / max(level, 1e-12) - (birth_lambda or 0))
        subtrees = [select_clusters(child, 1 / level) for child in children]
        child_stability = sum(value for value, _ in subtrees)
        is_selected = birth_lambda is not None and (
            stability >= child_stability or level < selection_distance
        )
        return max(stability, child_stability), (
            [members]
            if is_selected
            else [cluster for _, clusters in subtrees for cluster in clusters]
        )

    for label, cluster in enumerate(
        sorted(select_clusters(np.arange(len(points)), None)[1], key=min)
    ):
        labels[cluster] = label
    return labels


def _minimax_distances(weights: np.ndarray) -> np.ndarray:
    """Compute all-pairs minimax path distances using Prim's algorithm."""
    result, visited = np.zeros_like(weights), [0]
    min_weights = weights[0].copy()
    parents = np.zeros(len(weights), dtype=int)
    for _ in range(len(weights) - 1):
        min_weights[visited] = np.inf
        node = min_weights.argmin()
        result[node, visited] = result[visited, node] = np.maximum(
            result[parents[node], visited], min_weights[node]
        )
        visited.append(node)
        parents[weights[node] < min_weights] = node
        min_weights = np.minimum(min_weights, weights[node])
    return result


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    mean_distances = (
        pairwise_distances(points)
        @ membership
        / np.maximum(membership.sum(axis=0) - membership, 1)
    )
    a = mean_distances[membership]
    b = np.where(membership, np.inf, mean_distances).min(axis=1)
    return np.where(
        membership @ membership.sum(axis=0) > 1,
        (b - a) / np.maximum(np.maximum(a, b), 1e-300),
        0,
    )


def trial_score(points: np.ndarray, labels: np.ndarray) -> float:
    non_noise = labels >= 0
    num_clusters = len(set(labels[non_noise]))
    return (
        silhouettes(points[non_noise], labels[non_noise]).mean()
        if 2 <= num_clusters <= non_noise.sum() / 2
        else -1.0
    )


def centroid_indices(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Davies-Bouldin and Calinski-Harabasz indices."""
    groups = [points[labels == label] for label in np.unique(labels)]
    centers = np.array([group.mean(axis=0) for group in groups])
    scatter = np.array(
        [
            np.linalg.norm(group - center, axis=1).mean()
            for group, center in zip(groups, centers)
        ]
    )
    center_distances = pairwise_distances(centers)
    ratios = np.add.outer(scatter, scatter) / np.where(
        center_distances > 0, center_distances, np.inf
    )
    within = sum(
        ((group - center) ** 2).sum() for group, center in zip(groups, centers)
    )
    between = ((points - points.mean(axis=0)) ** 2).sum() - within
    variance_ratio = (
        between / (len(groups) - 1) / (within / (len(points) - len(groups)))
        if within
        else 1
    )
    return ratios.max(axis=1).mean(), variance_ratio


def kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over `n_init` runs of Lloyd's algorithm with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            squared_distances = (
                ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            )
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        for _ in range(100):
            squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            centers = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    table = pd.crosstab(labels_a, labels_b).to_numpy()
    cell_pairs, row_pairs, column_pairs, total_pairs = (
        (n * (n - 1) / 2).sum()
        for n in (table, table.sum(1), table.sum(0), table.sum())
    )
    expected_pairs = row_pairs * column_pairs / total_pairs
    return (cell_pairs - expected_pairs) / (
        (row_pairs + column_pairs) / 2 - expected_pairs
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )
