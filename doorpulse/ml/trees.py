"""A binary tree with axis-aligned splits, stored in flat arrays."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps a node's samples and depth to the feature and threshold to split on, or None for a leaf.
SplitFunction = Callable[[np.ndarray, int], tuple[int, float] | None]


class SplitTree(NamedTuple):
    """Parallel arrays indexed by node. The right child is at ``left + 1``, and a leaf is its own left child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    size: np.ndarray


def grow_tree(samples: np.ndarray, split_fn: SplitFunction) -> SplitTree:
    """Split nodes breadth-first until ``split_fn`` returns None. Samples equal to a threshold go left."""
    nodes, queue = [], deque([(samples, 0)])
    while queue:
        node_samples, depth = queue.popleft()
        if split := split_fn(node_samples, depth):
            nodes.append(
                (*split, len(nodes) + len(queue) + 1, depth, len(node_samples))
            )
            right_mask = node_samples[:, split[0]] > split[1]
            queue.extend(
                [
                    (node_samples[~right_mask], depth + 1),
                    (node_samples[right_mask], depth + 1),
                ]
            )
        else:
            nodes.append((0, np.inf, len(nodes), depth, len(node_samples)))
    return SplitTree(*map(np.array, zip(*nodes)))


def find_leaves(tree: SplitTree, samples: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each sample."""
    row_idx = np.arange(len(samples))
    node_idx = np.zeros(len(samples), dtype=np.int64)
    for _ in range(tree.depth[-1]):
        node_idx = tree.left[node_idx] + (
            samples[row_idx, tree.feature[node_idx]] > tree.threshold[node_idx]
        )
    return node_idx
