"""Utilities for converting feature vectors between Spark's Arrow batches and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_ENTRIES = 1 << 15


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow column with one entry per row. Additional axes become nested arrays."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, to_column(values.reshape(-1, *values.shape[2:]))
    )


def apply_to_features(
    func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to batches of the ``features`` column as a vectorized Arrow UDF."""
    udf = arrow_udf(lambda vectors: to_column(func(to_matrix(vectors))), return_type)
    return udf("features")


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, using differences so that identical points give exactly 0."""
    sq_distances = np.zeros((len(points), len(other_points)))
    for coords, other_coords in zip(points.T, np.ascontiguousarray(other_points.T)):
        difference = coords[:, None] - other_coords
        difference *= difference
        sq_distances += difference
    return sq_distances


def find_nearest_neighbors(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest neighbor in ``candidates`` and the distance to it."""
    chunks = iter_row_chunks(len(points), len(candidates))
    nearest_idx = np.concatenate(
        [
            squared_distances(points[chunk], candidates).argmin(axis=1)
            for chunk in chunks
        ]
    )
    return nearest_idx, np.linalg.norm(points - candidates[nearest_idx], axis=1)


def min_box_distances(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Compute pairwise minimum distances between two sets of axis-aligned bounding boxes."""
    sq_distances = np.zeros((len(low), len(other_low)))
    for axis in range(low.shape[1]):
        gap_above = other_low[:, axis] - high[:, axis, None]
        gap_below = low[:, axis, None] - other_high[:, axis]
        sq_distances += np.maximum(gap_above, gap_below).clip(0) ** 2
    return np.sqrt(sq_distances)


def iter_row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices sized so that each chunk of the matrix fits in the CPU cache."""
    chunk_size = max(1, CHUNK_ENTRIES // max(1, num_columns))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )
