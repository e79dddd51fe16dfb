"""Near-duplicate detection with SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index buckets
fingerprints by their bytes at given positions. Within a bucket, matching bytes are counted for each pair,
and pairs that reach that minimum are verified by exact Hamming distance.

One byte has only 256 values, so bucket keys use enough byte positions to keep the buckets small. Every
near-duplicate pair collides in the bucket keyed by its first matching positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr, inline, lit

from doorpulse.llm.batches import iter_chunks, enumerate_groups
from doorpulse.llm.corpus import (
    DOC_TYPE,
    MAX_DOC_ID,
    select_keyed_texts,
    join_materialized,
    map_texts,
    select_keyed_rows,
    exclude_documents,
)
from doorpulse.ml.clustering.components import component_roots, connected_components
from doorpulse.session import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256
HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Components are the transitive closure of pairs whose fingerprints differ in at most ``max_distance``
    bits. Null, empty and blank texts have fingerprint 0 and are matched as usual; repeated rows count as
    duplicates. ``max_bucket_size`` only affects how the work is split, not the result.
    """
    grouped = _with_group_representative(
        documents, shingle_words, max_distance, max_bucket_size
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", f"nullif(first.id, {MAX_DOC_ID}) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group: the one with the smallest id, deduplicated if repeated."""
    grouped = _with_group_representative(
        documents, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    duplicate_keys = materialize_as_parquet(
        grouped.groupBy("doc", expr("doc = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = exclude_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays").select("doc")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = join_materialized(
        select_keyed_rows(documents), repeated_keys, ["doc"], "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc"]).select("row.*"))


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc``, ``doc_id`` and a ``fingerprint`` of the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """
    schema = f"doc {DOC_TYPE}, doc_id bigint, fingerprint bigint"
    return map_texts(
        select_keyed_texts(documents),
        partial(_fingerprint_batches, shingle_words),
        schema,
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) that give the same connected components as all near-duplicate pairs.

    ``distinct_df`` must hold materialized, distinct fingerprints. A bucket over ``max_bucket_size`` is split
    on additional byte positions, up to the number a near-duplicate pair must share. Its entries then differ
    in at most ``max_distance`` bytes, which bounds its size regardless of the corpus.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    n_fingerprints = distinct_df.count()
    key_length = next(
        (
            length
            for length in range(1, min_shared_bytes)
            if 8 * n_fingerprints <= max_bucket_size * 256**length
        ),
        min_shared_bytes,
    )
    postings = distinct_df.select(
        "fingerprint", inline(_position_masks(key_length, max_distance))
    ).withColumn("bytes", expr("fingerprint & mask"))
    bucket_key = ["mask", "bytes"]
    oversized_buckets = materialize_as_parquet(
        postings.groupBy(bucket_key).count().filter(f"count > {max_bucket_size}")
    )
    buckets = (
        join_materialized(postings, oversized_buckets, bucket_key)
        .selectExpr(
            "fingerprint", "explode(IF(count IS NULL, array(mask), finer)) AS mask"
        )
        .groupBy("mask", expr("fingerprint & mask"))
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return (
        buckets.select("members")
        .mapInArrow(
            partial(_build_edge_batches, max_distance), "src bigint, dst bigint"
        )
        .distinct()
    )


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Add each row's group representative as ``first``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints_df = materialize_as_parquet(
        compute_fingerprints(documents, shingle_words)
    )
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), count("*").alias("copies")
        )
    )
    edges = find_near_duplicate_edges(
        distinct_df, max_distance, max_bucket_size
    ).withColumn("graph", lit(0))
    components = materialize_as_parquet(
        connected_components(edges).selectExpr("node AS fingerprint", "component")
    )
    members = materialize_as_parquet(
        join_materialized(distinct_df, components, ["fingerprint"])
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "fingerprint", "doc", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = materialize_as_parquet(
        members.groupBy("component").agg(F.min("doc").alias("first"))
    )
    representative_lookup = materialize_as_parquet(
        join_materialized(members, representatives, ["component"], "inner").select(
            "fingerprint", "first"
        )
    )
    return join_materialized(
        fingerprints_df, representative_lookup, ["fingerprint"]
    ).withColumn("first", coalesce("first", "doc"))


def _position_masks(key_length: int, max_distance: int) -> Column:
    """Build a bit mask for each possible set of a near-duplicate pair's first ``key_length`` matching bytes.

    Each mask is paired with the ``finer`` masks that extend it, which are used to split oversized buckets.
    """

    def build_mask(positions: tuple[int, ...]) -> str:
        mask_bytes = bytes(
            255 * (position in positions) for position in range(_FINGERPRINT_BYTES)
        )
        return f"{int.from_bytes(mask_bytes, 'little', signed=True)}L"

    masks_by_prefix: dict[str, list[str]] = {}
    for positions in combinations(
        range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
    ):
        masks_by_prefix.setdefault(build_mask(positions[:key_length]), []).append(
            build_mask(positions)
        )
    entries = (
        f"struct({prefix} AS mask, array({', '.join(masks)}) AS finer)"
        for prefix, masks in masks_by_prefix.items()
    )
    return expr(f"array({', '.join(entries)})")


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes = [
            _hash_shingles(text, shingle_words)
            for text in chunk["text"].cast(pa.large_binary()).to_pylist()
        ]
        shingle_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
        bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(
                bin_offsets + byte, minlength=256 * len(shingle_counts)
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in np.concatenate(hashes)
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
            .T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        yield chunk.select(["doc", "doc_id"]).append_column(
            "fingerprint", pa.array(bits.view("<i8").ravel())
        )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


def _build_edge_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one offset at a time, and merge the matches into a union-find forest."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_idx, positions = enumerate_groups(bucket_sizes)
        n_remaining = bucket_sizes[bucket_idx] - 1 - positions
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left_idx = np.arange(len(members))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left_idx = left_idx[n_remaining[left_idx] >= offset]
            diff_bits = (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                shared_bytes >= _FINGERPRINT_BYTES - max_distance
            )
            match_idx = left_idx[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            left_roots = roots[node_idx[match_idx]]
            right_roots = roots[node_idx[match_idx + offset]]
            if (left_roots != right_roots).any():
                roots = component_roots(len(nodes), left_roots, right_roots)[roots]
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"src": nodes[roots[is_non_root]], "dst": nodes[is_non_root]}
        )
