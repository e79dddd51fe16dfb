"""Latent semantic analysis of passages using hashed TF-IDF vectors and a distributed randomized SVD.

The passage-term matrix A is never materialized. Each task computes its passages' contribution to A.T @ A @ Omega
for a thin random matrix Omega. Spark sums the partial products, and the right singular vectors are recovered from
that sketch with the Nystrom method (Halko, Martinsson and Tropp, 2011). Only results with one row per hashed
term are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from doorpulse.llm.batches import (
    iter_chunks,
    enumerate_groups,
    concat_ranges,
    release_memory,
    run_start_mask,
    split_terms,
    group_offsets,
)
from doorpulse.llm.corpus import map_texts
from doorpulse.ml import SEED
from doorpulse.operators.frames import union_all
from doorpulse.session import sent_to_tasks, materialize_as_parquet

RANK = 128
NUM_TERM_BUCKETS = 1 << 15
SEGMENT_WORDS = 16
PASSAGE_WORDS = 2 * SEGMENT_WORDS

_PADDING_TERM = NUM_TERM_BUCKETS
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 1024
_TERM_CHUNK_BYTES = 1 << 19
_PASSAGES_PER_TASK = 5_000_000
_SKETCH_BLOCKS = 256
_SKETCH_PARTS = 8


class Passages:
    """Texts split into segments of hashed terms. A passage is two adjacent segments, so passages overlap by half.

    ``segments`` has one row of terms per segment. For each passage, ``first`` is the index of its first segment,
    ``owner`` is the index of its text, and ``start`` is its word offset in that text. Texts without words have no
    passages. The input is either strings or the binary output of ``materialize_terms``, in which words that
    hash to the same term are indistinguishable.
    """

    def __init__(self, texts: pa.Array):
        self.hashes, self.counts = _hash_words(texts)
        self.offsets = group_offsets(self.counts)
        segment_counts = np.where(
            self.counts > 0, np.maximum(-(-self.counts // SEGMENT_WORDS), 2), 0
        )
        run_lengths = np.column_stack(
            [self.counts, segment_counts * SEGMENT_WORDS - self.counts]
        ).ravel()
        terms = np.full(segment_counts.sum() * SEGMENT_WORDS, _PADDING_TERM, np.int32)
        terms[np.tile([True, False], len(segment_counts)).repeat(run_lengths)] = (
            hashes_to_terms(self.hashes)
        )
        self.segments = terms.reshape(-1, SEGMENT_WORDS)
        self.owner, index_in_text = enumerate_groups(np.maximum(segment_counts - 1, 0))
        self.first = group_offsets(segment_counts)[self.owner] + index_in_text
        self.start = index_in_text * SEGMENT_WORDS
        self.terms = self.segments.take(self.first[:, None] + [0, 1], axis=0).reshape(
            -1, PASSAGE_WORDS
        )
        self.terms.sort()

    def words_of(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.hashes[self.offsets[text] : self.offsets[text] + self.counts[text]]

    def holding(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the passage index for each span of ``length`` words starting at ``positions`` in ``hashes``.

        Spans that extend past the end of their text get -1.
        """
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        passage_indices = (
            np.searchsorted(self.offsets[self.owner] + self.start, positions, "right")
            - 1
        )
        return np.where(
            positions + length
            <= self.offsets[text_indices] + self.counts[text_indices],
            passage_indices,
            -1,
        )

    @cached_property
    def is_new_term(self) -> np.ndarray:
        """Mask over the sorted ``terms`` that marks the first occurrence of each term in each passage."""
        is_new = run_start_mask(self.terms.ravel()).reshape(self.terms.shape)
        is_new[:, 0] = True
        return is_new

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the TF-IDF vectors. The k-th repeat of a term adds 2k + 1 to its squared frequency."""
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        repeat_index = positions - np.maximum.accumulate(
            self.is_new_term * positions, axis=1
        )
        return np.sqrt(((idf**2).take(self.terms) * (2 * repeat_index + 1)).sum(axis=1))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term frequencies by a matrix with one row per term."""
        sums = np.empty((len(self.segments), matrix.shape[1]), np.float32)
        step = _ROW_BATCH_SIZE // SEGMENT_WORDS
        for row in range(0, len(sums), step):
            matrix.take(self.segments[row : row + step].T, axis=0).sum(
                axis=0, out=sums[row : row + step]
            )
        # A passage's index never exceeds that of its first segment, so the result can overwrite the segment sums.
        products = sums[: len(self.first)]
        for first_segments, block in zip(
            _iter_row_blocks(self.first), _iter_row_blocks(products)
        ):
            np.add(
                sums.take(first_segments, axis=0),
                sums.take(first_segments + 1, axis=0),
                out=block,
            )
        return products

    def add_transposed(self, passage_vectors: np.ndarray, total: np.ndarray) -> None:
        """Add each passage's vector to the rows of ``total`` for its terms, once per occurrence.

        Occurrences are sorted by term. Terms with the same frequency are summed together, gathered in blocks
        that fit in the CPU cache.
        """
        segment_sums = np.zeros(
            (len(self.segments), passage_vectors.shape[1]), np.float32
        )
        segment_sums[self.first] = passage_vectors
        for first_segments, block in zip(
            _iter_row_blocks(self.first), _iter_row_blocks(passage_vectors)
        ):
            segment_sums[first_segments + 1] += block
        flat_terms = self.segments.ravel()
        segment_indices = (
            np.argsort(flat_terms.astype(np.uint16), kind="stable") // SEGMENT_WORDS
        )
        counts = np.bincount(flat_terms)[:NUM_TERM_BUCKETS]
        starts = group_offsets(counts)
        order = np.argsort(counts)
        for frequency_group in np.split(
            order, np.flatnonzero(np.diff(counts[order], prepend=0))
        )[1:]:
            for offsets in _iter_row_blocks(
                np.arange(counts[frequency_group[0]])[:, None]
            ):
                for terms in _iter_row_blocks(
                    frequency_group, _ROW_BATCH_SIZE // len(offsets)
                ):
                    total[terms] += segment_sums.take(
                        segment_indices.take(starts[terms] + offsets), axis=0
                    ).sum(axis=0)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term buckets."""
    return hashes.astype("<u2") & np.uint16(NUM_TERM_BUCKETS - 1)


def materialize_terms(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms`` (two bytes per word) and materialize, so later scans skip tokenizing and hashing."""
    schema_df = df.drop("text").selectExpr("*", "binary('') AS terms")
    return materialize_as_parquet(
        map_texts(df, _encode_term_batches, schema_df.schema.toNullable().toDDL())
    )


def _encode_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 4 << 20):
        hashes, counts = _hash_words(chunk["text"])
        buffers = map(
            pa.py_buffer,
            (
                np.append(0, 2 * counts.cumsum()).astype(np.int32),
                hashes_to_terms(hashes),
            ),
        )
        terms = pa.Array.from_buffers(pa.binary(), len(counts), [None, *buffers])
        yield chunk.drop_columns("text").append_column("terms", terms)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    if texts.type in (pa.binary(), pa.large_binary()):
        counts = pc.binary_length(texts).to_numpy().astype(np.int64) // 2
        return (
            np.frombuffer(pa.concat_arrays([texts]).buffers()[2], "<u2", counts.sum()),
            counts,
        )
    words = split_terms(texts)
    return words.hashes(), words.counts


def iter_term_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches of ``materialize_terms`` output into size-limited chunks."""
    return iter_chunks(batches, _TERM_CHUNK_BYTES, "terms")


class LatentSpace(NamedTuple):
    """A fitted LSA model. ``idf`` and the orthonormal ``basis`` have one row per hashed term, plus a last padding row."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int = RANK, passes: int = 1
) -> LatentSpace:
    """Compute the top singular vectors of the L2-normalized passages of both DataFrames.

    Each DataFrame must have a ``text`` column or be the output of ``materialize_terms``.

    Both inputs get the same total weight, so a large corpus does not dominate a small query set. One scan
    counts the terms, and each of the ``passes`` adds one scan and one power iteration. The first power
    iteration runs on the queries only, which is cheap. Only two single-precision matrices with one row per
    term are held in memory, and both are updated in place.
    """
    corpus, queries = (
        df if "terms" in df.columns else materialize_terms(df.select("text"))
        for df in (corpus, queries)
    )
    (corpus_freqs, corpus_size), (query_freqs, query_size) = _count_passage_frequencies(
        corpus
    ), _count_passage_frequencies(queries)
    idf = np.log(
        (corpus_size + query_size + 2) / (corpus_freqs + query_freqs + 1)
    ).astype(np.float32)
    idf[_PADDING_TERM] = 0
    datasets = [(corpus, corpus_size), (queries, query_size)]
    probe = np.random.default_rng(SEED).standard_normal(
        (NUM_TERM_BUCKETS + 1, rank + _OVERSAMPLING), np.float32
    )
    sketch = _gram_product(datasets[1:], idf, probe)
    # Add a small multiple of the random matrix to keep the sketch full rank when there are few queries.
    probe *= 0.01 * np.sqrt(
        (_inner_product(sketch, sketch).trace() or 1)
        / _inner_product(probe, probe).trace()
    )
    sketch += probe
    for _ in range(passes):
        probe = _matmul_in_place(
            sketch, _compute_whitening(_inner_product(sketch, sketch))[0]
        )
        sketch = _gram_product(datasets, idf, probe)
    whitening = _compute_whitening(_inner_product(probe, sketch))[0]
    rotation, eigenvalues = _compute_whitening(
        whitening.T @ _inner_product(sketch, sketch) @ whitening
    )
    return LatentSpace(
        idf,
        _matmul_in_place(sketch, whitening @ rotation[:, :rank]),
        np.sqrt(eigenvalues[:rank]),
    )


def _iter_row_blocks(
    matrix: np.ndarray, block_size: int = _ROW_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (
        matrix[start : start + block_size]
        for start in range(0, len(matrix), block_size)
    )


def _inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in double precision."""
    return sum(
        left_block.T.astype(float) @ right_block
        for left_block, right_block in zip(
            _iter_row_blocks(left), _iter_row_blocks(right)
        )
    )


def _matmul_in_place(matrix: np.ndarray, transform: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ transform``, overwriting ``matrix``."""
    for block in _iter_row_blocks(matrix):
        block[:, : transform.shape[1]] = block @ transform
    return matrix[:, : transform.shape[1]]


def _compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return W such that ``W.T @ gram @ W`` is the identity, and the non-negligible eigenvalues in descending order."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues.max(initial=0))[::-1]
    return (
        eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices]),
        eigenvalues[top_indices],
    )


def _count_passage_frequencies(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total number of passages."""
    counts_df = (
        map_texts(df.select("terms"), _count_term_batches, "term bigint, n bigint")
        .groupBy("term")
        .sum("n")
    )
    terms, frequencies = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.bincount(terms, frequencies, NUM_TERM_BUCKETS + 1)
    return counts, int(counts[_PADDING_TERM])


def _count_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
    for chunk in iter_term_chunks(batches):
        passages = Passages(chunk["terms"])
        counts[:NUM_TERM_BUCKETS] += np.bincount(
            passages.terms[passages.is_new_term], minlength=NUM_TERM_BUCKETS
        )[:NUM_TERM_BUCKETS]
        counts[_PADDING_TERM] += len(passages.first)
    yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})


def _gram_product(
    datasets: Sequence[tuple[DataFrame, int]], idf: np.ndarray, probe: np.ndarray
) -> np.ndarray:
    """Sum ``A.T @ A @ probe / num_passages`` over the datasets, collecting the result one partition at a time.

    Each task's output has a fixed size, so the input is coalesced into large partitions.
    """
    spark = datasets[0][0].sparkSession
    schema = "block int, values binary"
    products = []
    with sent_to_tasks(spark, probe) as probe_broadcast:
        release_memory()
        for df, num_passages in datasets:
            min_partitions = min(
                spark.sparkContext.defaultParallelism,
                1 + num_passages // NUM_TERM_BUCKETS,
            )
            coalesced_df = df.select("terms").coalesce(
                max(min_partitions, num_passages // _PASSAGES_PER_TASK)
            )
            products.append(
                map_texts(
                    coalesced_df,
                    partial(
                        _multiply_batches,
                        idf,
                        probe_broadcast,
                        1 / max(num_passages, 1),
                    ),
                    schema,
                )
            )
        by_block = (
            union_all(products).repartition(_SKETCH_PARTS, "block").groupBy("block")
        )
        total = np.zeros(probe.shape, np.float32)
        blocks = total[:NUM_TERM_BUCKETS].reshape(_SKETCH_BLOCKS, -1)
        for block, values in by_block.applyInArrow(
            _sum_blocks, schema
        ).toLocalIterator():
            blocks[block] = np.frombuffer(values, np.float32)
    return total


def _multiply_batches(
    idf: np.ndarray,
    probe: Broadcast[np.ndarray],
    weight: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weighted_probe = idf[:, None] * probe.value
    total = np.zeros_like(weighted_probe)
    for chunk in iter_term_chunks(batches):
        passages = Passages(chunk["terms"])
        projections = passages.times(weighted_probe)
        projections /= passages.norms(idf)[:, None] ** 2
        passages.add_transposed(projections, total)
    total *= weight * idf[:, None]
    blocks = total[:NUM_TERM_BUCKETS].reshape(_SKETCH_BLOCKS, -1)
    yield pa.record_batch(
        {
            "block": np.arange(len(blocks), dtype=np.int32),
            "values": list(map(bytes, blocks)),
        }
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.float64(0)
    for batch in batches:
        total = sum(
            (
                np.frombuffer(values.as_buffer(), np.float32)
                for values in batch["values"]
            ),
            total,
        )
    yield pa.record_batch(
        {"block": batch["block"][:1], "values": [total.astype(np.float32).tobytes()]}
    )
