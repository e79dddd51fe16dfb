"""Substring deduplication over word windows, using minimizer partitioning from k-mer counting (Li et al., 2013).

A window's minimizer is its word n-gram with the smallest hash. Identical windows share a minimizer, and
adjacent windows usually do too. Consecutive windows with the same minimizer are therefore shuffled to its
bucket as one compressed string (a super-k-mer), so each word is shuffled about three times instead of once
per window. Each bucket then sorts its windows by content, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, octet_length, struct

from doorpulse.llm.batches import (
    HASH_MULTIPLIER,
    iter_chunks,
    join_words,
    enumerate_groups,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    split_words,
    group_offsets,
    to_list_array,
)
from doorpulse.llm.corpus import (
    DOC_TYPE,
    select_keyed_texts,
    join_materialized,
    total_text_bytes,
)
from doorpulse.session import materialize_as_parquet

WINDOW_WORDS = 20
MINIMIZER_WORDS = 4
BUCKET_BYTES = 6 << 20

_CHUNK_BYTES = 3 << 20
_MAX_RUN_WINDOWS = 256
_SAMPLE_FRACTION = 0.02
_MAX_HOT_MINIMIZERS = 100_000
_COMPRESSION_DICT_BYTES = 32 << 10
_COMPRESSION_DICT_SAMPLES = 4_000
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _ShuffleConfig(NamedTuple):
    """Partitioning and compression settings for the shuffle. Only ``window`` affects the result."""

    window: int
    minimizer: int
    bucket_bytes: int
    buckets: int = 1
    hot_minimizers: np.ndarray = np.zeros(0, np.uint64)
    codebook: bytes = b""


def dedup_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    minimizer_words: int = MINIMIZER_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier one, ordered by id and then start offset.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words
    joined by single spaces) and ``removed_spans`` (zero-based word offsets, end exclusive). Duplicates are
    detected on the original input. Null and empty texts have no words, and nothing is removed from texts
    shorter than a window. Windows with the same id and start tie, so duplicate rows get the same result as
    a single row.
    """
    keyed_df = select_keyed_texts(documents)
    flat_df = keyed_df.select("doc.*", "text")
    layout = _plan_shuffle(
        flat_df,
        _ShuffleConfig(window_words, min(minimizer_words, window_words), bucket_bytes),
    )
    blocks_df = flat_df.mapInArrow(
        partial(_partition_batches, layout),
        "bucket bigint, id array<bigint>, version array<bigint>, start array<int>, end array<int>, packed binary",
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(layout, batches)

    duplicates_df = blocks_df.groupBy("bucket").applyInArrow(
        find_duplicates, "id bigint, version bigint, start int, end int"
    )
    spans_agg = expr("collect_set(struct(start, end)) AS spans")
    doc_spans_df = duplicates_df.groupBy(struct("id", "version").alias("doc")).agg(
        spans_agg
    )
    merged_spans_df = materialize_as_parquet(
        doc_spans_df.mapInArrow(
            _merge_span_batches, f"doc {DOC_TYPE}, spans {_SPANS_TYPE}"
        )
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, text string, removed_spans {_SPANS_TYPE}"
    return (
        join_materialized(keyed_df, merged_spans_df, ["doc"], width="32 * size(spans)")
        .drop("doc")
        .mapInArrow(_remove_spans, schema)
    )


def _plan_shuffle(df: DataFrame, layout: _ShuffleConfig) -> _ShuffleConfig:
    """Choose the bucket count, then use a sample to detect hot minimizers and train the compression dictionary."""
    replication_factor = 1 + 2 * (layout.window - 1) / (
        layout.window - layout.minimizer + 2
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        8 * parallelism,
        replication_factor * total_text_bytes(df) // layout.bucket_bytes,
    )
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0)
    super_kmers_df = materialize_as_parquet(
        sample_df.mapInArrow(
            partial(_sample_strings, layout), "route bigint, string string"
        )
    )
    hot_keys = (
        super_kmers_df.groupBy("route")
        .agg(F.sum(octet_length("string")).alias("bytes"))
        .filter(f"bytes > {_SAMPLE_FRACTION * layout.bucket_bytes / 2}")
        .orderBy(desc("bytes"))
        .take(_MAX_HOT_MINIMIZERS)
    )
    dict_samples = [
        row[0]
        for row in super_kmers_df.selectExpr("substring(binary(string), 1, 512)").take(
            _COMPRESSION_DICT_SAMPLES
        )
    ]
    return layout._replace(
        buckets=int(num_buckets),
        hot_minimizers=np.array([row.route for row in hot_keys], np.int64).view(
            np.uint64
        ),
        codebook=_train_compression_dict(dict_samples),
    )


def _train_compression_dict(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary so even single-string blocks compress well. Return empty bytes if data is too scarce."""
    if sum(map(len, samples)) < 4 * _COMPRESSION_DICT_BYTES:
        return b""
    return zstandard.train_dictionary(
        _COMPRESSION_DICT_BYTES, list(map(bytes, samples)), k=64, d=8
    ).as_bytes()


def _sample_strings(
    layout: _ShuffleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield _split_duplicates(_extract_super_kmers(chunk, layout))[0].select(
            ["route", "string"]
        )


def _extract_super_kmers(
    chunk: pa.RecordBatch, layout: _ShuffleConfig
) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same partition key (``route``).

    The key is the window's minimizer. Hot minimizers use the hash of the whole window instead, to avoid skew.
    """
    words = split_words(chunk["text"])
    hashes = words.hashes()
    text_idx, start, flat_start = _enumerate_windows(words.counts, layout.window)
    partition_keys = _sliding_minimum(
        _hash_ngrams(hashes, layout.minimizer), layout.window - layout.minimizer + 1
    )[flat_start]
    if (is_hot := np.isin(partition_keys, layout.hot_minimizers)).any():
        partition_keys[is_hot] = _hash_ngrams(hashes, layout.window)[flat_start[is_hot]]
    _, offset_in_run = enumerate_groups(
        np.diff(
            np.flatnonzero(run_start_mask(text_idx, partition_keys)),
            append=len(partition_keys),
        )
    )
    run_starts = np.flatnonzero(offset_in_run % _MAX_RUN_WINDOWS == 0)
    lengths = np.diff(run_starts, append=len(partition_keys)) + layout.window - 1
    return pa.record_batch(
        {
            "route": partition_keys[run_starts].view(np.int64),
            "id": chunk["id"].take(text_idx[run_starts]),
            "version": chunk["version"].take(text_idx[run_starts]),
            "start": start[run_starts].astype(np.int32),
            "end": (start[run_starts] + lengths).astype(np.int32),
            "string": join_words(
                words.vocabulary,
                words.ids[concat_ranges(flat_start[run_starts], lengths)],
                lengths,
            ),
        }
    )


def _partition_batches(
    layout: _ShuffleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle blocks by bucket. Known duplicates are sent without their text and can go to any bucket."""
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(layout.codebook)
    )
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        first_occurrences, duplicate_spans = _split_duplicates(
            _extract_super_kmers(chunk, layout)
        )
        yield _build_shuffle_blocks(
            first_occurrences,
            first_occurrences["route"].to_numpy(),
            layout.buckets,
            compressor,
        )
        yield _build_shuffle_blocks(
            duplicate_spans, duplicate_spans["id"].to_numpy(), layout.buckets, None
        )


def _build_shuffle_blocks(
    batch: pa.RecordBatch,
    partition_keys: np.ndarray,
    num_buckets: int,
    compressor: zstandard.ZstdCompressor | None,
) -> pa.RecordBatch:
    bucket_ids = (
        mix_hash64(partition_keys.view(np.uint64)) % np.uint64(num_buckets)
    ).astype(np.int64)
    batch = batch.take(np.argsort(bucket_ids, kind="stable"))
    unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
    payloads = [None] * len(unique_buckets)
    if compressor:
        joined = pc.binary_join(
            to_list_array(batch["string"], counts),
            pa.scalar("\n", batch["string"].type),
        )
        payloads = [
            compressor.compress(block_text.as_buffer()) for block_text in joined
        ]
    locations = {
        name: to_list_array(batch[name], counts)
        for name in ("id", "version", "start", "end")
    }
    return pa.record_batch(
        {
            "bucket": unique_buckets,
            **locations,
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def _find_bucket_duplicates(
    layout: _ShuffleConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket. Buffered strings are deduplicated incrementally to limit memory use."""
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(layout.codebook)
    )
    buffer, bytes_since_dedup = [], 0
    for batch in batches:
        yield _unpack_locations(batch.filter(batch["packed"].is_null()))
        batch = batch.filter(batch["packed"].is_valid())
        joined = pa.array(
            map(decompressor.decompress, batch["packed"].to_pylist()), pa.string()
        )
        buffer.append(
            _unpack_locations(batch).append_column(
                "string", pc.split_pattern(joined, "\n").flatten()
            )
        )
        if (
            bytes_since_dedup := bytes_since_dedup + joined.nbytes
        ) > 2 * layout.bucket_bytes:
            first_occurrences, duplicate_spans = _split_duplicates(
                pa.concat_batches(buffer)
            )
            buffer, bytes_since_dedup = [first_occurrences], 0
            yield duplicate_spans
    first_occurrences, duplicate_spans = _split_duplicates(pa.concat_batches(buffer))
    yield duplicate_spans
    yield _find_duplicate_windows(first_occurrences, layout.window)


def _unpack_locations(blocks: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {name: blocks[name].flatten() for name in ("id", "version", "start", "end")}
    )


def _split_duplicates(
    super_kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each string and the spans of later ones, whose windows are all duplicates."""
    doc_id, version, start, end = (
        super_kmers[name].to_numpy() for name in ("id", "version", "start", "end")
    )
    dup_idx, first_idx = _classify_occurrences(
        super_kmers["string"].dictionary_encode().indices.to_numpy(),
        doc_id,
        version,
        start,
    )
    return super_kmers.take(first_idx), _merge_spans(
        doc_id[dup_idx], version[dup_idx], start[dup_idx], end[dup_idx]
    )


def _find_duplicate_windows(
    super_kmers: pa.RecordBatch, window_words: int
) -> pa.RecordBatch:
    """Find duplicate spans by sorting windows by content. Windows with a unique hash are distinct and skip the sort."""
    words = split_words(super_kmers["string"])
    text_idx, offset, flat_start = _enumerate_windows(words.counts, window_words)
    hashes = _hash_ngrams(mix_hash64(words.ids.astype(np.uint64)), window_words)[
        flat_start
    ]
    _, inverse, hash_counts = np.unique(hashes, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(hash_counts[inverse] > 1)
    content_id = candidates
    if len(candidates):
        word_ids = sliding_window_view(words.ids, window_words)[flat_start[candidates]]
        content_id = np.unique(
            word_ids.view(f"S{window_words * word_ids.itemsize}").ravel(),
            return_inverse=True,
        )[1]
    doc_id, version, start = (
        super_kmers[name].to_numpy()[text_idx[candidates]]
        for name in ("id", "version", "start")
    )
    start = start + offset[candidates]
    dup_idx, _ = _classify_occurrences(content_id, doc_id, version, start)
    return _merge_spans(
        doc_id[dup_idx], version[dup_idx], start[dup_idx], start[dup_idx] + window_words
    )


def _classify_occurrences(
    content_id: np.ndarray, doc_id: np.ndarray, version: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of later occurrences and of first occurrences (one per content and version)."""
    order = np.lexsort((version, start, doc_id, content_id))
    content_id = content_id[order]
    doc_id = doc_id[order]
    version = version[order]
    start = start[order]
    is_group_start = run_start_mask(content_id)
    first_idx = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
    is_duplicate = (doc_id != doc_id[first_idx]) | (start != start[first_idx])
    return (
        order[is_duplicate],
        order[~is_duplicate & run_start_mask(content_id, version)],
    )


def _merge_spans(
    doc_id: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each document version."""
    order = np.lexsort((start, version, doc_id))
    doc_id = doc_id[order]
    version = version[order]
    start = start[order]
    end = end[order]
    doc_offset = np.cumsum(run_start_mask(doc_id, version)) << 32
    running_max_end = np.maximum.accumulate(doc_offset + end)
    first_idx = np.flatnonzero(doc_offset + start > np.append(0, running_max_end)[:-1])
    merged = {
        "start": start[first_idx].astype(np.int32),
        "end": np.maximum.reduceat(end, first_idx).astype(np.int32),
    }
    return pa.record_batch(
        {"id": doc_id[first_idx], "version": version[first_idx], **merged}
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx, _ = enumerate_groups(spans.value_lengths().fill_null(0).to_numpy())
    return row_idx, *(column.to_numpy() for column in spans.flatten().flatten())


def _build_span_lists(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray, num_rows: int
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays([start, end], ["start", "end"]),
        np.bincount(row_idx, minlength=num_rows),
    )


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans, since multiple buckets report overlapping spans for the same passage."""
    for batch in batches:
        row_idx, start, end = _flatten_spans(batch["spans"])
        row_idx, _, start, end = (
            column.to_numpy()
            for column in _merge_spans(row_idx, row_idx, start, end).columns
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "spans": _build_span_lists(row_idx, start, end, len(batch)),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, (row_idx, start, end) = split_words(chunk["text"]), _flatten_spans(
            chunk["spans"]
        )
        remaining_ids = np.delete(
            words.ids,
            concat_ranges(group_offsets(words.counts)[row_idx] + start, end - start),
        )
        removed_counts = np.bincount(row_idx, end - start, len(chunk)).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": removed_counts,
                "text": join_words(
                    words.vocabulary, remaining_ids, words.counts - removed_counts
                ),
                "removed_spans": _build_span_lists(row_idx, start, end, len(chunk)),
            }
        )


def _enumerate_windows(
    word_counts: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, start offset in that text, and start offset in the flattened word array."""
    text_idx, start = enumerate_groups(np.maximum(word_counts - window_words + 1, 0))
    return text_idx, start, group_offsets(word_counts)[text_idx] + start


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive entries."""
    ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix_hash64(ngram_hashes)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
