"""Executor-side text processing: size-bounded Arrow batches, word tokenization and hashing."""

from __future__ import annotations

import ctypes
import string
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_BYTES = 256
_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# Non-ASCII punctuation, such as quotation marks and dashes.
_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›–—…¿¡"


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words: ``ids`` indexes ``vocabulary``, and ``counts`` holds words per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalization. Identical words share an id."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase terms without punctuation. The vocabulary may contain duplicates."""
    texts = pa.concat_arrays([texts])
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_FOLD_ASCII))
    words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalized])
    )
    return words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    )


def join_words(vocabulary: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Decode word ids into space-separated texts, with ``counts[i]`` words in text ``i``."""
    return pc.binary_join(
        to_list_array(vocabulary.take(ids), counts), pa.scalar(" ", vocabulary.type)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``chunk_bytes`` bytes in ``column``, never splitting a text."""
    release_memory()
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(run_start_mask(group_offsets(row_sizes) // chunk_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset (the exclusive prefix sum of ``counts``)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    return np.arange(counts.sum()) + np.repeat(starts - group_offsets(counts), counts)


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with ``counts[i]`` values in row ``i``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
