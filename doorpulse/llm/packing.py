"""Pack tokenized documents into training sequences by concatenating and chunking.

The first pass tokenizes each partition, materializes the token ids and tracks a running token count. A prefix
sum over the partition totals then gives every document its global offset in the token stream, and the second
pass splits that stream into fixed-length sequences. Neither pass shuffles or sorts the documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct, transform
from tokenizers import AddedToken, Tokenizer

from doorpulse.llm.batches import iter_chunks, split_words, group_offsets, to_list_array
from doorpulse.llm.corpus import join_materialized, map_texts, texts
from doorpulse.session import create_small_df, materialize_as_parquet

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 100
_SEPARATOR = "\n"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document in one sequence).

    Each document is encoded without special tokens and terminated with ``end_id``, so a null or empty text
    yields one token. Duplicate rows are packed separately. A piece has ``doc_id``, its ``start`` within the
    document's ``doc_tokens``, its ``length``, its ``sequence_id``, its ``offset`` in that sequence, and its
    ``ids`` as little-endian 32-bit integers. Documents follow input partition order, and every sequence except
    the last is full. ``tokenizer_file`` is a ``tokenizers`` file that is read only on the driver.
    """
    spark = documents.sparkSession
    # Python workers reuse broadcast values across tasks, so the cache of encoded words is reused too.
    shared = spark.sparkContext.broadcast(
        (Path(tokenizer_file).read_text(encoding="utf-8"), {})
    )
    schema = (
        "doc_id bigint, part int, part_offset bigint, doc_tokens bigint, ids binary"
    )
    tokenized = materialize_as_parquet(
        map_texts(texts(documents), partial(_tokenize, shared, end_id), schema)
    )

    partition_totals = dict(
        sorted(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    partition_offsets = (
        {"part": part, "base": base}
        for part, base in zip(
            partition_totals, accumulate(partition_totals.values(), initial=0)
        )
    )
    seq_len = f"{sequence_tokens}L"
    return (
        join_materialized(
            tokenized,
            create_small_df(spark, partition_offsets, "part int, base bigint"),
            ["part"],
            "inner",
        )
        .selectExpr("doc_id", "doc_tokens", "ids", "base + part_offset AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {seq_len}, (first + doc_tokens - 1) DIV {seq_len})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - first, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, start * {_TOKEN_ID_DTYPE.itemsize} + 1, length * {_TOKEN_ID_DTYPE.itemsize}) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one training row per ``sequence_id`` with ``n_tokens``, padded ``ids`` and piece ``boundaries``.

    A sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens})"
    padding = np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(
                collect_list(struct("offset", "length", "doc_id", "start", "ids"))
            ).alias("pieces"),
        )
        .withColumn(
            "ids",
            expr(
                "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids))"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            expr(
                f"rpad(ids, {padded_length} * {_TOKEN_ID_DTYPE.itemsize}, X'{padding}') AS ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, worker_cache = shared.value
    if not worker_cache:
        worker_cache["encoder"] = _Encoder(tokenizer_json)
    eos_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    chunk_offset = 0
    for chunk in iter_chunks(batches, 2 << 20):
        ids = pc.binary_join_element_wise(
            worker_cache["encoder"].encode(chunk["text"]), eos_bytes, b""
        )
        token_counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64)
            // _TOKEN_ID_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), TaskContext.get().partitionId(), np.int32),
                "part_offset": chunk_offset + group_offsets(token_counts),
                "doc_tokens": token_counts,
                "ids": ids,
            }
        )
        chunk_offset += token_counts.sum()


class _Encoder:
    """Tokenizer wrapper that treats special-token strings as ordinary text.

    A vocabulary with an end-of-word suffix drops whitespace, and no token spans two words. In that case
    encodings are cached per word, and only cache misses are encoded, in batches joined by a separator.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )
        self.known: dict[bytes, bytes] = {}
        if self.by_word:
            self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, strings: pa.Array) -> pa.BinaryArray:
        if not self.by_word:
            return pa.array(
                [
                    np.array(self._ids(text), _TOKEN_ID_DTYPE).tobytes()
                    for text in strings.to_pylist()
                ],
                pa.binary(),
            )
        words = split_words(strings)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        ids = np.fromiter(map(self.known.get, vocabulary), object, len(vocabulary))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        ids[cache_misses] = self._encode_words(vocabulary[cache_misses].tolist())
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known = dict(zip(vocabulary, ids))
        else:
            self.known.update(zip(vocabulary[cache_misses], ids[cache_misses]))
        return pc.binary_join(
            to_list_array(pa.array(ids, pa.binary()).take(words.ids), words.counts), b""
        )

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded += self._ids(
                _SEPARATOR.encode()
                .join(words[start : start + _WORDS_PER_CALL])
                .decode()
                + _SEPARATOR
            )
        ids = np.array(encoded, _TOKEN_ID_DTYPE)
        sep_indices = np.flatnonzero(ids == self.tokenizer.token_to_id(_SEPARATOR))
        offsets = (
            np.append(0, sep_indices - np.arange(len(sep_indices))).astype(np.int32)
            * _TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, sep_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers).to_numpy(
            zero_copy_only=False
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
