"""Tests for the size of the Arrow batches of texts sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from doorpulse.llm.corpus import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_texts
from doorpulse.session import session_settings

TEXT_BYTES = 10_000


def batch_lengths(spark, num_rows: int, text_bytes: int = TEXT_BYTES) -> list[int]:
    def count_batch_rows(batches):
        return (pa.record_batch({"length": [len(batch)]}) for batch in batches)

    texts = spark.range(num_rows, numPartitions=1).selectExpr(
        f"repeat('x', {text_bytes}) AS text"
    )
    return [
        row.length
        for row in map_texts(texts, count_batch_rows, "length bigint").collect()
    ]


def test_all_texts_arrive_in_bounded_batches(spark):
    lengths = batch_lengths(spark, 2_000)
    assert sum(lengths) == 2_000 and (max(lengths) - 1) * TEXT_BYTES <= BATCH_BYTES


def test_oversized_text_gets_its_own_batch(spark):
    assert batch_lengths(spark, 3, 2 * BATCH_BYTES) == [1, 1, 1]


def test_session_config_overrides_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: str(10 * BATCH_BYTES)}):
        assert batch_lengths(spark, 2_000) == [2_000]
