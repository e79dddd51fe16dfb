"""Tests for replaying stored tables as streaming batches."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from doorpulse.schemas import INCIDENTS
from doorpulse.session import SHUFFLE_PARTITIONS_CONF, session_settings
from doorpulse.sources.tables import Tables
from doorpulse.streaming import runtime
from doorpulse.streaming.runtime import replay
from tests.helpers import as_tuples

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_replay_uses_concurrent_writers_to_avoid_sort(spark, awkward_dir, monkeypatch):
    original_write = DataFrameWriter.parquet
    writer_limits = []
    received_rows = []
    original_limit = spark.conf.get(MAX_WRITERS_CONF)

    def start_query(streams):
        return streams.for_each_batch(
            "copy",
            streams.read(INCIDENTS),
            lambda batch_df, _: received_rows.extend(as_tuples(batch_df)),
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: writer_limits.append(spark.conf.get(MAX_WRITERS_CONF))
        or original_write(*args),
    )
    replay(spark, awkward_dir, [INCIDENTS], start_query, deliveries=3)
    assert (
        int(writer_limits[0]) > 3 and spark.conf.get(MAX_WRITERS_CONF) == original_limit
    )
    assert sorted(received_rows, key=str) == as_tuples(
        Tables(spark, awkward_dir)[INCIDENTS]
    )


def test_partition_count_scales_with_backlog_size(spark, awkward_dir, monkeypatch):
    row_count = Tables(spark, awkward_dir)[INCIDENTS].count()
    partition_counts = []
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)

    def count_partitions(batch_df, _):
        if not batch_df.isEmpty():
            partition_counts.append(
                [
                    df.rdd.getNumPartitions()
                    for df in (batch_df, batch_df.groupBy("door_id").count())
                ]
            )

    monkeypatch.setattr(runtime, "PARTITION_ROWS", 1, raising=False)
    monkeypatch.setattr(runtime, "TASK_BYTES", 1000, raising=False)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        replay(
            spark,
            awkward_dir,
            [INCIDENTS],
            lambda job: job.for_each_batch("n", job.read(INCIDENTS), count_partitions),
        )
    assert (
        row_count > int(original_partitions)
        and spark.conf.get(SHUFFLE_PARTITIONS_CONF) == original_partitions
    )
    assert partition_counts and all(
        input_partitions > 1 and shuffle_partitions == row_count
        for input_partitions, shuffle_partitions in partition_counts
    )
