"""Shared runtime for streaming jobs: sources, sinks, triggers and replay of stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorpulse.functions.sql import literal
from doorpulse.operators.frames import union_all
from doorpulse.schemas import LANDING, LANDING_DDL, LOGS, TABLES
from doorpulse.session import (
    SHUFFLE_PARTITIONS_CONF,
    run_concurrently,
    new_scratch_dir,
    session_settings,
)
from doorpulse.sources.files import FileSystemClient
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Progress, Warehouse

FILES_PER_BATCH = 10_000
NUM_REPLAY_BATCHES = 3
# Compressed readings expand roughly tenfold in a task that aggregates or sorts them.
TASK_BYTES = 16 << 20
PARTITION_ROWS = 1_000_000

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@dataclass(frozen=True)
class Streams:
    """Inputs, outputs and trigger settings for a streaming job.

    A table's new Parquet files arrive in ``<inbox>/<table>/``, ``tables`` holds the static tables, and
    results and checkpoints go to ``warehouse``. If the trigger interval ``every`` is set (such as "5 minutes"),
    the query keeps running. Otherwise it processes the available data and stops, and the next run resumes
    from the checkpoint.
    """

    inbox: str
    tables: Tables
    warehouse: Warehouse
    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def read(self, table: str) -> DataFrame:
        """Read a table's incoming files as a stream, using its declared schema."""
        spark = self.warehouse.spark
        input_dir = f"{self.inbox}/{table}"
        FileSystemClient(spark, input_dir).make_folder(input_dir)
        schema = (
            LANDING_DDL
            if table == LANDING
            else f"{TABLES[table].ddl}, upload_date date"
        )
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        return spark.readStream.schema(schema).options(**options).parquet(input_dir)

    def logs(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in LOGS}

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Progress], None],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch of a stateless stream, with a progress marker for idempotent writes."""
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, {name: batch_id})
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.warehouse.root}/_checkpoints/{name}"
        )


def get_backlog_conf(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return Spark settings that scale the task count, rather than task size, for a backlog of ``rows`` rows.

    Existing settings that already produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        name: str(min(parse_bytes(spark.conf.get(name)), TASK_BYTES))
        for name in _TASK_SIZE_CONFS
    }
    return size_conf | {
        SHUFFLE_PARTITIONS_CONF: str(
            max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), rows // PARTITION_ROWS)
        )
    }


def replay(
    spark: SparkSession,
    data_dir: str,
    streamed: Sequence[str],
    start: Callable[[Streams], StreamingQuery],
    deliveries: int = NUM_REPLAY_BATCHES,
) -> Tables:
    """Replay stored tables through a streaming job in upload order, and return its output tables.

    The input is split by upload date into ``deliveries`` batches. The job runs once per batch, as if scheduled.
    """
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "replay")
    upload_dates_df = union_all(tables[name].select("upload_date") for name in streamed)
    row_count, *date_range = upload_dates_df.selectExpr(
        "count(*)", "min(upload_date)", "max(upload_date)"
    ).first()
    min_date, max_date = map(literal, date_range)
    delivery_expr = f"datediff(upload_date, {min_date}) * {deliveries} DIV (datediff({max_date}, {min_date}) + 1) AS delivery"

    def stage_deliveries(name: str) -> None:
        tables[name].selectExpr("*", delivery_expr).write.partitionBy(
            "delivery"
        ).parquet(f"{scratch_dir}/waiting/{name}")

    # Allow one open writer per delivery, so tasks don't have to sort their input before writing.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
    ):
        run_concurrently(spark, [partial(stage_deliveries, name) for name in streamed])
    streams = Streams(f"{scratch_dir}/inbox", tables, Warehouse(spark))
    fs = FileSystemClient(spark, scratch_dir)
    if min_date == literal(None):
        # The job needs at least one batch to create its output tables.
        tables[streamed[0]].write.parquet(f"{streams.inbox}/{streamed[0]}")
    for delivery_id in range(deliveries):
        for name in streamed:
            if fs.exists(
                staged_dir := f"{scratch_dir}/waiting/{name}/delivery={delivery_id}"
            ):
                fs.make_folder(f"{streams.inbox}/{name}")
                fs.move(staged_dir, f"{streams.inbox}/{name}/{delivery_id}")
        with session_settings(spark, get_backlog_conf(spark, row_count)):
            start(streams).awaitTermination()
    return Tables(spark, streams.warehouse.root)
