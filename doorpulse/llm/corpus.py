"""Helpers for assigning document keys and joining operator results back to the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct

from doorpulse.operators.joins import lookup_join

MAX_DOC_ID = 2**63 - 1
DOC_TYPE = "struct<id: bigint, version: bigint>"
MAX_BROADCAST_BYTES = 32 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]


def texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any extra columns."""
    doc_id = col("doc_id").cast("bigint")
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(doc_id.alias("doc_id"), text.alias("text"), *extra_columns)


def select_keyed_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Like ``texts``, but add a composite key ``doc``: a non-null ``id`` and a hash of the text as ``version``.

    The key distinguishes different texts that share an id and is deterministic across task retries.
    """
    key_expr = (
        f"struct(coalesce(doc_id, {MAX_DOC_ID}) AS id, xxhash64(text) AS version)"
    )
    return texts(documents, *extra_columns).withColumn("doc", expr(key_expr))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but nest all original columns in a ``row`` struct to avoid name collisions."""
    return select_keyed_texts(documents, struct("*").alias("row"))


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` in batches of a few megabytes, setting the session's batch size if it is unset.

    Several copies of each batch are held off-heap, and text batches are ten times larger by default.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    width: str = "0",
) -> DataFrame:
    """Join with a materialized lookup table that has few rows per key (inner, left, semi or anti).

    The table's size is estimated at 64 bytes per row plus the SQL expression ``width``. Tables up to 32 MB are
    broadcast to avoid shuffling the texts. If the table is larger, or broadcast joins are disabled, both sides
    are shuffled and hot keys are salted.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        if (
            lookup_df.selectExpr(f"coalesce(sum(64 + {width}), 0)").first()[0]
            <= MAX_BROADCAST_BYTES
        ):
            return df.join(broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how)


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents against materialized ``doc`` keys, preserving all original columns."""
    return join_materialized(
        select_keyed_rows(documents), excluded_keys.select("doc"), ["doc"], "anti"
    ).select("row.*")


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, ignoring nulls and dropping ids with conflicting labels."""
    raw_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_column).cast("int").alias("given")
    )
    return (
        raw_labels.filter("doc_id IS NOT NULL AND given IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
