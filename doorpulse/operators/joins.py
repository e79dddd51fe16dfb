"""Skew-aware and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from doorpulse.functions.sql import all_of, literals

HOT_KEY_THRESHOLD_CONF = "spark.doorpulse.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
MAX_HOT_KEYS = 2_000
NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_ROWS = 250_000

_SAMPLED_HOT_KEY_THRESHOLD = 200


def build_hot_key_predicate(df: DataFrame, key_cols: Sequence[str]) -> str | None:
    """Return a SQL predicate matching hot keys (too many rows for one task), or None if there are none.

    A key is hot when its row count, estimated from a sample, reaches ``spark.doorpulse.hotKeyRows``.
    Only the largest ``MAX_HOT_KEYS`` are kept, so any key beyond that cap has at most 0.05% of the rows.
    Hot key detection affects only partitioning, never results.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD))
    )
    fraction = min(1.0, _SAMPLED_HOT_KEY_THRESHOLD / threshold)
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    counts = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(expr(f"{hash_expr} AS hashed"))
        .count()
    )
    hot_keys = (
        counts.filter(f"count >= {fraction * threshold}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return (
        f"{hash_expr} IN ({literals(row.hashed for row in hot_keys)})"
        if hot_keys
        else None
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table that has few rows per key (inner, left, semi or anti).

    Uses a plain join if the lookup table is within the session's broadcast threshold. Otherwise, hot keys
    are salted to spread their fact rows across tasks, and only those keys' lookup rows are replicated.
    The join keys must have the same types on both sides.
    """
    return (
        fact_df.join(lookup_df, list(on), how)
        if can_broadcast(lookup_df)
        else _salted_join(fact_df, lookup_df, on, how)
    )


def lookup_join_by_row_count(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join``, but also check the lookup table's row count before broadcasting it.

    Intended for stored numeric tables, which are many times larger in memory than on disk.
    The fact table is never broadcast.
    """
    if can_broadcast(lookup_df) and lookup_df.count() <= MAX_BROADCAST_ROWS:
        return fact_df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(fact_df, lookup_df.hint("merge"), on, how)


def with_shuffle_hash_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow lookup table too large to broadcast, to avoid sorting the fact table."""
    return lookup_df if can_broadcast(lookup_df) else lookup_df.hint("shuffle_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, so that null keys match each other (inner, left, semi or anti)."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    is_hot_key = build_hot_key_predicate(fact_df, on)
    if is_hot_key is None:
        return fact_df.join(lookup_df, list(on), how)
    # Salt by partition ID: it is stable across task retries and can spread even identical rows.
    salted_df = fact_df.withColumn(
        "_salt", expr(f"IF({is_hot_key}, spark_partition_id() % {NUM_SALT_BUCKETS}, 0)")
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        expr(f"explode(sequence(0, IF({is_hot_key}, {NUM_SALT_BUCKETS - 1}, 0)))"),
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
