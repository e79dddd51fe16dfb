"""Exact deduplication with deterministic block IDs, using only DataFrame functions.

Texts are split into blocks, and each distinct block is assigned an integer ID by sorting. Adjacent IDs are
then paired and the pairs assigned IDs in the same way, until each text is reduced to one ID (Karp, Miller and
Rosenberg, 1972). Hashes are only used for partitioning, so two texts share an ID if and only if they are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    spark_partition_id,
    when,
    xxhash64,
)

from doorpulse.llm.corpus import select_keyed_texts, join_materialized
from doorpulse.operators.frames import union_all
from doorpulse.session import SHUFFLE_PARTITIONS_CONF, materialize_as_parquet

BLOCK_BYTES = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"

_NUM_BUCKETS = 1 << 30
_MAX_HOT_VALUES = 2_000
_MIN_HOT_COUNT = 5
_SAMPLE_FRACTION = 0.02


def exact_duplicates(
    documents: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows whose texts are identical after removing ``ignored_chars``.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256``
    of the normalized text. Each group keeps its longest original text, with ties broken by the smallest ID.
    Exactly one row is kept even if that row is duplicated. Null, empty and blank texts form one group.
    """
    content_ids = assign_content_ids(documents, ignored_chars, block_bytes)
    sort_key = expr("struct(-length AS shortness, doc.id, row_no, doc_id)")
    groups = content_ids.groupBy("identity").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return join_materialized(
        content_ids,
        materialize_as_parquet(groups.filter("group_size > 1")),
        ["identity"],
        width="64",
    ).selectExpr(
        "doc_id",
        "IF(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(best.row_no = row_no, true) AS kept",
        "text_sha256",
    )


def assign_content_ids(
    documents: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each row an ``identity``: the level at which its text was reduced to one ID, and that ID.

    The texts are shuffled once. Each later level processes only integers, half as many as the previous level.
    """
    keyed_df = select_keyed_texts(documents)
    sample_df = _split_into_blocks(
        keyed_df.sample(_SAMPLE_FRACTION, seed=0), ignored_chars, block_bytes
    )
    blocks = _assign_value_ids(
        _split_into_blocks(keyed_df, ignored_chars, block_bytes), sample_df
    )
    level_df = base_level_df = materialize_as_parquet(
        blocks.withColumn("row_no", monotonically_increasing_id())
    )
    levels = [level_df]
    for _ in range(
        base_level_df.selectExpr("coalesce(max(last), 0)").first()[0].bit_length()
    ):
        pairs = _adjacent_pairs(level_df.filter("last > 0"))
        levels.append(
            level_df := materialize_as_parquet(_assign_value_ids(pairs, pairs))
        )
    content_ids = union_all(
        level_df.filter("last = 0").selectExpr(
            "doc", f"struct({depth} AS level, name) AS identity"
        )
        for depth, level_df in enumerate(levels)
    )
    metadata_df = base_level_df.filter("position = 0").select(
        "doc", "row_no", "facts.*"
    )
    return materialize_as_parquet(
        join_materialized(
            metadata_df,
            materialize_as_parquet(content_ids.distinct()),
            ["doc"],
            "inner",
            width="32",
        )
    )


def _split_into_blocks(
    df: DataFrame, ignored_chars: str, block_bytes: int
) -> DataFrame:
    """Return one row per block, indexed 0 to ``last``. Block 0 holds the ``facts`` metadata, even for empty texts."""
    normalized_text = col("text")
    for character in ignored_chars:
        normalized_text = replace(normalized_text, lit(character))
    return (
        df.select(
            "doc",
            "doc_id",
            length("text").alias("length"),
            normalized_text.cast("binary").alias("bytes"),
        )
        .selectExpr(
            "*", f"int(greatest(length(bytes) - 1, 0) DIV {block_bytes}) AS last"
        )
        .selectExpr("*", "explode(sequence(0, last)) AS position")
        .selectExpr(
            "doc",
            "position",
            "last",
            f"substring(bytes, position * {block_bytes} + 1, {block_bytes}) AS value",
            "IF(position = 0, struct(doc_id, length, sha2(bytes, 256) AS text_sha256), NULL) AS facts",
        )
    )


def _adjacent_pairs(level_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs, padding an unpaired last ID with null. Duplicate rows collapse into the same pairs."""
    pair_expr = "struct(max(IF(position % 2 = 0, name, NULL)) AS left, max(IF(position % 2 = 1, name, NULL)) AS right)"
    return (
        level_df.groupBy(
            "doc", expr("position >> 1 AS pair"), expr("last >> 1 AS last_pair")
        )
        .agg(expr(f"{pair_expr} AS value"))
        .toDF("doc", "position", "last", "value")
    )


def _assign_value_ids(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer ID (``name``) derived from its bucket and its dense rank in that bucket.

    To avoid skew, hot values get their IDs up front, and their rows are spread across buckets with a null value.
    """
    is_hot = col("hot_name").isNotNull()
    partition_hash = when(
        is_hot, xxhash64("doc", "position", spark_partition_id())
    ).otherwise(xxhash64("value"))
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("bigint")
    )
    return (
        df.join(broadcast(_find_hot_values(sample_df)), "value", "left")
        .withColumns(
            {
                "bucket": pmod(partition_hash, lit(_NUM_BUCKETS)),
                "value": when(~is_hot, col("value")),
            }
        )
        .withColumn("name", coalesce("hot_name", rank * _NUM_BUCKETS + col("bucket")))
        .drop("value", "bucket", "hot_name")
    )


def _find_hot_values(sample_df: DataFrame) -> DataFrame:
    """Return up to 2,000 of the sample's most frequent values, with negative IDs assigned in sorted order."""
    spark = sample_df.sparkSession
    # At most this many values can each fill a quarter of a shuffle partition.
    max_values = min(_MAX_HOT_VALUES, 4 * int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))
    frequent_values = (
        sample_df.groupBy("value")
        .count()
        .filter(f"count >= {_MIN_HOT_COUNT}")
        .orderBy(desc("count"), "value")
    )
    return (
        frequent_values.limit(max_values)
        .selectExpr("posexplode(sort_array(collect_list(value))) AS (rank, value)")
        .selectExpr("value", "-1L - rank AS hot_name")
    )
