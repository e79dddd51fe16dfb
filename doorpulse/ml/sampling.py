"""Deterministic sampling based on a hash of each row's key, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from doorpulse.functions.sql import literal
from doorpulse.ml import SEED

TRAIN, TEST = "train", "test"
_HASH_RESOLUTION = 2**53


def deterministic_uniform(key: str, seed: int = SEED) -> str:
    """Return a SQL expression for a pseudorandom number in [0, 1) that depends only on the seed and key columns."""
    return f"(pmod(xxhash64({seed}, {key}), {_HASH_RESOLUTION}) / {_HASH_RESOLUTION})"


def split_name(key: str, train_fraction: float, seed: int = SEED) -> str:
    """Return a SQL expression that assigns about ``train_fraction`` of the keys to ``train`` and the rest to ``test``.

    Rows with the same key are always in the same split.
    """
    return f"IF({deterministic_uniform(key, seed)} < {literal(train_fraction)}, '{TRAIN}', '{TEST}')"


def with_split(
    df: DataFrame, key: str, train_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a ``split_name`` column. At least one key is assigned to the training set, even for small inputs."""
    uniform_expr = deterministic_uniform(key, seed)
    return (
        df.withColumn("_lowest", df.selectExpr(f"min({uniform_expr})").scalar())
        .withColumn(
            "split_name",
            expr(
                f"IF({uniform_expr} = _lowest, '{TRAIN}', {split_name(key, train_fraction, seed)})"
            ),
        )
        .drop("_lowest")
    )


def count_by_class(df: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count per class for a 0/1 label column, omitting empty classes."""
    class_counts = df.selectExpr(
        f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
    ).first()
    return {label: count for label, count in enumerate(class_counts) if count}


def with_balanced_weights(
    df: DataFrame, label_col: str, class_counts: dict[int, int]
) -> DataFrame:
    """Add ``class_rows`` and a ``sample_weight`` that gives every class the same total weight."""
    with_counts_df = df.selectExpr(
        "*",
        f"bigint(IF({label_col} = 1, {class_counts.get(1, 0)}, {class_counts.get(0, 0)})) AS class_rows",
    )
    return with_counts_df.selectExpr(
        "*",
        f"try_divide({sum(class_counts.values())}, {len(class_counts)} * class_rows) AS sample_weight",
    )
