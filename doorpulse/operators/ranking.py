"""Ranks, exact quantiles and modes without shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from doorpulse.functions.sql import exprs, literals
from doorpulse.operators.joins import null_safe_join
from doorpulse.session import materialize

# monotonically_increasing_id stores the row position in this many low bits, with the partition ID above them.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each ``within`` group.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the sizes
    of all preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order_by])
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    numbered_df = sorted_df.withColumn(
        output_col, expr(f"array({literals(offsets)})[_range] + _place")
    )
    if within:
        group_offsets = numbered_df.groupBy(*within).agg(
            expr(f"min({output_col}) AS _first")
        )
        numbered_df = null_safe_join(numbered_df, group_offsets, within).withColumn(
            output_col, expr(f"{output_col} - _first + 1")
        )
    return numbered_df.drop("_range", "_place", "_first")


def exact_quantile(
    df: DataFrame, value_col: str, probability: float, within: Sequence[str]
) -> DataFrame:
    """Compute the linearly interpolated quantile of each group's non-null values, as column ``quantile``.

    Spark's ``percentile`` gathers all distinct values of a group in one task. This function instead
    range-partitions the value counts and revisits only the one or two partitions containing the target ranks.
    """
    group_cols_sql = ", ".join(within)
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*within, expr(f"double({value_col}) AS _value"))
        .agg(expr("count(*) AS _rows"))
    )
    sorted_df = _range_partition_and_sort(counts, [*within, "_value"])
    target_partitions = (
        sorted_df.groupBy(*within, "_range")
        .agg(expr("sum(_rows) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {group_cols_sql} ORDER BY _range) - _size AS _before",
            f"(sum(_size) OVER (PARTITION BY {group_cols_sql}) - 1) * {Decimal(str(probability)):f}BD AS _position",
        )
        .filter("_before <= ceil(_position) AND floor(_position) < _before + _size")
    )
    return (
        null_safe_join(sorted_df, target_partitions, [*within, "_range"], "inner")
        .selectExpr(
            "*",
            f"_before + sum(_rows) OVER (PARTITION BY {group_cols_sql}, _range ORDER BY _value) AS _reached",
        )
        .groupBy(*within)
        .agg(
            *exprs(
                "min(_value) FILTER (WHERE _reached > floor(_position)) AS _low",
                "min(_value) FILTER (WHERE _reached > ceil(_position)) AS _high",
                "double(max(_position) % 1) AS _between",
            )
        )
        .selectExpr(*within, "_low + (_high - _low) * _between AS quantile")
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``column_name`` and ``value``, including nulls. The columns must share a type."""
    unpivoted_df = df.unpivot(list(within), list(columns), "column_name", "value")
    return unpivoted_df.groupBy(*within, "column_name", "value").agg(
        expr("count(*) AS row_count")
    )


def compute_column_modes(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with each string column's mode, ignoring nulls. Ties resolve to the smallest value."""
    counts = value_counts(df, columns, within).filter("value IS NOT NULL")
    mode_expr = "min_by(value, struct(-row_count, value))"
    return counts.groupBy(*within).agg(
        *exprs(
            *(
                f"{mode_expr} FILTER (WHERE column_name = '{name}') AS {name}"
                for name in columns
            )
        )
    )


def get_top_n(
    df: DataFrame, score_col: str, key_col: str, n: int = 10, ascending: bool = False
) -> DataFrame:
    """Return the ``n`` rows with the highest (or lowest) score. Ties are broken by key, and null scores sort last."""
    sort_order = asc_nulls_last(score_col) if ascending else desc_nulls_last(score_col)
    return df.orderBy(sort_order, key_col).limit(n)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally and add each row's partition ID (``_range``) and position within it (``_place``).

    Range boundaries are resampled on each run, so the result is materialized to keep these columns stable.
    """
    position_expr = f"monotonically_increasing_id() & {2**_POSITION_BITS - 1} AS _place"
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", position_expr
        )
    )
