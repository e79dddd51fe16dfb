"""Data quality checks for primary keys, referential integrity and value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from doorpulse.functions.casts import parse_as
from doorpulse.functions.sql import any_of, exprs, literal, quoted
from doorpulse.operators.frames import columns_of_type, union_all
from doorpulse.operators.ranking import value_counts
from doorpulse.schemas import Declaration

NULL_LABEL = "(NULL)"


class KeyViolation(ValueError):
    """Raised when rows have a null or duplicate key."""


class RowCountMismatchError(RuntimeError):
    """Raised when rows were lost or duplicated during a write."""


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row counts."""
    quoted_cols = [quoted(name) for name in key_cols]
    has_null = any_of(f"{column} IS NULL" for column in quoted_cols)
    display_exprs = ", ".join(
        f"coalesce(string({column}), '{NULL_LABEL}')" for column in quoted_cols
    )
    return (
        df.groupBy(*quoted_cols)
        .agg(expr("count(*) AS _rows"))
        .filter(f"_rows > 1 OR {has_null}")
        .selectExpr(
            f"concat_ws('|', {display_exprs}) AS key_text",
            f"IF({has_null}, 'null_key', 'repeated_key') AS violation",
            "_rows AS row_count",
            "_rows - 1 AS extra_rows",
        )
    )


def validate_primary_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``KeyViolation`` unless the key is unique and non-null."""
    if example := find_key_violations(df, key_cols).first():
        raise KeyViolation(
            f"{example.violation} in ({', '.join(key_cols)}), for example {example.key_text}"
        )


def validate_row_count(label: str, expected: int, actual: int) -> None:
    """Raise ``RowCountMismatchError`` if the actual row count differs from the expected count."""
    if expected != actual:
        raise RowCountMismatchError(
            f"{label}: expected {expected} rows but found {actual}"
        )


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row summary counting null foreign keys and those with no match in ``parent_df``."""
    key_counts = child_df.groupBy(expr(f"{foreign_key} AS value")).agg(
        expr("count(*) AS n")
    )
    parent_keys_df = parent_df.selectExpr(
        f"{parent_key} AS value", "true AS known"
    ).distinct()
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return key_counts.join(parent_keys_df, "value", "left").selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_rows",
        f"coalesce(sum(n) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_values",
    )


def compute_key_coverage(
    target_df: DataFrame, source_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row comparing the target's row count with the number of distinct keys in its source."""
    tagged_dfs = [
        target_df.selectExpr("true AS stored"),
        source_df.select(key_col).distinct().selectExpr("false AS stored"),
    ]
    counts = union_all(tagged_dfs).agg(
        *exprs(
            "count_if(NOT stored) AS expected_rows", "count_if(stored) AS stored_rows"
        )
    )
    return counts.selectExpr("*", "stored_rows - expected_rows AS difference")


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with its counts, min, max and mean, computed in a single pass."""
    return _aggregate_per_column(
        df,
        [
            f"""{literal(name)} AS column_name, count({quoted(name)}) AS value_count,
                count_if({quoted(name)} IS NULL) AS null_count, double(min({quoted(name)})) AS min_value,
                double(max({quoted(name)})) AS max_value, avg(double({quoted(name)})) AS mean_value"""
            for name in columns_of_type(df, NumericType)
        ],
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count rows per string column and ``category``, reporting nulls as ``NULL_LABEL``."""
    filled_df = df.fillna(NULL_LABEL, list(columns))
    return value_counts(filled_df, columns, within).withColumnRenamed(
        "value", "category"
    )


def count_type_violations(cleaned_df: DataFrame, schema: Declaration) -> DataFrame:
    """Return one row per schema column counting the cleaned strings that are null, unparsable or too long."""
    metric_exprs = []
    for field in schema.fields:
        column = quoted(field.name)
        is_too_long = f"length({column}) > {field.length}" if field.length else "false"
        metric_exprs.append(
            f"""{literal(field.name)} AS column_name, count(*) AS row_count, count_if({column} IS NULL) AS null_count,
                count({column}) - count({parse_as(column, field.type)}) AS unparsable_count,
                count_if({is_too_long}) AS overlong_count"""
        )
    return _aggregate_per_column(cleaned_df, metric_exprs).filter("row_count > 0")


def _aggregate_per_column(df: DataFrame, metric_exprs: Sequence[str]) -> DataFrame:
    structs = ", ".join(f"struct({fields})" for fields in metric_exprs)
    return df.selectExpr(f"array({structs}) AS figures").selectExpr("inline(figures)")
