"""DataFrame helpers for column selection, string collation and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate
from pyspark.sql.types import DataType, StringType

from doorpulse.functions.sql import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` that exist in the DataFrame."""
    available_cols = set(df.columns)
    return [name for name in columns if name in available_cols]


def columns_of_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of columns of the given type, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtype)]


def columns_matching_keywords(df: DataFrame, keywords: Iterable[str]) -> list[str]:
    """Return the column names that contain any of the keywords."""
    return [name for name in df.columns if any(keyword in name for keyword in keywords)]


def with_collation(df: DataFrame, collation: str | None) -> DataFrame:
    """Apply a Spark collation, such as the case- and accent-insensitive UNICODE_CI_AI, to all string columns."""
    if collation is None:
        return df
    return df.withColumns(
        {
            name: collate(quoted(name), collation)
            for name in columns_of_type(df, StringType)
        }
    )
