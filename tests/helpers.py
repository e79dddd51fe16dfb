"""Helpers for building small DataFrames and inspecting their rows and query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


def values(spark: SparkSession, rows: str, columns: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")


def as_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
