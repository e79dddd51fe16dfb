"""Clean, cast and validate raw string rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from doorpulse.functions.casts import finite_or_null, parse_as
from doorpulse.functions.sql import all_of, any_of, literal, quoted
from doorpulse.functions.text import clean_text, null_if_missing
from doorpulse.operators.frames import columns_of_type, existing_columns
from doorpulse.schemas import Declaration
from doorpulse.sources.delivery import EXTRA_FIELDS_COLUMN

# Why a row was rejected. Holds the first reason that applies, or null for valid rows.
REJECT_REASON_COLUMN = "_reason"
SURPLUS_FIELDS = "surplus_fields"
EMPTY_ROW = "empty_row"
MISSING_MANDATORY = "missing_mandatory"

# Candidate types for columns without a declared type, most specific first.
INFERRED_TYPES = ("timestamp_ntz", "boolean", "bigint", "double")


def clean_fields(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert missing-value tokens to null, trim other values, and flag rows that are empty or have extra fields."""
    df = _transform_columns(raw_df, columns, null_if_missing)
    is_empty = all_of(f"{quoted(name)} IS NULL" for name in columns)
    reason_expr = f"CASE WHEN {EXTRA_FIELDS_COLUMN} THEN '{SURPLUS_FIELDS}' WHEN {is_empty} THEN '{EMPTY_ROW}' END"
    return clean_strings(
        df.withColumn(REJECT_REASON_COLUMN, expr(reason_expr)).drop(
            EXTRA_FIELDS_COLUMN
        ),
        columns,
    )


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim the given string columns (all by default) and convert the string ``nan`` to null."""
    return _transform_columns(
        df, columns_of_type(df, StringType) if columns is None else columns, clean_text
    )


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns of any type to double. Non-numeric and non-finite values become null."""
    return _transform_columns(
        df, columns, lambda column: finite_or_null(f"try_cast({column} AS double)")
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Unparsable values become null, and missing columns are skipped."""
    cols_to_cast = [
        name for name in existing_columns(df, types) if types[name] != "string"
    ]
    return df.withColumns(
        {name: expr(parse_as(quoted(name), types[name])) for name in cols_to_cast}
    )


def flag_missing(df: DataFrame, mandatory_cols: Iterable[str]) -> DataFrame:
    """Set the reject reason on rows with a null in a mandatory column, unless they already have one."""
    has_null = any_of(
        f"{quoted(name)} IS NULL" for name in existing_columns(df, mandatory_cols)
    )
    return df.withColumn(
        REJECT_REASON_COLUMN,
        expr(
            f"coalesce({REJECT_REASON_COLUMN}, IF({has_null}, '{MISSING_MANDATORY}', NULL))"
        ),
    )


def validate_rows(raw_df: DataFrame, schema: Declaration) -> DataFrame:
    """Clean rows and cast them to the schema. Invalid rows are kept and flagged with a reject reason."""
    typed_df = cast_columns(clean_fields(raw_df, schema.columns), schema.types)
    return flag_missing(typed_df, schema.mandatory)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have no reject reason."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )


def get_quarantined_rows(validated_df: DataFrame, schema: Declaration) -> DataFrame:
    """Return rejected landing lines with their source location, raw text, reject reason and missing columns."""
    missing_exprs = ", ".join(
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)"
        for name in schema.mandatory
    )
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL").selectExpr(
        "line_id",
        "table_name",
        "file_name",
        "line_no",
        "line_text",
        f"{REJECT_REASON_COLUMN} AS reason",
        f"IF({REJECT_REASON_COLUMN} = '{MISSING_MANDATORY}', concat_ws(',', array({missing_exprs})), NULL) AS missing_columns",
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the most specific type that fits all values of each string column, in a single full scan.

    A single unparsable value leaves the column as a string, so casting never loses a value. Only columns
    with a date- or time-like name can become timestamps, and all-null columns default to double.
    """
    if not columns:
        return {}
    cast_checks = (
        ", ".join(_all_castable_expr(name, dtype) for dtype in INFERRED_TYPES)
        for name in columns
    )
    castable_df = df.selectExpr(*(f"array({checks})" for checks in cast_checks))
    types = {}
    for name, castable_flags in zip(columns, castable_df.first()):
        candidate_types = (
            dtype
            for dtype, is_castable in zip(INFERRED_TYPES, castable_flags)
            if is_castable
        )
        types[name] = (
            "double" if castable_flags[-1] is None else next(candidate_types, "string")
        )
    return types


def is_temporal_name(name: str) -> bool:
    """Return whether a column name suggests a date or timestamp. Downtime is excluded because it is a duration."""
    name = name.lower()
    return "downtime" not in name and any(
        keyword in name for keyword in ("date", "time")
    )


def _all_castable_expr(name: str, column_type: str) -> str:
    if column_type == "timestamp_ntz" and not is_temporal_name(name):
        return "false"
    column = quoted(name)
    is_castable = f"{parse_as(column, column_type)} IS NOT NULL"
    if column_type == "boolean":
        # Without a declared type, treat 0 and 1 as numbers rather than booleans.
        is_castable += f" AND {column} NOT IN ('0', '1')"
    return f"bool_and({is_castable}) FILTER (WHERE {column} IS NOT NULL)"


def _transform_columns(
    df: DataFrame, columns: Iterable[str], expr_fn: Callable[[str], str]
) -> DataFrame:
    return df.withColumns({name: expr(expr_fn(quoted(name))) for name in columns})
