"""Read CSV deliveries from files or from the rows of a landing table.

Both readers return every field as a string, plus ``EXTRA_FIELDS_COLUMN``, which flags lines with more
fields than their header. Blank lines are skipped and short lines are padded with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline

from doorpulse.functions.casts import matches
from doorpulse.functions.sql import literal, quoted
from doorpulse.session import new_scratch_dir
from doorpulse.sources.files import FileSystemClient

EXTRA_FIELDS_COLUMN = "_surplus"
LINES_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_misfit_line"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'
_BLANK_LINE_PATTERN = r"[ \t]*"
_HEADER_STRIP_PATTERN = r'(?U)[\s"\uFEFF]'


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files under a directory, as string columns named by the header.

    All files must have the same header. A mismatch raises an error instead of misaligning columns.
    """
    options = {
        **_CSV_OPTIONS,
        "header": True,
        "enforceSchema": False,
        "recursiveFileLookup": True,
    }
    columns = spark.read.options(**options).csv(path).columns
    return _flag_extra_fields(
        spark.read.options(**options).schema(_build_string_schema(columns)).csv(path),
        len(columns),
    )


def parse_lines(landing_df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Parse a table's CSV data lines from the landing table, keeping the landing columns.

    The header must match ``columns`` in order. A mismatch raises an error instead of misaligning columns.
    """
    header_expr = f"regexp_replace(line_text, {literal(_HEADER_STRIP_PATTERN)}, '')"
    error_expr = f"raise_error(concat('the header of ', file_name, ' must be ', {literal(','.join(columns))}))"
    table_filter = f"table_name = {literal(table)}"
    lines_df = landing_df.filter(table_filter).filter(
        f"""CASE WHEN {table_filter} AND line_no = 1 AND {header_expr} <> {literal(",".join(columns))} THEN {error_expr}
                 ELSE line_no > 1 AND NOT {matches("line_text", _BLANK_LINE_PATTERN)} END"""
    )
    # Expand the struct with a generator so downstream filters don't re-parse the line for each field.
    parsed_fields = inline(
        array(from_csv("line_text", _build_string_schema(columns), _CSV_OPTIONS))
    )
    return _flag_extra_fields(lines_df.select("*", parsed_fields), len(columns))


def unpack_delivery(
    landing_df: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> dict[str, str]:
    """Write the landing table's lines as CSV files and return each table's output directory.

    Large files are split into chunks that each repeat the header, so no task holds a whole file.
    """
    spark = landing_df.sparkSession
    file_key = ["table_name", "file_name"]
    lines_df = landing_df.selectExpr(
        *file_key, "line_no", "line_text", f"line_no DIV {lines_per_file} AS piece"
    )
    chunks_df = lines_df.select(*file_key, "piece").distinct()
    headers_df = chunks_df.join(lines_df.filter("line_no = 1").drop("piece"), file_key)
    output_dir = new_scratch_dir(spark, "delivery")
    (
        lines_df.filter("line_no > 1")
        .unionByName(headers_df)
        .withColumn("piece", expr("concat(md5(file_name), '-', piece)"))
        .repartition("table_name", "piece")
        .sortWithinPartitions("table_name", "piece", "line_no")
        .select("table_name", "piece", "line_text")
        .write.partitionBy("table_name", "piece")
        .text(output_dir)
    )
    table_dirs = [
        name
        for name in FileSystemClient(spark, output_dir).children(output_dir)
        if name.startswith("table_name=")
    ]
    return {
        unquote(name.partition("=")[2]): f"{output_dir}/{name}" for name in table_dirs
    }


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{quoted(name)} string" for name in (*columns, _CORRUPT_RECORD_COLUMN)
    )


def _flag_extra_fields(df: DataFrame, num_columns: int) -> DataFrame:
    """Flag lines with extra fields by counting delimiters, since Spark also marks short lines as corrupt."""
    delimiter_count = f"regexp_count(regexp_replace({_CORRUPT_RECORD_COLUMN}, {literal(_QUOTED_FIELD_PATTERN)}, ''), ',')"
    return df.withColumn(
        EXTRA_FIELDS_COLUMN,
        expr(f"coalesce({delimiter_count} >= {num_columns}, false)"),
    ).drop(_CORRUPT_RECORD_COLUMN)
