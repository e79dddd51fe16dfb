"""Read-only data quality reports for deliveries and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from doorpulse.functions.sql import exprs, literal, quoted
from doorpulse.operators import quality
from doorpulse.operators.cleaning import clean_fields, filter_valid_rows
from doorpulse.operators.frames import with_collation, union_all
from doorpulse.operators.ranking import with_row_number
from doorpulse.operators.telemetry import filter_valid_events, union_logs
from doorpulse.schemas import (
    ALERT_TYPES,
    CONTEXTS,
    INCIDENTS,
    LANDING,
    LOGS,
    MAINTENANCE,
    REGISTRY,
    TABLES,
)
from doorpulse.sources.delivery import parse_lines
from doorpulse.sources.tables import Tables

# Each entry is (child table, foreign key column, parent table, referenced column).
FOREIGN_KEYS = (
    *(
        (table, "door_id", REGISTRY, "door_id")
        for table in (*LOGS, INCIDENTS, MAINTENANCE)
    ),
    (INCIDENTS, "alert_type_id", ALERT_TYPES, "alert_type_id"),
    (REGISTRY, "context_criticality_id", CONTEXTS, "context_criticality_id"),
    (REGISTRY, "installation_environment", CONTEXTS, "environment_type"),
)
CATEGORY_COLUMNS = ("door_type", "usage_scenario", "motor_command")


def declared_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, type mismatches and length violations per delivered table and column."""
    landing = Tables(spark, data_dir)[LANDING]
    return union_all(
        _with_literal_columns(
            quality.count_type_violations(
                _parse_and_clean_lines(landing, name), schema
            ),
            table_name=name,
        )
        for name, schema in TABLES.items()
    )


def primary_key_violations(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Find null and duplicate primary keys in a delivery, which would cause their tables to be rejected.

    A ``collation`` such as UNICODE_CI_AI also finds keys that would collide in a case-insensitive database.
    """
    landing = Tables(spark, data_dir)[LANDING]
    return union_all(
        _with_literal_columns(
            quality.find_key_violations(
                with_collation(_parse_and_clean_lines(landing, name), collation),
                schema.key,
            ),
            table_name=name,
        )
        for name, schema in TABLES.items()
        if schema.key
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and key values for each foreign key in the warehouse."""
    tables = Tables(spark, data_dir)
    return union_all(
        _with_literal_columns(
            quality.count_orphans(tables[child], column, tables[parent], parent_key),
            table_name=child,
            column_name=column,
        )
        for child, column, parent, parent_key in FOREIGN_KEYS
    )


def door_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables contain each door.

    Identifies doors with no telemetry, registry entry or maintenance record, and doors in multiple logs.
    """
    tables = Tables(spark, data_dir)
    source_tables = (*LOGS, INCIDENTS, REGISTRY, MAINTENANCE)
    count_columns = (
        "pedestrian_rows",
        "industrial_rows",
        "garage_rows",
        "incident_rows",
        "registered",
        "serviced",
    )
    return (
        union_all(
            tables[name].selectExpr("door_id", f"{index} AS source")
            for index, name in enumerate(source_tables)
        )
        .filter("door_id IS NOT NULL")
        .groupBy("door_id")
        .agg(
            *exprs(
                *(
                    f"count_if(source = {index}) AS {name}"
                    for index, name in enumerate(count_columns)
                )
            )
        )
        .selectExpr(
            "door_id",
            *count_columns[:-2],
            "int(pedestrian_rows > 0) + int(industrial_rows > 0) + int(garage_rows > 0) AS log_count",
            "registered > 0 AS in_registry",
            "serviced > 0 AS in_maintenance",
        )
    )


def repeated_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps and exact duplicate readings per log and door, omitting doors with none."""

    def count_duplicates(log_df: DataFrame) -> DataFrame:
        return (
            filter_valid_events(log_df)
            .groupBy(
                *(quoted(name) for name in log_df.columns if name != "upload_date")
            )
            .agg(expr("count(*) AS _copies"))
            .groupBy("door_id", "event_time")
            .agg(*exprs("sum(_copies) AS at_time", "count(*) AS different"))
            .groupBy("door_id")
            .agg(
                *exprs(
                    "sum(at_time) AS readings",
                    "sum(at_time - 1) AS repeated_time_rows",
                    "sum(at_time - different) AS copied_rows",
                    "max(at_time) AS max_rows_at_one_time",
                )
            )
            .filter("repeated_time_rows > 0")
        )

    return union_all(
        _with_literal_columns(count_duplicates(log_df), log_name=name)
        for name, log_df in Tables(spark, data_dir).logs().items()
    )


def telemetry_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range, mean and null count of every numeric column in each log."""
    logs = Tables(spark, data_dir).logs()
    return union_all(
        _with_literal_columns(quality.profile_numeric_columns(log_df), log_name=name)
        for name, log_df in logs.items()
    )


def telemetry_category_counts(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Rank the logs' categorical values by frequency to expose inconsistent spellings and invalid values."""
    telemetry = with_collation(union_logs(Tables(spark, data_dir).logs()), collation)
    counts = quality.count_categories(telemetry, CATEGORY_COLUMNS, ["log_name"])
    return with_row_number(
        counts,
        "count_rank",
        [desc("row_count"), "category"],
        ["log_name", "column_name"],
    )


def _parse_and_clean_lines(landing: DataFrame, table: str) -> DataFrame:
    columns = TABLES[table].columns
    return filter_valid_rows(
        clean_fields(parse_lines(landing, table, columns), columns)
    )


def _with_literal_columns(df: DataFrame, **column_values: str) -> DataFrame:
    return df.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in column_values.items()), "*"
    )
