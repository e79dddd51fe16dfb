"""Initial warehouse load from CSV files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from doorpulse.functions.sql import literal, quoted
from doorpulse.operators import cleaning
from doorpulse.operators.cleaning import (
    EMPTY_ROW,
    MISSING_MANDATORY,
    REJECT_REASON_COLUMN,
    SURPLUS_FIELDS,
)
from doorpulse.operators.frames import union_all
from doorpulse.operators.quality import KeyViolation, validate_primary_key
from doorpulse.plans.fleet import fleet_pivot, reading_traceability
from doorpulse.reporting import log, report
from doorpulse.schemas import (
    CONTEXTS,
    INDUSTRIAL_LOG,
    LANDING,
    PEDESTRIAN_LOG,
    REGISTRY,
    TABLES,
    Declaration,
)
from doorpulse.session import run_concurrently, create_small_df
from doorpulse.sources.delivery import (
    EXTRA_FIELDS_COLUMN,
    parse_lines,
    read_csv_text,
    unpack_delivery,
)
from doorpulse.sources.files import FileSystemClient
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Warehouse

Manifest = Mapping[str, str | None]

MAX_CONCURRENT_LOADS = 8
LOAD_RESULT_SCHEMA = (
    "table_name string, load_status string, file_rows bigint, file_columns int, empty_rows bigint,"
    " dropped_rows bigint, stored_rows bigint, stored_columns int, problem string"
)
COLUMN_PROFILE_SCHEMA = "table_name string, column_name string, column_no int, inferred_type string, row_count bigint, null_count bigint"


@dataclass(frozen=True)
class Outcome:
    """Result of loading one table, with status ``exists``, ``missing``, ``failed``, ``rejected`` or ``loaded``."""

    table_name: str
    load_status: str
    file_rows: int | None = None
    file_columns: int | None = None
    empty_rows: int | None = None
    dropped_rows: int | None = None
    stored_rows: int | None = None
    stored_columns: int | None = None
    problem: str | None = None


def load_tables(
    warehouse: Warehouse,
    manifest: Manifest,
    schemas: Mapping[str, Declaration] | None = None,
    at_once: int = MAX_CONCURRENT_LOADS,
) -> DataFrame:
    """Load each table in the manifest (name to CSV file or directory) and return one result row per table.

    Declared columns are cast to their schema type; all other types are inferred. Existing tables are
    skipped, so rerunning resumes an interrupted load. A table is not written if any line has more fields
    than the header or its primary key is violated, but the remaining tables still load.
    """
    tasks = [
        partial(
            _try_table,
            warehouse,
            name,
            manifest[name],
            (schemas or {}).get(name, Declaration()),
        )
        for name in sorted(manifest)
    ]
    results = create_small_df(
        warehouse.spark,
        map(asdict, run_concurrently(warehouse.spark, tasks, at_once)),
        LOAD_RESULT_SCHEMA,
    )
    report("Load outcomes", results)
    return results


def build_delivery_manifest(
    landing: DataFrame, table_names: Iterable[str] = TABLES
) -> Manifest:
    """Unpack the landing table and map each table name to its CSV directory, or None if it was not delivered."""
    csv_dirs = unpack_delivery(landing)
    return {name: csv_dirs.get(name) for name in table_names}


def ingest_inferred_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all delivered tables using schema inference, and profile the stored columns."""
    warehouse = Warehouse(spark, output_dir)
    manifest = unpack_delivery(Tables(spark, data_dir)[LANDING])
    load_tables(warehouse, manifest)
    profiles = [
        _profile_columns(name, warehouse.read(name))
        for name in warehouse.tables()
        if name in manifest
    ]
    return union_all([create_small_df(spark, [], COLUMN_PROFILE_SCHEMA), *profiles])


def ingest_reconciled_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: Manifest | None = None,
) -> DataFrame:
    """Load the warehouse tables with inferred types, and reconcile cleaned and stored row counts."""
    warehouse = Warehouse(spark, output_dir)
    results = load_tables(
        warehouse, manifest or build_delivery_manifest(Tables(spark, data_dir)[LANDING])
    )
    _run_smoke_test(warehouse, fleet_pivot, REGISTRY)
    return results.selectExpr(
        "table_name",
        "load_status",
        "file_rows AS rows_read",
        "file_rows - empty_rows AS rows_cleaned",
        "stored_rows AS rows_stored",
        "file_rows - empty_rows = stored_rows AS reconciled",
    )


def ingest_declared_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest: Manifest | None = None,
    schemas: Mapping[str, Declaration] = TABLES,
) -> DataFrame:
    """Load the warehouse tables, enforcing declared types, mandatory columns and primary keys.

    The result compares each table's source and stored row and column counts.
    """
    warehouse = Warehouse(spark, output_dir)
    manifest = manifest or build_delivery_manifest(
        Tables(spark, data_dir)[LANDING], schemas
    )
    results = load_tables(warehouse, manifest, schemas)
    _run_smoke_test(warehouse, reading_traceability, PEDESTRIAN_LOG, REGISTRY, CONTEXTS)
    return results.drop("problem")


def csv_clean_scan(
    spark: SparkSession, data_dir: str, table: str = REGISTRY
) -> DataFrame:
    """Read a delivered table as cleaned strings, dropping blank lines, empty rows and rows with extra fields."""
    raw_df = _read_raw_table(Tables(spark, data_dir)[LANDING], table)
    return cleaning.filter_valid_rows(
        cleaning.clean_fields(raw_df, _get_header_columns(raw_df))
    )


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = INDUSTRIAL_LOG,
) -> DataFrame:
    """Cast a delivered table to its declared types and write it, dropping only invalid rows."""
    warehouse = Warehouse(spark, output_dir)
    observation = Observation()
    flagged_df = cleaning.validate_rows(
        _read_raw_table(Tables(spark, data_dir)[LANDING], table), TABLES[table]
    )
    observed_df = flagged_df.observe(
        observation,
        expr(f"count_if({REJECT_REASON_COLUMN} = '{MISSING_MANDATORY}') AS dropped"),
    )
    warehouse.replace(table, cleaning.filter_valid_rows(observed_df))
    log.info(
        "%s: dropped %d rows that lack a mandatory field",
        table,
        observation.get["dropped"],
    )
    return warehouse.read(table)


def _try_table(
    warehouse: Warehouse, name: str, path: str | None, declaration: Declaration
) -> Outcome:
    try:
        if warehouse.exists(name):
            result = Outcome(name, "exists")
        elif path is None or not FileSystemClient(warehouse.spark, path).exists(path):
            result = Outcome(name, "missing")
        else:
            result = _load_table(warehouse, name, path, declaration)
        if result.load_status in ("exists", "loaded"):
            stored_df = warehouse.read(name)
            result = replace(
                result,
                stored_rows=stored_df.count(),
                stored_columns=len(stored_df.columns),
            )
        return result
    except Exception as error:
        log.exception("%s could not be loaded", name)
        return Outcome(name, "failed", problem=str(error).partition("\n")[0])


def _load_table(
    warehouse: Warehouse, name: str, path: str, declaration: Declaration
) -> Outcome:
    raw_df = read_csv_text(warehouse.spark, path)
    columns = _get_header_columns(raw_df)
    cleaned_df = cleaning.clean_fields(raw_df, columns)
    undeclared_columns = [
        column for column in columns if column not in declaration.types
    ]
    column_types = (
        cleaning.infer_types(cleaned_df, undeclared_columns) | declaration.types
    )
    flagged_df = cleaning.flag_missing(
        cleaning.cast_columns(cleaned_df, column_types), declaration.mandatory
    )
    reason_counts = dict(flagged_df.groupBy(REJECT_REASON_COLUMN).count().collect())
    if SURPLUS_FIELDS in reason_counts:
        return Outcome(
            name,
            "failed",
            problem=f"lines with more fields than the header: {reason_counts[SURPLUS_FIELDS]}",
        )
    file_stats = (
        sum(reason_counts.values()),
        len(columns),
        reason_counts.get(EMPTY_ROW, 0),
        reason_counts.get(MISSING_MANDATORY, 0),
    )
    valid_df = cleaning.filter_valid_rows(flagged_df)
    try:
        if declaration.key:
            validate_primary_key(valid_df, declaration.key)
    except KeyViolation as violation:
        return Outcome(name, "rejected", *file_stats, problem=str(violation))
    warehouse.replace(name, valid_df)
    return Outcome(name, "loaded", *file_stats)


def _run_smoke_test(
    warehouse: Warehouse,
    job: Callable[[SparkSession, str], DataFrame],
    *required_tables: str,
) -> None:
    """Run a job on the loaded tables and show its first rows. Spark errors are logged and do not fail the load."""
    if missing_tables := [
        name for name in required_tables if not warehouse.exists(name)
    ]:
        log.warning(
            "%s was not tried, as the warehouse lacks %s",
            job.__name__,
            ", ".join(missing_tables),
        )
        return
    try:
        report(
            f"{job.__name__} on the loaded tables", job(warehouse.spark, warehouse.root)
        )
    except PySparkException:
        log.exception("%s does not run on the loaded tables", job.__name__)


def _get_header_columns(raw_df: DataFrame) -> list[str]:
    return [column for column in raw_df.columns if column != EXTRA_FIELDS_COLUMN]


def _read_raw_table(landing: DataFrame, table: str) -> DataFrame:
    csv_dir = unpack_delivery(landing.filter(f"table_name = {literal(table)}")).get(
        table
    )
    if csv_dir is None:
        return parse_lines(landing, table, TABLES[table].columns).select(
            *TABLES[table].columns, EXTRA_FIELDS_COLUMN
        )
    return read_csv_text(landing.sparkSession, csv_dir)


def _profile_columns(table: str, df: DataFrame) -> DataFrame:
    profile_structs = ", ".join(
        f"""struct({literal(table)} AS table_name, {literal(name)} AS column_name, {position} AS column_no,
                   '{dtype.removesuffix("_ntz")}' AS inferred_type, count(*) AS row_count,
                   count(*) - count({quoted(name)}) AS null_count)"""
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({profile_structs}) AS columns").selectExpr(
        "inline(columns)"
    )
