"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before the new rows exist, and an interrupted append leaves partial
data behind. To avoid both, every write goes to a new directory and is then committed by creating a small
version file that lists the table's current directories::

    <root>/<table>/write_id=00000001-<random>/part-*.parquet
    <root>/<table>/_versions/00000001.json

Readers never see a partial write, a job can read the table that it overwrites, and no data is ever
deleted. Each table must have only one writer at a time.

Incrementally updated tables are partitioned by day or by a hash bucket of their key, with one directory per
partition. An update rewrites only the affected partitions, and reads are plain scans of the listed directories.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from doorpulse.functions.sql import quoted
from doorpulse.operators.joins import null_safe_join
from doorpulse.session import new_scratch_dir, create_small_df
from doorpulse.sources.files import FileSystemClient

WRITE_ID = "write_id"
PARTITION_COLUMN = "table_part"
NUM_BUCKETS_CONF = "spark.doorpulse.keyBuckets"
DEFAULT_NUM_BUCKETS = 8
TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")

Progress = Mapping[str, int]


def by_day(column: str) -> str:
    """Return a SQL expression that partitions a table by the date of ``column``."""
    return f"unix_date(date({column}))"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. ``split_by`` is the optional SQL expression for a row's partition ID."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    split_by: str | None = None
    progress: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Manage the Parquet tables under ``root``, which defaults to a new scratch directory.

    Writes take an optional ``progress`` marker, such as ``{"batch": 7}``, which is committed with the
    data. A write is skipped if the table has already reached its marker, making retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_dir(spark, "warehouse")).rstrip("/")
        self.files = FileSystemClient(spark, self.root)

    def by_bucket(self, column: str) -> str:
        """Return a SQL expression that hash-partitions a table by ``column``.

        The bucket count comes from ``spark.doorpulse.keyBuckets`` and is fixed at the table's first write.
        """
        return f"pmod(xxhash64({column}), {int(self.spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_NUM_BUCKETS)))})"

    def exists(self, table: str) -> bool:
        return self.files.exists(self._version_file(table, 1))

    def tables(self) -> list[str]:
        return [
            name
            for name in self.files.children(self.root)
            if TABLE_NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def progress(self, table: str) -> Progress:
        """Return the last committed progress marker for each of the table's sources."""
        return self._current(table).progress

    def folders(self, table: str) -> list[str]:
        """Return the data directories of the table's current version."""
        return [
            f"{self._folder(table)}/{name}" for name in self._current(table).folders
        ]

    def unused_folders(self, table: str) -> list[str]:
        """Return directories left by old versions and interrupted writes, for an external retention job to expire."""
        table_dir = self._folder(table)
        active_dirs = set(self.folders(table))
        write_dirs = [
            f"{table_dir}/{name}"
            for name in self.files.children(table_dir)
            if name.startswith(WRITE_ID)
        ]
        data_dirs = (
            path
            for write_dir in write_dirs
            for path in [
                f"{write_dir}/{partition}" for partition in self._parts_in(write_dir)
            ]
            or [write_dir]
        )
        return [path for path in data_dirs if path not in active_dirs]

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        version = self._current(table)
        if not version.number:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return self._rows(table, version)

    def read_or_empty(self, table: str, reference_df: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of ``reference_df``."""
        return (
            self.read(table)
            if self.exists(table)
            else reference_df.limit(0).toDF(*reference_df.columns)
        )

    def read_parts(self, table: str, reference_df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``reference_df`` map to.

        If the table doesn't exist yet, return an empty DataFrame with the schema of ``reference_df``.
        """
        version = self._current(table)
        if not version.number:
            return self.read_or_empty(table, reference_df)
        return self._rows(
            table,
            replace(
                version, folders=_get_affected_partition_dirs(version, reference_df)
            ),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Progress | None = None,
        split_by: str | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``. On failure, the previous version stays current."""
        if version := self._next(table, progress):
            self._add(
                table,
                replace(version, folders=[], schema=None, split_by=split_by),
                df,
                partition_by,
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        progress: Progress | None = None,
        split_by: str | None = None,
    ) -> None:
        """Append rows, creating the table if needed. All writes must use the same ``partition_by`` and ``split_by``."""
        if version := self._next(table, progress):
            self._add(
                table,
                version if version.schema else replace(version, split_by=split_by),
                df,
                partition_by,
            )

    def rewrite_parts(
        self,
        table: str,
        reference_df: DataFrame,
        split_by: str,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions that ``reference_df`` maps to, and overwrite them with the result.

        No other partitions are read or written. A table keeps its original ``split_by``.
        """
        if version := self._next(table, progress):
            affected_dirs = _get_affected_partition_dirs(version, reference_df)
            existing_df = (
                self._rows(table, replace(version, folders=affected_dirs))
                if version.schema
                else reference_df.limit(0)
            )
            unaffected_dirs = sorted(set(version.folders) - set(affected_dirs))
            self._add(
                table,
                replace(
                    version,
                    folders=unaffected_dirs,
                    split_by=version.split_by or split_by,
                ),
                transform(existing_df),
            )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        split_by: str | None = None,
        replaced: DataFrame | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Delete existing rows that match the keys in ``df``, or in the superset ``replaced``, then insert ``df``.

        ``split_by`` may reference only key columns, and defaults to a hash bucket of the first one.
        """
        keys_df = (df if replaced is None else replaced).select(*key_columns)

        def merge(existing_df: DataFrame) -> DataFrame:
            return (
                null_safe_join(existing_df, keys_df, key_columns, "anti").unionByName(
                    df
                )
                if self.exists(table)
                else df
            )

        self.rewrite_parts(
            table, keys_df, split_by or self.by_bucket(key_columns[0]), merge, progress
        )

    def add_columns(self, table: str, column_types: Mapping[str, str]) -> list[str]:
        """Add any columns in ``column_types`` that the table lacks, filled with nulls, and return their names."""
        existing_df = self.read(table)
        missing_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in column_types.items()
            if name not in existing_df.columns
        }
        if missing_columns:
            self._commit(
                table,
                replace(
                    self._next(table),
                    schema=existing_df.withColumns(missing_columns).schema.jsonValue(),
                ),
            )
        return list(missing_columns)

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        df.write.partitionBy(*partition_by).parquet(path)

    def _load(self, table: str, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder(table))
            .parquet(*paths)
        )

    def _rows(self, table: str, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_small_df(self.spark, [], schema.toDDL())
        df = self._load(
            table, [f"{self._folder(table)}/{name}" for name in version.folders], schema
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _add(
        self,
        table: str,
        version: TableVersion,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to a new directory, then commit the version with that directory or its partitions added."""
        df = _conform_to_schema(df, version)
        schema = df.schema.toNullable().jsonValue()
        dir_name = f"{WRITE_ID}={version.number:08d}-{uuid.uuid4().hex[:12]}"
        if version.split_by:
            df = df.withColumn(PARTITION_COLUMN, _partition_id_expr(version))
            partition_by = [PARTITION_COLUMN]
        if partition_by:
            # Rebalance to avoid small files and to spread skewed partitions across several tasks.
            df = df.hint("rebalance", *partition_by)
        self._save(df, write_dir := f"{self._folder(table)}/{dir_name}", partition_by)
        new_dirs = (
            [f"{dir_name}/{partition}" for partition in self._parts_in(write_dir)]
            if version.split_by
            else [dir_name]
        )
        self._commit(
            table,
            replace(version, folders=[*version.folders, *new_dirs], schema=schema),
        )

    def _parts_in(self, write_dir: str) -> list[str]:
        return [
            name
            for name in self.files.children(write_dir)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _commit(self, table: str, version: TableVersion) -> None:
        self.files.create_text(
            self._version_file(table, version.number), json.dumps(asdict(version))
        )

    def _next(
        self, table: str, progress: Progress | None = None
    ) -> TableVersion | None:
        """Return the next version for a write to build on, or None if ``progress`` is already committed."""
        current = self._current(table)
        if progress and all(
            current.progress.get(source, -1) >= marker
            for source, marker in progress.items()
        ):
            return None
        return replace(
            current,
            number=current.number + 1,
            progress={**current.progress, **(progress or {})},
        )

    def _current(self, table: str) -> TableVersion:
        """Return the latest version. Version numbers are contiguous, so binary search avoids a directory listing."""
        low, high = 0, 1
        while self.files.exists(self._version_file(table, high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self._version_file(table, mid)):
                low = mid
            else:
                high = mid
        return (
            TableVersion(
                **json.loads(self.files.read_text(self._version_file(table, low)))
            )
            if low
            else TableVersion()
        )

    def _folder(self, table: str) -> str:
        if not TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"{table!r} can't be the name of a table")
        return f"{self.root}/{table}"

    def _version_file(self, table: str, version_number: int) -> str:
        return f"{self._folder(table)}/_versions/{version_number:08d}.json"


def _partition_id_expr(version: TableVersion) -> Column:
    return expr(f"coalesce(bigint({version.split_by}), 0)")


def _get_affected_partition_dirs(version: TableVersion, df: DataFrame) -> list[str]:
    if not version.split_by:
        return version.folders
    partitions = {
        f"{PARTITION_COLUMN}={partition_id}"
        for (partition_id,) in df.select(_partition_id_expr(version))
        .distinct()
        .collect()
    }
    return [path for path in version.folders if path.rpartition("/")[2] in partitions]


def _conform_to_schema(df: DataFrame, version: TableVersion) -> DataFrame:
    """Reorder columns to match the table schema. Raise ValueError if column names or types differ."""
    if version.schema is None:
        return df
    expected_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(version.schema)
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"rows with columns {dict(df.dtypes)} don't fit a table with columns {expected_types}"
        )
    return df.selectExpr(*map(quoted, expected_types))
