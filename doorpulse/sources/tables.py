"""Read a job's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorpulse.schemas import LOGS
from doorpulse.sources.warehouse import Warehouse

PARQUET_SUFFIX = ".parquet"


class Tables:
    """Catalog of a directory's ``NAME.parquet`` datasets and the warehouse tables written by other jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self._warehouse.root}/{name}{PARQUET_SUFFIX}"
        return (
            self.spark.read.parquet(path)
            if self._warehouse.files.exists(path)
            else self._warehouse.read(name)
        )

    def names(self) -> list[str]:
        entries = self._warehouse.files.children(self._warehouse.root)
        parquet_tables = {
            name.removesuffix(PARQUET_SUFFIX)
            for name in entries
            if name.endswith(PARQUET_SUFFIX)
        }
        return sorted(parquet_tables.union(self._warehouse.tables()))

    def logs(self, names: Iterable[str] = LOGS) -> dict[str, DataFrame]:
        """Return the telemetry logs keyed by name."""
        return {name: self[name] for name in names}

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query in which ``{name}`` references a table and ``:name`` is a bound parameter."""
        referenced_tables = {
            name: self[name] for name in self.names() if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args=dict(parameters or {}), **referenced_tables)

    def require(self, required_columns: Mapping[str, Sequence[str]]) -> None:
        """Check that the required tables and columns exist, reporting all missing ones in a single error."""
        available_tables, missing = self.names(), []
        for table, columns in required_columns.items():
            if table in available_tables:
                actual_columns = self[table].columns
                missing += [
                    f"{table}.{column}"
                    for column in columns
                    if column not in actual_columns
                ]
            else:
                missing.append(table)
        if missing:
            raise ValueError(f"the input lacks {', '.join(missing)}")
