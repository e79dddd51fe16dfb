"""Incremental loads that update tables from new uploads without a full rebuild.

Each load covers everything uploaded after the last complete day applied. An explicit ``through`` date is
treated as complete. Otherwise the latest day may be partial: it is included now and reprocessed by the
next load. Each table stores a watermark, so loads are idempotent and no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doorpulse.functions.sql import any_of, exprs, literal
from doorpulse.operators.activity import EVENT_KEY
from doorpulse.operators.frames import union_all
from doorpulse.operators.intervals import (
    SERVICE_FEATURES,
    preaggregate_readings,
    build_interval_features,
    to_intervals,
)
from doorpulse.operators.joins import lookup_join, null_safe_join
from doorpulse.operators.telemetry import filter_valid_events, to_readings
from doorpulse.operators.usage import (
    ANOMALY_METRICS,
    DOOR_KEY,
    DOOR_DAY_KEY,
    compute_anomaly_metrics,
    compute_daily_deltas,
    aggregate_door_days,
    merge_totals,
)
from doorpulse.plans.anomalies import anomaly_readings
from doorpulse.plans.time_to_failure import DATASET
from doorpulse.reporting import log
from doorpulse.schemas import INCIDENTS, LOGS, MAINTENANCE
from doorpulse.session import materialize, materialize_as_parquet
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Progress, Warehouse, by_day

CURRENT_METRICS = "current_anomaly_metrics"
CONDENSED = "condensed_readings"
INTERVAL_KEY = ("door_id", "incident_id")
FIRST_LOAD_THROUGH = date(2025, 1, 27)

_DAY = timedelta(days=1)


class _UploadWatermark(NamedTuple):
    """Upload high-water mark: the last complete day as an ordinal, plus the row count of the partial day after it."""

    complete_day: int = 0
    open_rows: int = 0

    @classmethod
    def applied(cls, warehouse: Warehouse, table: str) -> _UploadWatermark:
        return cls(**warehouse.progress(table))

    @classmethod
    def offered(
        cls,
        tables: Tables,
        table_names: Sequence[str],
        through: date | None,
        applied_watermark: _UploadWatermark,
    ) -> _UploadWatermark:
        if through:
            return cls(through.toordinal())
        uploads = union_all(
            tables[name].select("upload_date") for name in table_names
        ).filter(applied_watermark.is_beyond)
        latest_upload = (
            uploads.groupBy("upload_date")
            .count()
            .orderBy("upload_date", ascending=False)
            .first()
        )
        return (
            cls(latest_upload[0].toordinal() - 1, latest_upload[1])
            if latest_upload
            else max(applied_watermark, cls(1))
        )

    @property
    def is_beyond(self) -> str:
        """SQL predicate matching uploads after the last complete day."""
        return (
            f"upload_date > {literal(date.fromordinal(self.complete_day))}"
            if self.complete_day
            else "true"
        )

    @property
    def is_within(self) -> str:
        return f"upload_date <= {literal(date.fromordinal(self.complete_day + bool(self.open_rows)))}"


def update_running_totals(
    warehouse: Warehouse, table: str, readings: DataFrame, progress: Progress
) -> DataFrame:
    """Merge new readings into the running totals for ``table`` and return the affected doors' totals."""
    door_days = materialize(aggregate_door_days(readings))
    affected_doors = door_days.select(*DOOR_KEY).distinct()
    daily_cycles = door_days.select(*DOOR_DAY_KEY, "open_cycles", "counter_cycles")
    # Write the totals first, so they are never computed from stored days that already include the new readings.
    warehouse.upsert(
        f"{table}_totals",
        _merge_with_stored_totals(warehouse, table, door_days),
        DOOR_KEY,
        replaced=affected_doors,
        progress=progress,
    )
    warehouse.append(
        f"{table}_days", daily_cycles, progress=progress, split_by=by_day("event_date")
    )
    return warehouse.read_parts(f"{table}_totals", affected_doors).join(
        affected_doors, "door_id", "semi"
    )


def update_anomaly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Update the stored anomaly features with uploads through the given complete day (default: all uploads)."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    readings = anomaly_readings(tables.logs())
    totals_watermark = _UploadWatermark.applied(warehouse, f"{CURRENT_METRICS}_totals")
    source_watermark = _UploadWatermark.offered(tables, LOGS, through, totals_watermark)
    # First finish any load interrupted after writing the totals. Stored totals never include a partial day.
    for target_watermark in (
        totals_watermark,
        _UploadWatermark(source_watermark.complete_day),
        source_watermark,
    ):
        if target_watermark > (
            applied_watermark := _UploadWatermark.applied(warehouse, CURRENT_METRICS)
        ):
            new_readings = readings.filter(applied_watermark.is_beyond).filter(
                target_watermark.is_within
            )
            if target_watermark.open_rows:
                totals = materialize(
                    _merge_with_stored_totals(
                        warehouse,
                        CURRENT_METRICS,
                        materialize(aggregate_door_days(new_readings)),
                    )
                )
            else:
                totals = update_running_totals(
                    warehouse, CURRENT_METRICS, new_readings, target_watermark._asdict()
                )
            metrics = compute_anomaly_metrics(
                totals, keep=(*DOOR_KEY, "readings", "last_upload_date")
            )
            output_df = metrics.select(
                *DOOR_KEY, *ANOMALY_METRICS, "readings", "last_upload_date"
            )
            warehouse.upsert(
                CURRENT_METRICS,
                output_df,
                DOOR_KEY,
                progress=target_watermark._asdict(),
            )
    return warehouse.read(CURRENT_METRICS)


def update_modeling_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Update the stored time-to-failure dataset with uploads through the given complete day (default: all uploads).

    Features are recomputed only for affected doors, using stored daily aggregates instead of historical
    readings. Logs are reread only for door days that have new readings or a new interval end.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    applied_watermark = _UploadWatermark.applied(warehouse, DATASET)
    # An interrupted load may have written the daily aggregates; the dataset must at least reach their watermark.
    target_watermark = max(
        _UploadWatermark.offered(
            tables, (*LOGS, INCIDENTS), through, applied_watermark
        ),
        _UploadWatermark.applied(warehouse, CONDENSED),
    )
    if target_watermark > applied_watermark:
        readings, incidents = (
            df.filter(target_watermark.is_within)
            for df in (to_readings(tables.logs()), tables[INCIDENTS])
        )
        if warehouse.exists(DATASET):
            _run_incremental_load(
                warehouse,
                readings,
                incidents,
                tables[MAINTENANCE],
                applied_watermark,
                target_watermark._asdict(),
            )
        else:
            _run_initial_load(
                warehouse,
                readings,
                incidents,
                tables[MAINTENANCE],
                target_watermark._asdict(),
            )
    return warehouse.read(DATASET)


def incremental_modeling_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_through: date = FIRST_LOAD_THROUGH,
) -> DataFrame:
    """Write the time-to-failure dataset as of ``first_load_through``, then merge in all later uploads."""
    root = Warehouse(spark, output_dir).root
    update_modeling_dataset(spark, data_dir, root, first_load_through)
    return update_modeling_dataset(spark, data_dir, root)


def _merge_with_stored_totals(
    warehouse: Warehouse, table: str, door_days: DataFrame
) -> DataFrame:
    """Merge ``door_days`` with those doors' stored totals. Daily history is read only for matching dates."""
    if not warehouse.exists(f"{table}_days"):
        return merge_totals(compute_daily_deltas(door_days))
    stored_totals = warehouse.read_parts(f"{table}_totals", door_days).join(
        door_days, "door_id", "semi"
    )
    return merge_totals(
        union_all(
            [
                compute_daily_deltas(
                    door_days, warehouse.read_parts(f"{table}_days", door_days)
                ),
                stored_totals,
            ]
        )
    )


def _run_initial_load(
    warehouse: Warehouse,
    readings: DataFrame,
    incidents: DataFrame,
    maintenance: DataFrame,
    progress: Progress,
) -> None:
    intervals = materialize_as_parquet(to_intervals(incidents, maintenance))
    warehouse.replace(
        CONDENSED,
        preaggregate_readings(readings, intervals),
        progress=progress,
        split_by=by_day("event_date"),
    )
    dataset = build_interval_features(intervals, warehouse.read(CONDENSED), maintenance)
    warehouse.replace(
        DATASET, dataset, progress=progress, split_by=warehouse.by_bucket("door_id")
    )


def _run_incremental_load(
    warehouse: Warehouse,
    readings: DataFrame,
    incidents: DataFrame,
    maintenance: DataFrame,
    applied_watermark: _UploadWatermark,
    progress: Progress,
) -> None:
    latest_incident_time = (
        filter_valid_events(incidents).selectExpr("max(event_time)").first()[0]
    )
    new_reading_days = materialize_as_parquet(
        readings.filter(applied_watermark.is_beyond).select(*DOOR_DAY_KEY).distinct()
    )
    stale_doors = _find_stale_doors(
        warehouse.read(DATASET), maintenance, latest_incident_time
    )
    change_sources = [
        new_reading_days,
        filter_valid_events(incidents).filter(applied_watermark.is_beyond),
        stale_doors,
    ]
    affected_doors = materialize_as_parquet(
        union_all(df.select(*DOOR_KEY) for df in change_sources).distinct()
    )
    incidents, maintenance, stored_features = (
        lookup_join(df, affected_doors, DOOR_KEY, "semi")
        for df in (
            incidents,
            maintenance,
            warehouse.read_parts(DATASET, affected_doors),
        )
    )
    intervals = materialize_as_parquet(
        to_intervals(incidents, maintenance, latest_incident_time)
    )
    new_interval_ends = null_safe_join(
        filter_valid_events(intervals),
        stored_features,
        ["incident_id", *EVENT_KEY],
        "anti",
    )
    affected_days = materialize_as_parquet(
        new_reading_days.union(
            new_interval_ends.selectExpr("door_id", "date(event_time)")
        ).distinct()
    )
    daily_aggregates = preaggregate_readings(
        _filter_to_door_days(readings, affected_days), intervals
    )
    warehouse.upsert(
        CONDENSED,
        daily_aggregates,
        DOOR_DAY_KEY,
        by_day("event_date"),
        replaced=affected_days,
        progress=progress,
    )

    activity = lookup_join(warehouse.read(CONDENSED), affected_doors, DOOR_KEY, "semi")
    updated_features = materialize_as_parquet(
        build_interval_features(intervals, activity, maintenance)
    )
    warehouse.upsert(
        DATASET, updated_features, DOOR_KEY, replaced=affected_doors, progress=progress
    )
    log.info(
        "%s: %d inserted, %d updated, %d deleted",
        DATASET,
        *_count_changes(stored_features, updated_features),
    )


def _find_stale_doors(
    stored_features: DataFrame,
    maintenance: DataFrame,
    latest_incident_time: datetime | None,
) -> DataFrame:
    """Find doors whose maintenance record changed or whose open interval no longer ends at the latest incident."""
    is_open = "incident_id IS NULL"
    end_changed_expr = (
        f"{is_open} AND NOT event_time <=> {literal(latest_incident_time)} AS has_moved"
    )
    service_struct = f"struct({', '.join(SERVICE_FEATURES)})"
    previous_state = stored_features.selectExpr(
        *DOOR_KEY, f"{service_struct} AS was", f"{is_open} AS is_open", end_changed_expr
    ).distinct()
    joined_df = previous_state.join(
        maintenance.selectExpr(*DOOR_KEY, *SERVICE_FEATURES, "true AS is_maintained"),
        "door_id",
        "full",
    )
    return joined_df.filter(
        f"has_moved OR NOT was <=> {service_struct} OR is_open AND is_maintained IS NULL"
    )


def _filter_to_door_days(readings: DataFrame, door_days: DataFrame) -> DataFrame:
    """Filter readings to the given door days, pushing down one predicate per contiguous date range."""
    dates = {
        datetime.combine(day, time())
        for (day,) in door_days.select("event_date").distinct().collect()
    }
    starts, ends = (
        sorted(day for day in dates if day + step not in dates)
        for step in (-_DAY, _DAY)
    )
    range_predicates = (
        f"event_time >= {literal(start)} AND event_time < {literal(end + _DAY)}"
        for start, end in zip(starts, ends)
    )
    return lookup_join(
        readings.filter(any_of(range_predicates)), door_days, DOOR_DAY_KEY, "semi"
    )


def _count_changes(old_df: DataFrame, new_df: DataFrame) -> tuple[int, int, int]:
    """Count inserted, updated and deleted rows. Doubles are compared as floats to ignore rounding differences."""
    hash_columns = ", ".join(
        f"float({name})" if dtype == "double" else name for name, dtype in new_df.dtypes
    )
    versions = {"old": old_df, "new": new_df}
    hashed_dfs = (
        df.selectExpr(*INTERVAL_KEY, f"xxhash64({hash_columns}) AS {version}")
        for version, df in versions.items()
    )
    row_hashes = (
        union_all(hashed_dfs)
        .groupBy(*INTERVAL_KEY)
        .agg(*exprs("max(old) AS old", "max(new) AS new"))
    )
    return row_hashes.selectExpr(
        "count_if(old IS NULL)", "count_if(old <> new)", "count_if(new IS NULL)"
    ).first()
