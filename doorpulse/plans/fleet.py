"""Fleet reports for dashboards and service teams.

Door-level reports aggregate logs and incidents to one row per door before joining the registry.
Joins have no broadcast hints: Spark broadcasts small lookup tables based on their size statistics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, expr

from doorpulse.functions.sql import exprs
from doorpulse.functions.temporal import EPOCH, days_between
from doorpulse.operators.frames import with_collation, union_all
from doorpulse.operators.intervals import with_prev_next_times
from doorpulse.operators.joins import lookup_join, null_safe_join
from doorpulse.operators.ranking import exact_quantile, with_row_number
from doorpulse.operators.telemetry import filter_valid_events, union_logs, to_readings
from doorpulse.operators.usage import aggregate_door_days
from doorpulse.schemas import (
    ALERT_TYPES,
    CONTEXTS,
    GARAGE_DOOR,
    INCIDENTS,
    INDUSTRIAL_DOOR,
    INDUSTRIAL_LOG,
    INSTALLED_BASE,
    MAINTENANCE,
    PEDESTRIAN_DOOR,
    PEDESTRIAN_LOG,
    REGISTRY,
    RISK_FACTORS,
    TABLES,
    USAGE_CATALOG,
)
from doorpulse.sources.tables import Tables

_FAILURE_COUNT_EXPRS = (
    "count(incidents) AS failed_doors",
    "coalesce(sum(incidents), 0) AS incidents",
)


def fleet_pivot(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Count registered doors per country, pivoted by door type and ranked by total fleet size.

    Each spelling of a country gets its own row, unless a ``collation`` such as UNICODE_CI_AI groups them.
    """
    country_counts = (
        with_collation(Tables(spark, data_dir)[REGISTRY], collation)
        .groupBy("country_name")
        .agg(
            *exprs(
                f"count_if(door_type = '{PEDESTRIAN_DOOR}') AS pedestrian_doors",
                f"count_if(door_type = '{INDUSTRIAL_DOOR}') AS industrial_doors",
                f"count_if(door_type = '{GARAGE_DOOR}') AS garage_doors",
                "count(*) AS total_doors",
            )
        )
    )
    return with_row_number(
        country_counts,
        "fleet_rank",
        [desc("total_doors"), asc_nulls_last("country_name")],
    )


def reading_traceability(
    spark: SparkSession, data_dir: str, log_name: str = PEDESTRIAN_LOG
) -> DataFrame:
    """Enrich readings from registered doors with their installation environment's criticality and SLA category."""
    tables = Tables(spark, data_dir)
    contexts = tables[CONTEXTS].selectExpr(
        "environment_type AS installation_environment",
        "criticality_level",
        "sla_category",
    )
    doors = tables[REGISTRY].select("door_id", "installation_environment")
    readings = tables[log_name].selectExpr("event_time AS log_timestamp", "door_id")
    readings_with_environment = lookup_join(readings, doors, ["door_id"], "inner")
    enriched_readings = lookup_join(
        readings_with_environment, contexts, ["installation_environment"], "inner"
    )
    return enriched_readings.select(*readings.columns, *contexts.columns)


def door_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered door with its SLA category, last maintenance, incidents and latest telemetry."""
    tables = Tables(spark, data_dir)
    latest_alert_expr = "max(struct(event_time, incident_id, alert_type_id)).alert_type_id AS last_alert_type_id"
    # Encode (time, temperature) as one numeric key: ordering by a struct would make Spark sort every reading.
    temp_tiebreaker = (
        "CAST(bigint(asinh(motor_temperature) * 1e15) AS DECIMAL(18, 0)) * 0.000001"
    )
    ordering_key = (
        f"CAST(event_time - {EPOCH} AS DECIMAL(18, 6)) * {10**19} + {temp_tiebreaker}"
    )
    telemetry = (
        to_readings(tables.logs())
        .groupBy("door_id")
        .agg(
            *exprs(
                "count(*) AS readings",
                "max(event_time) AS last_reading_time",
                f"max_by(motor_temperature, {ordering_key}) AS last_temperature",
            )
        )
    )
    return (
        lookup_join(tables[REGISTRY], tables[CONTEXTS], ["context_criticality_id"])
        .select("door_id", "country_id", "door_type", "sla_category")
        .join(
            tables[MAINTENANCE].select(
                "door_id", "last_maintenance_date", "maintenance_type"
            ),
            "door_id",
            "left",
        )
        .join(
            _count_incidents_per_door(tables[INCIDENTS], latest_alert_expr),
            "door_id",
            "left",
        )
        .join(telemetry, "door_id", "left")
        .fillna(0, ["incidents", "readings"])
    )


def worst_doors_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each country's top N doors by safety-related incident count, as a work list for service teams."""
    tables = Tables(spark, data_dir)
    alerts = lookup_join(tables[INCIDENTS], tables[ALERT_TYPES], ["alert_type_id"])
    incident_counts = _count_incidents_per_door(
        alerts,
        "count_if(safety_related = 'Y') AS safety_incidents",
        "max(event_time) AS last_incident_time",
    )
    # Spark's window group limit keeps only each task's top N doors per country before the shuffle.
    priority_expr = "row_number() OVER (PARTITION BY country_id ORDER BY safety_incidents DESC, incidents DESC, door_id)"
    return (
        incident_counts.join(
            tables[REGISTRY].select("door_id", "country_id"), "door_id"
        )
        .withColumn("priority", expr(priority_expr))
        .select(
            "country_id",
            "priority",
            "door_id",
            "safety_incidents",
            "incidents",
            "last_incident_time",
        )
        .filter(f"priority <= {top_n}")
    )


def failure_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and days between failures by door type, usage scenario and last maintenance type."""
    tables = Tables(spark, data_dir)
    segment_key = ["door_type", "usage_scenario", "maintenance_type"]
    doors = (
        tables[REGISTRY]
        .join(tables[MAINTENANCE], "door_id", "left")
        .select("door_id", *segment_key)
    )
    incidents = filter_valid_events(tables[INCIDENTS]).select(
        "incident_id", "door_id", "event_time"
    )
    gaps = with_prev_next_times(incidents).selectExpr(
        "door_id", "days_to_next_failure AS gap"
    )
    median_gaps = exact_quantile(
        lookup_join(gaps, doors, ["door_id"], "inner"), "gap", 0.5, segment_key
    )
    # A door's gaps add up to the time from its first incident to its last.
    incident_spans = _count_incidents_per_door(
        incidents, f"{days_between('min(event_time)', 'max(event_time)')} AS span"
    )
    failure_rates = (
        doors.join(incident_spans, "door_id", "left")
        .groupBy(*segment_key)
        .agg(
            *exprs(
                "count(*) AS door_count",
                *_FAILURE_COUNT_EXPRS,
                "coalesce(sum(incidents), 0) / count(*) AS incidents_per_door",
                "try_divide(sum(span), sum(incidents - 1)) AS mean_gap_days",
            )
        )
    )
    return null_safe_join(
        failure_rates,
        median_gaps.withColumnRenamed("quantile", "median_gap_days"),
        segment_key,
    )


def installed_base_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the numbers of doors sold, registered and sending telemetry, per country and segment."""
    tables = Tables(spark, data_dir)
    segment_key = TABLES[INSTALLED_BASE].key
    reporting_doors = (
        union_logs(tables.logs()).selectExpr("door_id", "true AS reports").distinct()
    )
    doors = (
        tables[REGISTRY]
        .join(reporting_doors, "door_id", "left")
        .select(*segment_key, "door_id", "reports")
    )
    return (
        union_all(
            [doors, tables[INSTALLED_BASE].select(*segment_key, "installed_doors")]
        )
        .groupBy(*segment_key)
        .agg(
            *exprs(
                "max(installed_doors) AS installed_doors",
                "count(door_id) AS registered_doors",
                "count(reports) AS reporting_doors",
            )
        )
        .selectExpr(
            "*", "try_divide(registered_doors, installed_doors) AS registered_share"
        )
    )


def usage_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each door's daily cycle count with the catalog estimate to identify overused doors."""
    tables = Tables(spark, data_dir)
    segment_key = list(TABLES[USAGE_CATALOG].key)
    estimates = lookup_join(
        tables[REGISTRY], tables[USAGE_CATALOG], segment_key
    ).select("door_id", "estimated_cycles_day")
    counter_readings = to_readings(
        tables.logs([PEDESTRIAN_LOG, INDUSTRIAL_LOG])
    ).filter("cycle_counter IS NOT NULL")
    return (
        aggregate_door_days(counter_readings)
        .join(estimates, "door_id", "left")
        .groupBy("door_id")
        .agg(
            *exprs(
                "count(*) AS counted_days",
                "avg(counter_cycles) AS avg_cycles_per_day",
                "max(estimated_cycles_day) AS estimated_cycles_day",
                "sum(int(counter_cycles > estimated_cycles_day)) AS days_over_estimate",
            )
        )
        .selectExpr(
            "*", "try_divide(avg_cycles_per_day, estimated_cycles_day) AS usage_ratio"
        )
    )


def risk_factor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposed doors, failed doors and incidents for each risk factor."""
    tables = Tables(spark, data_dir)
    segment_key = ["door_type", "usage_scenario"]
    count_columns = ["exposed_doors", "failed_doors", "incidents"]
    exposure = (
        tables[REGISTRY]
        .join(_count_incidents_per_door(tables[INCIDENTS]), "door_id", "left")
        .groupBy(*segment_key)
        .agg(*exprs("count(*) AS exposed_doors", *_FAILURE_COUNT_EXPRS))
    )
    return (
        tables[RISK_FACTORS]
        .join(exposure, segment_key, "left")
        .fillna(0, count_columns)
        .select("risk_factor_id", "risk_factor", "risk_dimension", *count_columns)
        .selectExpr("*", "try_divide(failed_doors, exposed_doors) AS failed_share")
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query, where {name} references a table and :name is a named parameter."""
    return Tables(spark, data_dir).sql(query, parameters)


def _count_incidents_per_door(incidents: DataFrame, *extra_aggs: str) -> DataFrame:
    return (
        filter_valid_events(incidents)
        .groupBy("door_id")
        .agg(*exprs("count(*) AS incidents", *extra_aggs))
    )
