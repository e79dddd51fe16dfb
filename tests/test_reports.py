"""Tests for report options and the query plan properties required at scale."""

from __future__ import annotations

import re

import pytest

from doorpulse.operators.snapshots import DailyCutoffs, build_snapshots
from doorpulse.operators.telemetry import to_readings
from doorpulse.plans import audits, fleet, risk, telemetry
from doorpulse.schemas import (
    GARAGE_LOG,
    INCIDENTS,
    LANDING,
    MAINTENANCE,
    REGISTRY,
    TABLES,
)
from doorpulse.sources.tables import Tables
from tests.fleet import make_landing_rows, write_tables


def test_collation_groups_case_and_accent_variants(spark, tmp_path):
    names = ["Åland", "ALAND", "aland", "Zed"]
    tables = {
        REGISTRY: [
            {"door_id": name, "country_name": name, "door_type": "GARAGE LIFTER"}
            for name in names
        ],
        GARAGE_LOG: [{"motor_command": name} for name in names],
        LANDING: make_landing_rows(
            {(REGISTRY, "doors.csv"): [",".join(TABLES[REGISTRY].columns), *names]}
        ),
    }
    data_dir = write_tables(tmp_path, tables)
    pivot = fleet.fleet_pivot(spark, data_dir, "UNICODE_CI_AI")
    assert sorted(pivot.select("fleet_rank", "garage_doors").collect()) == [
        (1, 3),
        (2, 1),
    ]
    commands = audits.telemetry_category_counts(
        spark, data_dir, "UNICODE_CI_AI"
    ).filter("column_name = 'motor_command'")
    assert sorted(commands.select("count_rank", "row_count").collect()) == [
        (1, 3),
        (2, 1),
    ]
    assert audits.primary_key_violations(spark, data_dir, "UNICODE_CI_AI").select(
        "row_count"
    ).collect() == [(3,)]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        fleet.door_health_overview,
        risk.daily_failure_snapshots,
    ],
)
def test_plans_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, tiny_dir, at_scale, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", plan_of(job(spark, tiny_dir))
    )


def test_snapshot_pushes_down_lookback_filter(spark, tiny_dir, plan_of):
    plan = plan_of(risk.failure_snapshot(spark, tiny_dir))
    pushed_filters = re.findall(r"operations_log.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == 3 and all(
        "GreaterThanOrEqual(event_time,2024-12-30T23:59:59)" in scan
        for scan in pushed_filters
    )


def test_worst_doors_applies_partial_top_n_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        fleet.worst_doors_per_country(spark, tiny_dir)
    )


def test_date_filter_prunes_unified_telemetry_partitions(spark, tiny_dir, plan_of):
    single_day_df = telemetry.unified_telemetry(spark, tiny_dir).filter(
        "event_date = '2025-01-05'"
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ = 2025-01-05", plan_of(single_day_df)
    )


def test_finds_latest_temperature_without_sorting_readings(spark, tiny_dir, plan_of):
    plan_nodes = plan_of(fleet.door_health_overview(spark, tiny_dir)).split("\n\n")
    assert not any(
        re.match(r"\(\d+\) Sort", node) and "motor_temperature" in node
        for node in plan_nodes
    )


def test_incremental_snapshots_push_down_event_time_filter(spark, tiny_dir, plan_of):
    tables = Tables(spark, tiny_dir)
    cutoffs = DailyCutoffs(after=risk.TRAIN_CUTOFF)
    plan = plan_of(
        build_snapshots(
            to_readings(tables.logs()), tables[INCIDENTS], tables[MAINTENANCE], cutoffs
        )
    )
    assert plan.count("GreaterThan(event_time,2024-12-30T23:59:59)") == 4
