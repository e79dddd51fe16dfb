"""Tests for anomaly detection and both failure models: held-out performance, invariants and edge-case training sets."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from doorpulse.functions.sql import literal
from doorpulse.operators.quality import KeyViolation
from doorpulse.plans import risk
from doorpulse.schemas import INCIDENTS, LOGS, MAINTENANCE
from doorpulse.sources.tables import Tables
from doorpulse.sql_files import read_sql
from tests.brute_force import area_under_roc
from tests.compare import assert_same_rows, run_sql
from tests.fleet import write_tables
from tests.helpers import values


def test_one_hot_encodes_high_cardinality_column(spark, tmp_path):
    types_by_door = {f"G-{i}": f"kind {i:04d}" for i in range(3000)}
    readings = [
        {"door_id": door_id, "event_time": datetime(2025, 1, 1)}
        for door_id in types_by_door
    ]
    readings.append({"door_id": "G-2999", "event_time": risk.SCORE_CUTOFF})
    maintenance = [
        {"door_id": door_id, "maintenance_type": category}
        for door_id, category in types_by_door.items()
    ]
    encoded_df = risk.encoded_snapshot_features(
        spark, write_tables(tmp_path, {LOGS[0]: readings, MAINTENANCE: maintenance})
    )
    indicators = (
        encoded_df.where("feature_name LIKE 'maintenance_type=%'")
        .orderBy("feature_index")
        .collect()
    )
    assert [row.feature_name.partition("=")[2] for row in indicators] == list(
        types_by_door.values()
    )
    assert [row.feature_value for row in indicators] == [0] * 2999 + [1]


@pytest.fixture
def toy(spark):
    label_expr = "int(id % 17 + id % 5 > 14) AS label"
    return spark.range(400).selectExpr(
        "id", "string(id % 3) AS kind", "id % 17 AS n", label_expr
    )


def test_classifier_holdout_auc_is_comparable_to_failure_history_baseline(
    spark, small_dir, reports
):
    snapshot = run_sql(read_sql("failure_snapshot"), small_dir).to_pandas()
    doors = risk.failure_classifier_holdout(spark, small_dir).toPandas().merge(snapshot)
    test_set = doors[doors["split_name"] == "test"]
    baseline_auc = area_under_roc(
        test_set["will_fail"], test_set["number_of_past_failures"]
    )
    assert (
        len(doors) == len(snapshot)
        and (doors["predicted"] == (doors["probability_score"] > 0.5)).all()
    )
    assert area_under_roc(test_set["will_fail"], test_set["probability_score"]) > max(
        0.7, baseline_auc - 0.05
    )
    assert "weighted avg" in reports.text


def test_backtest_beats_chance_at_every_cutoff(spark, small_dir):
    by_cutoff = (
        risk.risk_model_backtest(spark, small_dir).toPandas().groupby("cutoff_time")
    )
    assert list(by_cutoff.groups) == list(risk.BACKTEST_CUTOFFS)
    assert all(
        area_under_roc(group["failed_in_7_days"], group["probability_score"]) > 0.7
        for _, group in by_cutoff
    )


def test_backtest_scores_do_not_leak_future_data(spark, small_dir, warehouse):
    cutoff = risk.BACKTEST_CUTOFFS[0]
    tables = Tables(spark, small_dir)
    for name in (*LOGS, INCIDENTS):
        warehouse.replace(name, tables[name].where(f"event_time <= {literal(cutoff)}"))
    warehouse.replace(MAINTENANCE, tables[MAINTENANCE])
    as_of_df, full_df = (
        risk.risk_model_backtest(spark, data_dir, [cutoff])
        for data_dir in (warehouse.root, small_dir)
    )
    assert as_of_df.where("failed_in_7_days = 1").isEmpty()
    assert_same_rows(
        as_of_df.drop("failed_in_7_days"), full_df.drop("failed_in_7_days")
    )
