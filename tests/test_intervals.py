"""Tests for joining readings to each door's incident intervals."""

from __future__ import annotations

import pytest

from doorpulse.operators.intervals import build_modeling_dataset
from doorpulse.operators.telemetry import to_readings
from tests.helpers import as_tuples, values


def test_sums_interval_readings_in_event_time_order(spark):
    event_time_expr = "make_timestamp_ntz(2025, 1, day, 0, 0, 0) AS event_time"
    log = values(
        spark,
        "('a', 3, 0.3d), ('a', 2, 0.2d), ('a', 1, 0.1d)",
        "door_id, day, motor_torque",
    )
    incidents = values(
        spark, "('a', 4, 'Slider', 'low')", "door_id, day, door_type, usage_scenario"
    )
    maintenance = values(
        spark, "('a', 'Check', 1)", "door_id, maintenance_type, number_of_past_failures"
    )
    readings = to_readings({"log": log.selectExpr("*", event_time_expr)})
    dataset = build_modeling_dataset(
        readings, incidents.selectExpr("*", event_time_expr), maintenance
    )
    assert as_tuples(dataset.select("motor_torque_mean")) == [((0.1 + 0.2 + 0.3) / 3,)]
