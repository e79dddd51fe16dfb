"""Tests that the sketch-based jobs stay within their error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from doorpulse.plans import telemetry
from doorpulse.sql_files import read_sql
from tests.compare import run_sql


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    return run_sql(read_sql("readings"), data_dir).to_pandas()


def test_approx_active_doors_within_error_bounds(spark, data_dir, readings):
    period_starts = {
        "day": readings["event_date"],
        "week": readings["event_time"].dt.to_period("W").dt.start_time.dt.date,
        "all": [readings["event_date"].min()] * len(readings),
    }
    exact = {
        (period, start): doors
        for period, keys in period_starts.items()
        for start, doors in readings["door_id"].groupby(keys)
    }
    estimates = telemetry.approx_active_doors(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.readings == len(exact[row[:2]])
        assert row.active_doors == pytest.approx(exact[row[:2]].nunique(), rel=0.03)


def test_approx_sensor_quantiles_within_error_bounds(spark, data_dir, readings):
    unpivoted = readings.melt(
        ["log_name", "event_date"], list(telemetry.MEASURED_COLUMNS)
    ).dropna()
    exact = dict(
        iter(unpivoted.groupby(["log_name", "event_date", "variable"])["value"])
    )
    estimates = telemetry.approx_sensor_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        values = exact[row[:3]]
        tolerance = 0.002 * row.value_count + 1
        assert row.value_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_chattering_doors_within_error_bounds(spark, data_dir, readings):
    counts = readings.value_counts(["log_name", "door_id"])
    totals = readings.value_counts("log_name")
    estimates = {
        row[:2]: row[2:]
        for row in telemetry.approx_chattering_doors(spark, data_dir).collect()
    }
    assert (
        set(counts.index[counts / totals >= 0.01])
        <= set(estimates)
        <= set(counts.index[counts / totals >= 0.005])
    )
    for (log_name, door_id), (estimate, total) in estimates.items():
        assert (
            total == totals[log_name]
            and abs(estimate - counts[log_name, door_id]) <= 0.005 * total
        )
