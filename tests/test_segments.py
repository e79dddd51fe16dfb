"""Tests for segmentation jobs whose expected results cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from doorpulse.plans import segments
from doorpulse.sql_files import read_sql
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def doors(small_dir) -> pd.DataFrame:
    features_sql = read_sql("standardized_behavior_features")
    sql = f"FROM ({features_sql}) LEFT JOIN doors_registry USING (door_id) ORDER BY door_id"
    return run_sql(sql, small_dir).to_pandas().set_index("door_id")


@pytest.fixture(scope="module")
def matrix(doors) -> np.ndarray:
    return doors.filter(like="z_").to_numpy()


def to_pandas_by_door(df) -> pd.DataFrame:
    return df.toPandas().set_index("door_id").sort_index()


def test_segment_map_joins_principal_components_and_mixture_segments(spark, small_dir):
    memberships_df = segments.mixture_memberships(spark, small_dir).where(
        "covariance_type = 'full'"
    )
    actual = segments.segment_map(spark, small_dir)
    expected = segments.behavior_principal_components(spark, small_dir).join(
        memberships_df, "door_id"
    )
    assert_same_rows(actual, expected.select(actual.columns))


def test_most_doors_stay_in_their_weekly_segment(spark, small_dir):
    weeks = (
        segments.weekly_segment_moves(spark, small_dir)
        .toPandas()
        .sort_values(["door_id", "week_start"])
    )
    previous = weeks.groupby("door_id")["cluster_id"].shift()
    assert weeks["week_start"].min() == segments.BASELINE_WEEK
    assert weeks["previous_cluster_id"].equals(previous)
    assert weeks["moved"].equals(previous.notna() & (previous != weeks["cluster_id"]))
    assert (
        0 < weeks["moved"].mean() < 0.3 and weeks["membership"].between(1 / 6, 1).all()
    )


def test_weekly_segments_are_null_without_enough_baseline_doors(spark, tiny_dir):
    weeks = segments.weekly_segment_moves(spark, tiny_dir, components=1000).toPandas()
    assert (
        len(weeks)
        and weeks[["cluster_id", "membership"]].isna().all(axis=None)
        and not weeks["moved"].any()
    )
