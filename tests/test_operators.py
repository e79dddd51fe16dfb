"""Tests for expressions and operators on small hand-written inputs. Malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, percentile

from doorpulse.functions.casts import parse_as
from doorpulse.functions.labels import (
    anomaly_risk_level,
    door_type_from_id,
    failure_risk_level,
    predicted_failure,
)
from doorpulse.functions.rounding import mean_half_even, to_decimal
from doorpulse.functions.sql import literal
from doorpulse.functions.temporal import (
    instant_to_local_time,
    local_time_to_instant,
    seconds_between,
)
from doorpulse.functions.text import clean_text, null_if_missing
from doorpulse.operators import quality
from doorpulse.operators.cleaning import coerce_numbers
from doorpulse.operators.intervals import to_intervals
from doorpulse.operators.joins import build_hot_key_predicate, lookup_join
from doorpulse.operators.ranking import (
    exact_quantile,
    compute_column_modes,
    get_top_n,
    with_row_number,
)
from doorpulse.operators.snapshots import DailyCutoffs
from doorpulse.operators.telemetry import get_anomaly_sensors, to_readings
from doorpulse.operators.usage import (
    compute_anomaly_metrics,
    compute_behavior_metrics,
    compute_door_totals,
)
from doorpulse.schemas import GARAGE_LOG
from doorpulse.session import session_settings
from tests.compare import assert_same_rows
from tests.helpers import as_tuples, values


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip(spark):
    originals = ["it's", "back\\", "${spark.app.name}", "\\u0041", "a\nb", "%_", ""]
    originals += [None, 1e-300, datetime(2025, 3, 9, 2, 30)]
    assert evaluate(spark, map(literal, originals)) == originals


def test_null_tokens_are_matched_only_before_trimming(spark):
    cases = {
        "NA": None,
        " NA": "NA",
        "\tnan\xa0": None,
        "　 ": "",
        "a  b ": "a  b",
        "na": "na",
    }
    assert evaluate(
        spark, (clean_text(null_if_missing(literal(text))) for text in cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    "kind, cases",
    [
        ("int", {"+7": 7, "007": 7, "1.0": None, "2147483648": None, "7\n": None}),
        (
            "double",
            {
                ".5": 0.5,
                "1e3": 1000.0,
                "1,5": None,
                "7d": None,
                "1e999": None,
                "NaN": None,
            },
        ),
        ("boolean", {"TRUE": True, "0": False, "yes": None, "t": None}),
        (
            "timestamp_ntz",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2025-02-29": None,
                "2025-02-04 24:00:00": None,
            },
        ),
    ],
)
def test_parses_only_well_formed_strings(spark, kind, cases):
    assert evaluate(spark, (parse_as(literal(text), kind) for text in cases)) == list(
        cases.values()
    )


def test_rounding(spark):
    cases = {
        0.125: "0.13",
        0.12499999999999: "0.13",
        0.12499: "0.12",
        -1.005: "-1.01",
        999.995: None,
        1e300: None,
    }
    actual = evaluate(
        spark, (to_decimal(literal(number), "decimal(5,2)") for number in cases)
    )
    assert actual == [text and Decimal(text) for text in cases.values()]
    ties = values(spark, "(0.001, 0.002, -0.001), (0.002, 0.003, -0.002)", "a, b, c")
    means = ties.selectExpr(*(mean_half_even(name, 3) for name in "abc")).first()
    assert list(means) == [Decimal("0.002"), Decimal("0.002"), Decimal("-0.002")]


def test_elapsed_time_ignores_dst_transitions(spark):
    start = literal(datetime(2025, 3, 9))
    end = literal(datetime(2025, 3, 9, 2, 30, 0, 250_000))
    assert evaluate(spark, [seconds_between(start, end)]) == [9000.25]


def test_time_zone_conversion_round_trips(spark):
    local_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    instant = local_time_to_instant(literal(local_time), "Asia/Kathmandu")
    actual = evaluate(
        spark,
        (instant_to_local_time(instant, zone) for zone in ("Asia/Kathmandu", "UTC")),
    )
    assert actual == [local_time, local_time - timedelta(hours=5, minutes=45)]


def test_risk_level_thresholds_are_inclusive(spark):
    risks = evaluate(
        spark,
        (
            failure_risk_level(literal(probability))
            for probability in (0.2999, 0.3, 0.6999, 0.7)
        ),
    )
    assert risks == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk"]
    cases = [("1", "85"), ("1", "5"), ("0", "60"), ("0", "59.9")]
    levels = evaluate(spark, (anomaly_risk_level(flag, score) for flag, score in cases))
    assert levels == ["Critical", "High", "Medium", "Normal"]
    assert evaluate(spark, [predicted_failure("0.5D"), door_type_from_id("'g-1'")]) == [
        0,
        "Pedestrian Slider",
    ]


def test_numbers_are_coerced_to_finite_doubles(spark):
    df = values(spark, "('1.5', double('NaN')), ('warm', 2D)", "a, b")
    assert as_tuples(coerce_numbers(df, "ab")) == [(1.5, None), (None, 2.0)]


@pytest.fixture
def crowded(spark):
    """Yield skewed data that shuffles into many range partitions, with one value frequent enough to fill several."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        yield spark.range(1000).selectExpr(
            "id",
            "IF(id = 5, 9, nullif(pmod(hash(id), 3), 0)) AS g",
            "IF(id % 3 = 0, 7, nullif(pmod(hash(id, 1), 400), 1)) AS v",
        )


def test_row_numbers_across_range_partitions(crowded):
    global_df = with_row_number(crowded, "n", [desc("v"), "id"])
    assert_same_rows(
        global_df,
        crowded.selectExpr("*", "bigint(row_number() OVER (ORDER BY v DESC, id)) AS n"),
    )
    grouped_df = with_row_number(crowded, "n", ["v", "id"], within=["g"])
    assert_same_rows(
        grouped_df,
        crowded.selectExpr(
            "*", "bigint(row_number() OVER (PARTITION BY g ORDER BY v, id)) AS n"
        ),
    )
    assert with_row_number(crowded.where("id < 0"), "n", ["id"]).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.2, 0.5, 0.9, 1.0])
def test_quantiles_across_range_partitions(crowded, share):
    expected = crowded.groupBy("g").agg(percentile("v", share).alias("quantile"))
    assert_same_rows(exact_quantile(crowded, "v", share, ["g"]), expected)


def test_modes_and_top_n_break_ties_and_skip_nulls(spark):
    df = values(
        spark, "('b', 1), ('a', 1), ('B', 2), (NULL, NULL), (NULL, 0)", "text, score"
    )
    assert compute_column_modes(df, ["text"]).first().text == "B"
    assert [row.text for row in get_top_n(df, "score", "text", 2).collect()] == [
        "B",
        "a",
    ]
    assert get_top_n(df, "score", "text", 1, ascending=True).first().score == 0


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, at_scale, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id END AS k"
    )
    facts = spark.range(0, 600, 1, 8).selectExpr("id", key_expr)
    lookup = values(spark, "(1L, 'a'), (1L, 'b'), (3L, 'c'), (NULL, 'd')", "k, name")
    assert_same_rows(
        lookup_join(facts, lookup, ["k"], how), facts.join(lookup, "k", how)
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, at_scale, crowded):
    facts = spark.range(0, 3200, 1, 32).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    partitions = (
        lookup_join(facts, crowded, ["id"])
        .selectExpr("id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        partitions[partitions.id == 0]["task"].value_counts(normalize=True).max() < 0.3
    )
    assert build_hot_key_predicate(crowded, ["id"]) is None


def test_primary_keys_must_be_unique_and_non_null(spark):
    quality.validate_primary_key(
        values(spark, "('a', 1), ('A', 1), ('a', 2)", "k, n"), ["k", "n"]
    )
    for rows, violation in (
        ("('a', 1), ('a', 1)", "repeated_key"),
        ("('a', 1), ('b', NULL)", "null_key"),
    ):
        with pytest.raises(quality.KeyViolation, match=violation):
            quality.validate_primary_key(values(spark, rows, "k, n"), ["k", "n"])
    coverage = quality.compute_key_coverage(
        values(spark, "('a')", "k"), values(spark, "('a'), ('a'), ('b')", "k"), "k"
    )
    assert as_tuples(coverage) == [(2, 1, -1)]


def test_metrics_for_minimal_log_with_numeric_flags_and_single_reading(spark):
    columns = "sensitive_edge_triggered, motor_temperature, event_time, door_id"
    logs = {
        GARAGE_LOG: values(spark, "(1, 20.25D, '2025-01-01 10:00:00', 'G-1')", columns)
    }
    assert as_tuples(
        compute_behavior_metrics(compute_door_totals(to_readings(logs)))
    ) == [("G-1", 0, 0, Decimal("20.3"), None, 1)]
    anomaly_readings = to_readings(logs, get_anomaly_sensors(logs))
    assert as_tuples(
        compute_anomaly_metrics(compute_door_totals(anomaly_readings))
    ) == [("G-1", None, None, 20.25, 0, None, 0)]


def test_temperature_stddev_is_numerically_stable_for_large_values(spark):
    temperatures = 1e9 + np.random.default_rng(0).random(200)
    days = [f"2025-01-0{i % 7 + 1}" for i in range(200)]
    log = pd.DataFrame(
        {"door_id": "G-1", "motor_temperature": temperatures, "event_time": days}
    )
    metrics = compute_anomaly_metrics(
        compute_door_totals(to_readings({GARAGE_LOG: spark.createDataFrame(log)}))
    ).first()
    assert metrics.temp_std == pytest.approx(temperatures.std(ddof=1), rel=1e-5)


def test_incidents_without_id_or_environment_get_fallbacks(spark):
    columns = "door_id, event_time, door_type, usage_scenario"
    incidents = values(
        spark,
        "('P-1', TIMESTAMP_NTZ '2025-01-01 10:00:00', 'Slider', 'heavy')",
        columns,
    )
    intervals = to_intervals(incidents, values(spark, "('I-2')", "door_id"))
    actual = intervals.select("incident_id", "installation_environment")
    assert as_tuples(actual) == [
        ("P-1_2025-01-01 10:00:00", "Unknown"),
        (None, "Unknown"),
    ]


def test_reading_at_cutoff_falls_in_three_daily_windows(spark):
    times = ", ".join(
        f"(TIMESTAMP_NTZ '2025-01-10 23:59:{second}')"
        for second in ("58.999999", "59", "59.000001")
    )
    windowed_df = DailyCutoffs().attach(
        values(spark, times, "event_time"), timedelta(hours=-48), timedelta(0)
    )
    cutoff_days = windowed_df.groupBy("event_time").agg(
        expr("sort_array(collect_list(day(cutoff_time)))")
    )
    assert [row[1] for row in sorted(cutoff_days.collect())] == [
        [10, 11],
        [10, 11, 12],
        [11, 12],
    ]
