"""Recovery of incremental loads, streams and the refresh: an interrupted write causes no data loss or duplicates."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from doorpulse.schemas import INCIDENTS, LANDING, LOGS, MAINTENANCE
from doorpulse.sources.tables import Tables
from doorpulse.sql_files import read_sql
from doorpulse.streaming import incidents, risk, telemetry
from doorpulse.streaming.runtime import Streams
from tests.compare import assert_same_rows, run_sql
from tests.fleet import HOT_DOOR
from tests.stops import stopped_before_publishing


@pytest.fixture
def streams(spark, awkward_dir, warehouse, tmp_path) -> Streams:
    return Streams(str(tmp_path / "inbox"), Tables(spark, awkward_dir), warehouse)


@pytest.fixture
def run_with_a_stop(streams, awkward_dir):
    """Stream alternating rows in two batches, fail the second before it commits to a given table, then restart."""

    def write_input_batch(offset: int) -> None:
        for name in (*LOGS, INCIDENTS, LANDING):
            rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
            input_dir = Path(streams.inbox, name)
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows[offset::2], input_dir / f"{offset}.parquet")

    def run(start_query, failing_table: str) -> None:
        write_input_batch(1)
        start_query(streams).awaitTermination()
        write_input_batch(0)
        with stopped_before_publishing(
            failing_table, RuntimeError, StreamingQueryException
        ):
            start_query(streams).awaitTermination()
        start_query(streams).awaitTermination()

    return run


@pytest.mark.parametrize(
    "start, table, sql",
    [
        (telemetry.start_daily_cycles, telemetry.DAILY_CYCLES, "stream_daily_cycles"),
        (telemetry.start_silence_gaps, telemetry.SILENCE_GAPS, "stream_silence_gaps"),
        (
            telemetry.start_lookback_features,
            telemetry.LOOKBACK_FEATURES,
            "stream_lookback_features",
        ),
        (
            incidents.start_failure_intervals,
            incidents.FAILURE_INTERVALS,
            "stream_failure_intervals",
        ),
        (
            incidents.start_incident_context,
            incidents.INCIDENT_CONTEXT,
            "stream_incident_context",
        ),
    ],
)
def test_streams_resume_after_mid_batch_failure(
    run_with_a_stop, warehouse, awkward_dir, at_scale, start, table, sql
):
    run_with_a_stop(start, table)
    assert_same_rows(warehouse.read(table), run_sql(read_sql(sql), awkward_dir))


@pytest.mark.parametrize(
    "stop_at", [incidents.STOPS_BEFORE_INCIDENTS, incidents.SEEN_INCIDENTS]
)
def test_stops_and_incidents_join_exactly_once_after_restart(
    run_with_a_stop, warehouse, awkward_dir, stop_at
):
    run_with_a_stop(incidents.start_stops_before_incidents, stop_at)
    expected = run_sql(read_sql("stream_stops_before_incidents"), awkward_dir)
    assert_same_rows(warehouse.read(incidents.STOPS_BEFORE_INCIDENTS), expected)


@pytest.mark.parametrize(
    "start, most_rewritten",
    [
        (telemetry.start_daily_cycles, 1),
        (telemetry.start_lookback_features, 3),
        (telemetry.start_behavior_metrics, 1),
        (telemetry.start_silence_gaps, 1),
        (incidents.start_failure_intervals, 1),
        (incidents.start_stops_before_incidents, 0),
        (risk.start_risk_scores, 1),
    ],
)
def test_single_door_update_limits_rewrites_and_is_stateless(
    streams, warehouse, awkward_dir, start, most_rewritten
):
    snapshots = []
    for batch_id in range(2):
        for name in (LOGS[0], INCIDENTS):
            rows = pq.read_table(f"{awkward_dir}/{name}.parquet").drop_null()
            Path(streams.inbox, name).mkdir(parents=True, exist_ok=True)
            incremental_rows = rows.filter(pc.field("door_id") == HOT_DOOR)[:1]
            pq.write_table(
                incremental_rows if batch_id else rows,
                f"{streams.inbox}/{name}/{batch_id}.parquet",
            )
        start(streams).awaitTermination()
        snapshots.append(
            {table: set(warehouse.folders(table)) for table in warehouse.tables()}
        )
    before, after = snapshots
    assert max(map(len, before.values())) > 5 and before != after
    assert all(len(before[table] - after[table]) <= most_rewritten for table in before)
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))


def test_gap_closed_by_interrupted_batch_is_deleted_after_restart(
    spark, streams, warehouse
):
    def write_events(*days: int) -> None:
        days_df = spark.range(1).selectExpr(
            "'G-1' AS door_id", f"explode(array{days + days}) AS day"
        )
        events_df = days_df.selectExpr(
            "door_id", "make_timestamp_ntz(2025, 1, day, 0, 0, 0) AS event_time"
        )
        events_df.write.mode("append").parquet(f"{streams.inbox}/{LOGS[0]}")

    write_events(1, 5)
    telemetry.start_silence_gaps(streams).awaitTermination()
    assert warehouse.read(telemetry.SILENCE_GAPS).first().gap_hours == 96
    write_events(3)
    with stopped_before_publishing(
        telemetry.SILENCE_GAPS, RuntimeError, StreamingQueryException
    ):
        telemetry.start_silence_gaps(streams).awaitTermination()
    telemetry.start_silence_gaps(streams).awaitTermination()
    assert warehouse.read(telemetry.SILENCE_GAPS).isEmpty()
