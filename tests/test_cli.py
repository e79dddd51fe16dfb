"""Tests for running jobs from the command line."""

from __future__ import annotations

import json
import shutil

import pytest

from doorpulse import cli
from doorpulse.schemas import ALERT_TYPES, INCIDENTS
from doorpulse.sql_files import read_sql
from doorpulse.streaming.incidents import INCIDENT_CONTEXT
from tests.compare import assert_same_rows, run_sql


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in ([], *([name] for name in cli.find_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--kmeans-trials" in capsys.readouterr().out


def test_saves_or_prints_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(["fleet_pivot", tiny_dir, "--save", str(tmp_path / "pivot")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pivot")),
        run_sql(read_sql("fleet_pivot"), tiny_dir),
    )
    cli.main(
        [
            "run_sql",
            tiny_dir,
            "--query",
            "SELECT :word || count(*) FROM {alert_types}",
            "--parameters",
            "word=n",
        ]
    )
    assert "n12" in capsys.readouterr().out


def test_streaming_job_processes_pending_input_files(
    spark, tiny_dir, warehouse, tmp_path
):
    (tmp_path / INCIDENTS).mkdir()
    shutil.copy(f"{tiny_dir}/{INCIDENTS}.parquet", tmp_path / INCIDENTS)
    cli.main(["start_incident_context", tiny_dir, str(tmp_path), warehouse.root])
    assert_same_rows(
        warehouse.read(INCIDENT_CONTEXT),
        run_sql(read_sql("stream_incident_context"), tiny_dir),
    )
