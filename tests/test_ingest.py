"""Tests for loading and merging batches, including redelivery and interrupted runs. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from doorpulse.plans import ingest
from doorpulse.schemas import (
    ALERT_TYPES,
    GARAGE_LOG,
    MAINTENANCE,
    REGISTRY,
    Declaration,
    Field,
)
from tests.stops import stopped_before_publishing


@pytest.fixture
def manifest(tmp_path):
    files = {
        "good/1.csv": "id,seen_date,n\n1,2025-01-01,x\n\n,,\nbad,2025-01-02,y\n",
        "good/more/2.csv": "﻿id,seen_date,n\r\n2,NA\r\n",
        "long/1.csv": "id,n\n1,x,\n",
        "mixed/1.csv": "id,n\n1,x\n",
        "mixed/2.csv": "n,id\ny,2\n",
        "twice/1.csv": "id,n\n1,x\n 1,y\n",
        "zebra/1.csv": "id\n1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    return {
        name: str(tmp_path / name)
        for name in ("absent", "good", "long", "mixed", "twice", "zebra")
    }


def collect_load_statuses(load_results) -> dict[str, str]:
    return {row.table_name: row.load_status for row in load_results.collect()}


def test_skips_invalid_tables_and_loads_the_rest(warehouse, manifest):
    schemas = dict.fromkeys(
        manifest, Declaration((Field("id", "int", mandatory=True),), key=("id",))
    )
    load_results = ingest.load_tables(warehouse, manifest, schemas)
    assert list(collect_load_statuses(load_results).values()) == [
        "missing",
        "loaded",
        "failed",
        "failed",
        "rejected",
        "loaded",
    ]
    assert load_results.collect()[1][2:8] == (4, 3, 1, 1, 2, 3)
    assert warehouse.files.children(warehouse.root) == ["good", "zebra"]
    loaded_df = warehouse.read("good")
    assert loaded_df.dtypes == [
        ("id", "int"),
        ("seen_date", "timestamp_ntz"),
        ("n", "string"),
    ]
    assert sorted(loaded_df.collect()) == [
        (1, datetime(2025, 1, 1), "x"),
        (2, None, None),
    ]


def test_rerun_resumes_interrupted_load(warehouse, manifest):
    manifest = {name: manifest[name] for name in ("good", "twice", "zebra")}
    with stopped_before_publishing("twice"):
        ingest.load_tables(warehouse, manifest, at_once=1)
    assert warehouse.tables() == ["good"]
    committed_dirs = warehouse.folders("good")
    load_results = ingest.load_tables(warehouse, manifest).select(
        "load_status", "stored_rows"
    )
    assert load_results.collect() == [("exists", 3), ("loaded", 2), ("loaded", 1)]
    assert warehouse.folders("good") == committed_dirs
