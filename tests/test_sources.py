"""Round-trip tests for the warehouse, CSV files and a database. All edge-case strings are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import date

import pytest

from doorpulse.operators.quality import KeyViolation
from doorpulse.schemas import LANDING_DDL, MAINTENANCE, Field
from doorpulse.session import create_small_df
from doorpulse.sources.delivery import (
    EXTRA_FIELDS_COLUMN,
    parse_lines,
    read_csv_text,
    unpack_delivery,
)
from doorpulse.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.fleet import make_landing_rows
from tests.helpers import as_tuples, values
from tests.stops import stopped_before_publishing


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(
        spark, [dict(zip("kv", row)) for row in rows], "k string, v int"
    )


def read_stored_rows(warehouse, table="t"):
    return sorted(map(tuple, warehouse.read(table).collect()), key=str)


def test_table_can_be_overwritten_from_itself(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1)))
    original_df = warehouse.read("t")
    warehouse.replace("t", original_df.selectExpr("k", "v + 1 AS v"))
    assert read_stored_rows(warehouse) == [("a", 2)] and original_df.first().v == 1
    assert warehouse.tables() == ["t"] and len(warehouse.unused_folders("t")) == 1


def test_failed_and_interrupted_writes_leave_table_unchanged(warehouse, pairs):
    with stopped_before_publishing("t"):
        warehouse.replace("t", pairs(("a", 0)))
    assert not warehouse.exists("t") and warehouse.tables() == []
    warehouse.replace("t", pairs(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(
            "t", warehouse.read("t").selectExpr("k", "int(raise_error('broken')) AS v")
        )
    with stopped_before_publishing("t"):
        warehouse.append("t", pairs(("b", 2)))
    assert read_stored_rows(warehouse) == [("a", 1)]


def test_append_skips_already_committed_batches(warehouse, pairs):
    for batch_id in (0, 0, 1, 0, 1):
        warehouse.append(
            "t",
            pairs((None, batch_id)),
            partition_by=["k"],
            progress={"feed": batch_id},
        )
    assert read_stored_rows(warehouse) == [(None, 0), (None, 1)] and warehouse.progress(
        "t"
    ) == {"feed": 1}


def test_upsert_replaces_or_deletes_all_rows_for_a_key(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    warehouse.upsert(
        "t",
        pairs(("a", 3), (None, 3)),
        ["k"],
        replaced=pairs(("a", 0), ("b", 0), (None, 0)),
    )
    assert read_stored_rows(warehouse) == [("a", 3), (None, 3)]
    warehouse.upsert("t", pairs(("b", 4), ("b", 5)), ["k"], progress={"feed": 9})
    assert warehouse.progress("t") == {"feed": 9}
    warehouse.upsert("t", pairs(), ["k"], replaced=pairs((None, 0)))
    assert read_stored_rows(warehouse) == [("a", 3), ("b", 4), ("b", 5)]
    warehouse.upsert("t", pairs(), ["k"], replaced=warehouse.read("t"))
    assert read_stored_rows(warehouse) == [] and warehouse.read("t").columns == [
        "k",
        "v",
    ]


def test_upsert_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    warehouse, pairs, capsys
):
    warehouse.upsert(
        "t", pairs(("a", 1), ("b", 1), ("bb", 1), ("ccc", 1)), ["k"], "length(k)"
    )
    original_dirs = warehouse.folders("t")
    warehouse.upsert("t", pairs(("a", 2)), ["k"])
    assert (
        warehouse.folders("t")[:2] == original_dirs[1:]
        and warehouse.unused_folders("t") == original_dirs[:1]
    )
    assert as_tuples(warehouse.read_parts("t", pairs(("x", 0)))) == [("a", 2), ("b", 1)]
    warehouse.read("t").filter("k = 'bb'").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(k,bb)" in plan and "Exchange" not in plan


def test_columns_are_added_only_if_absent(warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1)))
    assert warehouse.add_columns("t", {"v": "string", "w": "double"}) == ["w"]
    assert warehouse.add_columns("t", {"w": "double"}) == []
    assert read_stored_rows(warehouse) == [("a", 1, None)]
    with pytest.raises(ValueError, match="don't fit"):
        warehouse.append("t", pairs(("b", 2)))


@pytest.mark.parametrize("name", ["..", "../other", "a/b", "", "_hidden", "a*"])
def test_rejects_path_traversal_and_invalid_table_names(warehouse, pairs, name):
    with pytest.raises(ValueError, match="name of a table"):
        warehouse.replace(name, pairs())


def test_sql_over_stored_tables_binds_parameters(spark, warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1), ("' OR ''='", 2)))
    tables = Tables(spark, warehouse.root)
    assert (
        tables.sql(
            "SELECT sum(v) FROM {t} WHERE k = :key", {"key": "' OR ''='"}
        ).first()[0]
        == 2
    )
    with pytest.raises(ValueError, match="lacks t.w, u$"):
        tables.require({"t": ["k", "w"], "u": ["k"]})


def test_files_and_landing_lines_parse_as_standard_csv(spark):
    rng, csv_buffer = random.Random(4), io.StringIO()
    tokens = [",", '"', "\\", " ", "\t", "#", "é", "a", "'"]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randint(2, 4))
        ]
        for _ in range(3000)
    ]
    csv.writer(csv_buffer).writerows([list("abc"), *records])
    landing_df = create_small_df(
        spark,
        make_landing_rows({("my table", "f"): csv_buffer.getvalue().splitlines()}),
        LANDING_DDL,
    )
    expected = [
        {
            **{name: value or None for name, value in zip("abc", row)},
            EXTRA_FIELDS_COLUMN: len(row) > 3,
        }
        for row in records
    ]
    expected = create_small_df(
        spark, expected, f"a string, b string, c string, {EXTRA_FIELDS_COLUMN} boolean"
    )
    csv_dir = unpack_delivery(landing_df, lines_per_file=700)["my table"]
    assert len(spark.read.text(csv_dir).inputFiles()) == 5
    assert_same_rows(read_csv_text(spark, csv_dir), expected)
    assert_same_rows(
        parse_lines(landing_df, "my table", list("abc")).select(*expected.columns),
        expected,
    )
