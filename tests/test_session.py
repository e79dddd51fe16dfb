"""Tests for the storage location of intermediate results and their recovery from task failures."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from doorpulse.operators.ranking import with_row_number
from doorpulse.session import run_concurrently, get_shared_dir, materialize_as_parquet


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value, spark.sparkContext.master = checkpoint_dir, master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///scratch/")
    assert get_shared_dir(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master, None))


def test_shared_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(session("local[2]", None)).startswith(str(tmp_path))


def test_materialized_results_are_written_to_shared_dir(spark):
    dfs = run_concurrently(
        spark,
        [
            lambda: materialize_as_parquet(spark.range(3)),
            lambda: materialize_as_parquet(spark.range(5)),
        ],
    )
    assert [df.count() for df in dfs] == [3, 5]
    assert get_shared_dir(spark).removeprefix("file:") in dfs[0].inputFiles()[0]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost")

    df = spark.range(0, 1000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    warehouse.append("t", df)
    assert sorted(row.id for row in warehouse.read("t").collect()) == list(range(1000))
    assert sorted(with_row_number(df, "n", ["id"]).collect()) == [
        (i, i + 1) for i in range(1000)
    ]
