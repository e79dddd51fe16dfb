"""Tests that the corpus pipeline applies every stage and runs without the package installed on executors."""

from __future__ import annotations

import pytest

import corpus_pipeline
from doorpulse import cli, llm
from doorpulse.llm.simhash import near_duplicates
from doorpulse.session import materialize_as_parquet
from doorpulse.sources.tables import Tables
from tests.elsewhere import run_without_package


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    tables = Tables(spark, small_dir)
    results = [tables["documents"]]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_parquet(stage(spark, results[-1], small_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, line_deduped, deduped, decontaminated, packed = (
        result.toPandas().set_index("doc_id") for result in results
    )

    quality = tables["labels"].toPandas().set_index("doc_id").quality
    assert (quality.index.isin(filtered.index) == quality).mean() > 0.99
    max_line_frequency = (
        lambda docs: docs.text.drop_duplicates()
        .str.split("\n")
        .map(set)
        .explode()
        .value_counts()
        .max()
    )
    assert (
        max_line_frequency(filtered) > 20
        and max_line_frequency(line_deduped) < 5
        and (line_deduped.n_chars == line_deduped.text.str.len()).all()
    )
    assert sorted(deduped.index) == sorted(
        set(near_duplicates(results[2]).toPandas().component_id)
    )
    items = tables["benchmark"].toPandas().text
    is_contaminated = deduped.text.map(lambda text: any(item in text for item in items))
    assert is_contaminated.any() and sorted(decontaminated.index) == sorted(
        deduped.index[~is_contaminated]
    )
    assert (
        len(raw)
        > len(filtered)
        >= len(line_deduped)
        > len(deduped)
        > len(decontaminated)
    )
    assert (
        set(packed.index) == set(decontaminated.index)
        and (packed.ids.map(len) == 4 * packed.length).all()
    )


@pytest.mark.parametrize(
    "table, packed",
    [("awkward", [-(2**63), 103, 104, 105, 107, 107, 108, 109]), ("nothing", [])],
)
def test_handles_edge_cases_and_empty_input(
    spark, tiny_dir, warehouse, request, table, packed
):
    warehouse.replace("documents", request.getfixturevalue(table))
    for name in ("labels", "benchmark"):
        warehouse.replace(name, Tables(spark, tiny_dir)[name].limit(0))
    pieces = corpus_pipeline.run(spark, warehouse.root).where("start = 0").collect()
    assert sorted(piece.doc_id for piece in pieces) == packed


def test_jobs_run_without_package_on_executors(tiny_dir, tmp_path):
    jobs = [
        "near_duplicate_groups",
        "repeated_passage_removal",
        "quality_scores",
        "toxicity_scores",
    ]
    jobs += ["benchmark_leaks", "packed_pieces", "language_predictions"]
    run_without_package(
        [f"doorpulse.llm.queries.{job}" for job in jobs], tiny_dir, tmp_path
    )


def test_cli_discovers_and_runs_jobs(spark, tiny_dir, tmp_path):
    assert len(cli.find_jobs([llm])) == 10
    cli.main(["packed_pieces", tiny_dir, "--save", str(tmp_path / "pieces")], [llm])
    assert (
        spark.read.parquet(str(tmp_path / "pieces")).count()
        >= Tables(spark, tiny_dir)["documents"].count()
    )
