"""Tests for the quality classifier on held-out labels and for its site priors. Low-quality text is synthetic."""

from __future__ import annotations

import random

import pytest

from doorpulse.llm.quality import drop_low_quality, score_quality, extract_host_and_path
from doorpulse.llm.queries import quality_scores
from doorpulse.sources.tables import Tables
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    make_df,
    sort_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, small_dir):
    documents, labels = (
        Tables(spark, small_dir)[name] for name in ("documents", "labels")
    )
    scores = score_quality(
        documents,
        labels.where("doc_id % 3 > 0"),
        "source",
        "lang",
        max_training_rows=200,
    )
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (
        held_out[held_out.quality == 1].keep.mean() >= 0.99
        and held_out[held_out.quality == 0].keep.mean() <= 0.1
    )
    assert (
        quality_scores(spark, small_dir).where("score BETWEEN 0 AND 1").count()
        == documents.count()
    )


def test_site_priors_separate_identical_texts_and_shrink_for_sparse_sites(
    spark, at_scale
):
    rng, rows = random.Random(5), []
    sites = {(f"good{host}", path): (0.9, 60) for host in range(4) for path in "abc"}
    sites |= {(f"bad{host}", path): (0.1, 60) for host in range(4) for path in "abc"}
    sites |= {
        ("good0", "spam"): (0.0, 60),
        ("good1", "new"): (0, 1),
        ("bad1", "new"): (1, 1),
        ("lone", "a"): (0, 1),
    }
    for (host, path), (positive_rate, doc_count) in sites.items():
        url = f"https://{host}.example.com/{path}/page?x=1"
        rows += [
            (
                len(rows) + n,
                generate_text(0, 30),
                url,
                int(rng.random() < positive_rate),
            )
            for n in range(doc_count)
        ]
    documents = make_df(
        spark, rows, "doc_id bigint, text string, url string, quality int"
    )
    scores = collect_by_id(
        score_quality(documents, documents, *extract_host_and_path("url"))
    )
    get_site_row = lambda host, path: next(
        scores[row[0]] for row in rows if f"//{host}.example.com/{path}/" in row[2]
    )
    global_mean = sum(row[3] for row in rows) / len(rows)
    assert (
        get_site_row("good2", "a").score > 0.75 > 0.25 > get_site_row("bad2", "a").score
    )
    assert (
        get_site_row("good0", "spam").host_prior > 0.7
        and get_site_row("good0", "spam").score < 0.25
    )
    assert get_site_row("good1", "new").keep and not get_site_row("bad1", "new").keep
    assert (
        get_site_row("lone", "a").score
        == pytest.approx(global_mean, abs=0.01)
        == get_site_row("lone", "a").path_prior
    )


def test_sampling_noise_between_sites_barely_affects_scores(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, "some text", str(doc_id % 100), int(rng.random() < 0.7))
        for doc_id in range(2000)
    ]
    documents = make_df(
        spark, rows, "doc_id bigint, text string, site string, quality int"
    )
    assert (
        score_quality(documents, documents, "site", "site")
        .selectExpr("max(abs(score - 0.7))")
        .first()[0]
        < 0.1
    )


def test_handles_edge_cases_and_empty_input(spark, awkward, nothing):
    labels = make_df(
        spark,
        [(105, 1), (105, 1), (106, None), (None, 0), (107, 0), (107, 1), (999, 0)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_low_quality(awkward, labels, "source", "lang")
    assert (
        filtered_df.columns == awkward.columns
        and filtered_df.where("path <> 'mine' OR score <> 'mine'").isEmpty()
    )
    non_blank_rows = [
        (doc_id, text) for doc_id, text in make_edge_case_rows() if (text or "").strip()
    ]
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        non_blank_rows
    )
    unlabeled_scores = score_quality(
        awkward, labels.limit(0), "source", "lang"
    ).collect()
    assert len(unlabeled_scores) == len(make_edge_case_rows()) and sum(
        row.keep for row in unlabeled_scores
    ) == len(non_blank_rows)
    assert score_quality(nothing, labels, "source", "lang").isEmpty()
