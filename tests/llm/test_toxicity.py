"""Tests for GRU gradients and toxicity scoring on held-out documents. The insults are made-up words."""

from __future__ import annotations

import numpy as np
import pytest

from doorpulse.llm import gru
from doorpulse.llm.queries import toxicity_scores
from doorpulse.llm.toxicity import WINDOW_WORDS, score_toxicity, train_toxicity_model
from doorpulse.sources.tables import Tables
from tests.brute_force import area_under_roc
from tests.compare import assert_same_rows
from tests.conftest import get_sample_dir
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    collect_by_id,
    make_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    make_insult = lambda doc_id: (
        f"Zwark{SYLLABLES[doc_id % 7]}!" if doc_id % 5 == 0 else ""
    )
    rows = [
        (
            n,
            f"{generate_text(n, n % 60)} {make_insult(n)} {generate_text(-n - 1000, 20)}",
        )
        for n in range(400)
    ]
    return train_toxicity_model(
        make_df(spark, rows),
        make_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(4, 3, rng).items()
    }
    windows = rng.normal(size=(5, 2, 4))
    logit_grads = np.array([0.7, -1.3])
    mask = np.arange(5)[:, None] < [5, 3]
    weight_grads, input_grads = gru.backward(
        weights, gru.forward(weights, windows, mask), logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (windows, input_grads),
    ]:
        direction = rng.normal(size=values.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values += step * direction
            losses.append(gru.forward(weights, windows, mask).logits @ logit_grads)
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_detects_unseen_insult_spelling_at_any_position(spark, model):
    words = generate_text(9999, 5003).split()
    positions = [0, 23, 24, 31, 32, 2500, 5003]
    rows = [
        (pos, " ".join([*words[:pos], "zwarkdu", *words[pos:]])) for pos in positions
    ]
    scores = collect_by_id(
        score_toxicity(make_df(spark, [*rows, (-1, " ".join(words))]), model)
    )
    assert scores.pop(-1).predicted == 0
    assert all(
        row.predicted == 1 and 0 <= pos - row.worst_window < WINDOW_WORDS
        for pos, row in scores.items()
    )


def test_handles_edge_cases_and_empty_input(spark, model, awkward, nothing):
    scores = score_toxicity(awkward, model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.3 for row in scores
    )
    assert score_toxicity(nothing, model).isEmpty()
    labels = make_df(
        spark,
        [(100, 0), (104, 1), (105, 0), (108, 1), (107, None), (None, 1)],
        LABEL_SCHEMA,
    )
    assert (
        score_toxicity(awkward, train_toxicity_model(nothing, labels))
        .where("predicted = 1")
        .isEmpty()
    )
    capped_model = train_toxicity_model(awkward, labels, max_bytes=10_000, steps=3)
    assert score_toxicity(awkward, capped_model).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(scores)


def test_job_ranks_held_out_documents_without_label_leakage(
    spark, small_dir, warehouse
):
    tables = Tables(spark, small_dir)
    scores = toxicity_scores(spark, small_dir)
    held_out = scores.where("held_out").join(tables["labels"], "doc_id").toPandas()
    assert area_under_roc(held_out.toxic, held_out.score) > 0.9
    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    warehouse.replace(
        "labels", tables["labels"].selectExpr("doc_id", flipped_label_expr)
    )
    warehouse.replace("documents", tables["documents"].select("doc_id", "text"))
    assert_same_rows(toxicity_scores(spark, warehouse.root), scores)


def test_classifies_held_out_documents_given_a_few_hundred_toxic_examples(spark):
    data_dir = get_sample_dir("sf0.1")
    held_out = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(Tables(spark, data_dir)["labels"], "doc_id")
    )
    flag_rate_by_label = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.015
