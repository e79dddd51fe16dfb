"""Tests for Kneser-Ney models against the textbook recursion, and language ID on held-out data. Texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from doorpulse.llm.language_id import (
    compute_ngram_probabilities,
    identify_languages,
    train_language_models,
)
from doorpulse.llm.queries import language_predictions
from doorpulse.sources.tables import Tables
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    collect_by_id,
    make_df,
    generate_text,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ü ter ung ein ka".split(),
    "cc": "жа ло ми не су".split(),
}
EXAMPLES = [
    (lang, generate_text(seed, 40, syllables))
    for lang, syllables in LANGUAGES.items()
    for seed in range(300)
]


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, EXAMPLES, "lang string, text string")


@pytest.fixture(scope="module")
def languages(examples):
    return train_language_models(examples)


def cross_entropy(training_texts: list[str], text: str) -> float:
    get_ngrams = lambda line: [
        f"^^^{line} "[start : start + 4] for start in range(len(line) + 1)
    ]
    counts = {
        4: Counter(ngram for line in training_texts for ngram in get_ngrams(line))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = compute_probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -np.mean(
        [math.log2(compute_probability(ngram)) for ngram in get_ngrams(text)]
    )


def test_cross_entropy_matches_recursive_reference(spark, languages):
    actual = identify_languages(
        make_df(spark, [(1, " Kalomi,  QUX 12 nesura-üti")]), languages
    ).first()
    expected = cross_entropy(
        [text for lang, text in EXAMPLES if lang == "aa"], "kalomi qux nesura üti"
    )
    assert (actual.lang_pred, actual.cross_entropy) == (
        "aa",
        pytest.approx(expected, rel=1e-5),
    )


def test_probabilities_sum_to_one(languages):
    ((_, models),) = languages.models.shards()
    for context in (" ka", "sch", "xyz"):
        packed_context = int.from_bytes(context.encode("utf-16-be")) << 16
        totals = compute_ngram_probabilities(
            models, np.arange(packed_context, packed_context + 2**16, dtype=np.uint64)
        ).sum(axis=1)
        np.testing.assert_allclose(totals, 1, atol=1e-5)


def test_results_are_independent_of_shard_size(spark, examples, languages, at_scale):
    sharded_models = train_language_models(examples, shard_entries=300)
    shard_sizes = [
        sum(len(ngrams.hashes) for model in models for ngrams, _ in model)
        for _, models in sharded_models.models.shards()
    ]
    assert len(shard_sizes) > 2 and max(shard_sizes) < 400
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(EXAMPLES[::30])] + [
        (-1, "Quite foreign"),
        (-2, None),
    ]
    documents = make_df(spark, rows + rows[:3])
    actual, expected = (
        sorted(identify_languages(documents, models).collect())
        for models in (sharded_models, languages)
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]


def test_rejects_unknown_languages_with_few_false_rejections(spark, languages):
    known_rows = [
        (seed, generate_text(seed, 40, LANGUAGES["cc"])) for seed in range(1000, 1200)
    ]
    unknown_rows = [
        (-1, "The quick brown fox jumps over the lazy dog."),
        (-2, "これは日本語の文章です"),
    ]
    predictions = collect_by_id(
        identify_languages(make_df(spark, known_rows + unknown_rows), languages)
    )
    assert predictions.pop(-1).rejected and predictions.pop(-2).rejected
    assert {row.lang_pred for row in predictions.values()} == {"cc"} and sum(
        row.rejected for row in predictions.values()
    ) <= 10


def test_handles_edge_cases_and_empty_input(awkward, nothing):
    predictions = identify_languages(awkward, train_language_models(awkward)).collect()
    num_with_letters = sum(
        any(map(str.isalpha, text or "")) for _, text in make_edge_case_rows()
    )
    prediction_counts = Counter((row.lang_pred, row.score) for row in predictions)
    assert prediction_counts == {
        ("xx", 1): num_with_letters,
        ("und", 0): len(make_edge_case_rows()) - num_with_letters,
    }
    empty_models = train_language_models(nothing)
    assert {
        (row.lang_pred, row.rejected)
        for row in identify_languages(awkward, empty_models).take(99)
    } == {("und", True)}
    assert identify_languages(nothing, empty_models).isEmpty()


def test_breaks_ties_alphabetically_by_language(spark):
    identical_models = train_language_models(
        make_df(
            spark, [("b", "same text"), ("a", "same text")], "lang string, text string"
        )
    )
    assert identify_languages(make_df(spark, [(1, "text")]), identical_models).first()[
        1:3
    ] == ("a", 0.5)


def test_job_predicts_languages_of_held_out_documents(spark, small_dir):
    predictions = (
        language_predictions(spark, small_dir)
        .join(Tables(spark, small_dir)["documents"], "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.28 < predictions.held_out.mean() < 0.39
        and predictions.score.between(0, 1).all()
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.99 and held_out.rejected.mean() < 0.05
