"""Tests comparing super-k-mer substring deduplication with a brute-force index of all windows."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from doorpulse.llm import substring_dedup
from doorpulse.llm.corpus import select_keyed_texts
from doorpulse.llm.queries import repeated_passage_removal
from doorpulse.llm.substring_dedup import dedup_substrings
from tests.compare import assert_same_rows
from tests.helpers import as_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    make_df,
    sort_rows,
    generate_text,
    run_reference_sql,
)


def brute_force(rows, window: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall("[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    first_seen, result = {}, []
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1):
            position, ngram = (doc_id is None, doc_id or 0, start), " ".join(
                words[start : start + window]
            )
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1):
            if first_seen[" ".join(words[start : start + window])] < (
                doc_id is None,
                doc_id or 0,
                start,
            ):
                removed.update(range(start, start + window))
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text))
    return sort_rows(result)


@pytest.mark.parametrize(
    "window, minimizer, bucket_bytes", [(9, 3, 1 << 20), (8, 1, 3000), (1, 4, 3000)]
)
def test_matches_brute_force_on_repetitive_random_texts(
    spark, at_scale, window, minimizer, bucket_bytes
):
    rng = random.Random(4)
    rows = [
        (i // 2, " ".join(rng.choices(["a", "A", "é", "aa"], k=rng.randrange(70))))
        for i in range(600)
    ]
    actual = dedup_substrings(make_df(spark, rows), window, minimizer, bucket_bytes)
    assert as_tuples(actual.drop("removed_spans")) == brute_force(rows, window)


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(0, 60)
    rows = [
        (n, f"{generate_text(n, 30)} [{n}] {passage if n % 3 == 0 else ''} ({n})")
        for n in range(1, 900)
    ]
    documents = make_df(spark, rows)
    shuffle_plan = substring_dedup._plan_shuffle(
        select_keyed_texts(documents).select("doc.*", "text"),
        substring_dedup._ShuffleConfig(20, 4, 20_000),
    )
    assert len(shuffle_plan.hot_minimizers)
    actual = collect_by_id(dedup_substrings(documents, bucket_bytes=20_000))
    assert all(
        row.removed_spans == ([(31, 91)] if n % 3 == 0 and n > 3 else [])
        for n, row in actual.items()
    )


def test_super_kmers_limit_shuffle_amplification():
    batch = pa.record_batch(
        {"id": [1], "version": [1], "text": [generate_text(5, 20_000)]}
    )
    super_kmers = substring_dedup._extract_super_kmers(
        batch, substring_dedup._ShuffleConfig(20, 4, 1)
    )["string"].to_pylist()
    lengths = [len(super_kmer.split()) for super_kmer in super_kmers]
    assert (
        sum(length - 19 for length in lengths) == 20_000 - 19
        and sum(lengths) < 3.3 * 20_000
    )


def test_handles_edge_cases_and_empty_input(awkward, nothing):
    assert as_tuples(dedup_substrings(awkward).drop("removed_spans")) == brute_force(
        make_edge_case_rows(), 20
    )
    assert dedup_substrings(nothing).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    actual = repeated_passage_removal(spark, small_dir)
    assert_same_rows(actual, run_reference_sql("repeated_passage_removal", small_dir))
