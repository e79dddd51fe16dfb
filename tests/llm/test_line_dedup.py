"""Tests for template-based line deduplication against an in-memory reference. Names and addresses are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from doorpulse.llm.line_dedup import dedup_lines, drop_recurring_lines
from doorpulse.llm.queries import boilerplate_removal
from tests.helpers import as_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    make_df,
    sort_rows,
    generate_text,
)


def brute_force(rows, min_documents: int) -> list[tuple]:
    def tokenize(line: str) -> tuple[str, ...]:
        words = re.findall("[^ \t-\r]+", line)
        masked = ["<*>" if re.search("[0-9@]|://", word) else word for word in words]
        return tuple(masked if any(map(str.isalpha, "".join(masked))) else words)

    def extract_template(tokens: tuple[str, ...]) -> tuple:
        counts = [
            support[len(tokens), tokens[:2], indexed_token]
            for indexed_token in enumerate(tokens)
        ]
        threshold = (sorted(counts, reverse=True) + [0] * 4)[
            max(math.ceil(len(tokens) * 7 / 10), 4) - 1
        ]
        return (
            tokens
            if threshold < 2
            else tuple(
                token if 2 * n > threshold else None for token, n in zip(tokens, counts)
            )
        )

    lines_by_text = {text or "": (text or "").split("\n") for _, text in rows}
    tokenized_lines = {
        tokenize(line) for lines in lines_by_text.values() for line in lines
    }
    support = Counter(
        (len(tokens), tokens[:2], indexed_token)
        for tokens in tokenized_lines
        for indexed_token in enumerate(tokens)
    )
    texts_by_template = defaultdict(set)
    for text, lines in lines_by_text.items():
        for tokens in filter(None, map(tokenize, lines)):
            texts_by_template[extract_template(tokens)].add(text)
    should_keep = (
        lambda line: len(texts_by_template[extract_template(tokenize(line))])
        < min_documents
    )
    return sort_rows(
        (doc_id, "\n".join(filter(should_keep, lines_by_text[text or ""])))
        for doc_id, text in rows
    )


def make_page_lines(doc_id: int) -> list[str]:
    name = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo"][doc_id % 6]
    return [
        f"Posted on 2024-01-{doc_id} by user{doc_id}@example.com",
        generate_text(doc_id, 25),
        "",
        f"This article  was written by {name} for our readers",
        f"{doc_id} {doc_id * 7}",
        generate_text(-doc_id - 1000, 4),
    ]


def test_drops_templated_lines_and_keeps_prose(spark, at_scale):
    results = collect_by_id(
        dedup_lines(
            make_df(
                spark,
                [(doc_id, "\n".join(make_page_lines(doc_id))) for doc_id in range(12)],
            )
        )
    )
    for doc_id, row in results.items():
        assert (row.n_lines, row.n_dropped, row.dropped_lines) == (6, 2, [0, 3])
        assert row.text.split("\n") == [
            make_page_lines(doc_id)[index] for index in (1, 2, 4, 5)
        ]


def test_line_frequency_counts_distinct_texts_only(spark):
    rows = [(doc_id, "the same short text") for doc_id in range(9)] + [
        (9, "over and over\n" * 9)
    ]
    rows += [
        (10 + seed, f"just four texts have this\n{generate_text(seed, 9)}")
        for seed in range(4)
    ]
    assert dedup_lines(make_df(spark, rows)).filter("n_dropped > 0").isEmpty()


def test_keep_first_retains_line_in_first_document_and_drops_emptied_documents(spark):
    rows = [
        (doc_id, f"Back to top\n{generate_text(doc_id, 9)}") for doc_id in range(3, 8)
    ]
    rows += [(8, "Back to top\n \n"), (9, None), (10, "Back to top\nend\n" * 20_000)]
    actual = {
        row.doc_id: row.text
        for row in drop_recurring_lines(make_df(spark, rows), keep_first=True).collect()
    }
    assert actual == {3: rows[0][1], 9: None, 10: "end\n" * 20_000} | {
        doc_id: generate_text(doc_id, 9) for doc_id in range(4, 8)
    }


def test_handles_edge_cases_and_empty_input(awkward, nothing):
    assert as_tuples(dedup_lines(awkward, 2).select("doc_id", "text")) == brute_force(
        make_edge_case_rows(), 2
    )
    assert as_tuples(drop_recurring_lines(awkward)) == as_tuples(awkward)
    assert dedup_lines(nothing).isEmpty()


def test_job_matches_in_memory_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    actual = as_tuples(boilerplate_removal(spark, small_dir).select("doc_id", "text"))
    assert actual == brute_force(rows, 5)
    assert (
        0.9
        < sum(len(text) for _, text in actual) / sum(len(text) for _, text in rows)
        < 1
    )


def test_keep_first_retains_line_in_duplicates_of_first_document(spark):
    rows = [
        (doc_id, f"{word} stands alone\nall rights reserved")
        for doc_id, word in enumerate("a b c d e a".split())
    ]
    actual = {
        row.doc_id: row.text
        for row in drop_recurring_lines(make_df(spark, rows), keep_first=True).collect()
    }
    assert actual[0] == actual[5] == rows[0][1] and actual[1] == "b stands alone"
