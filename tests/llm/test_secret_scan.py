"""Tests comparing the secret scan with Python's regex engine. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from doorpulse.llm.corpus import texts
from doorpulse.llm.queries import secret_findings
from doorpulse.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, scan_secrets
from doorpulse.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    search_postings,
    build_trigram_query,
)
from tests.llm.corpora import make_edge_case_rows, collect_by_id, make_df, sort_rows

RULES = BASE_RULES + FORMAT_RULES
TEXT_FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "APIKEY",
    "ſecret",
    "AKIA",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "\U0001f6aa",
    "İ",
]
TEXT_FRAGMENTS += [
    "0123abcd",
    "ZZZZ9999",
    "a.b/c+d",
    "ghp_" + "x" * 36,
    "https://me:pw@host",
]
TEXT_FRAGMENTS += ["-----BEGIN RSA PRIVATE KEY-----"]


def brute_force(text: str | None, rules=RULES) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def assert_matches_brute_force(documents, rows):
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(documents).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )


def test_queries_contain_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    clauses = [("abc", "xyz"), ("dfg", "xyz"), ("def", "efg", "xyz")]
    assert build_trigram_query("(abc|de?fg).*xyz") == set(map(frozenset, clauses))
    assert [
        build_trigram_query(pattern)
        for pattern in ("[0-9a-f]+", "abc|x", "(abc)?", "(abc)*d")
    ] == [MATCH_ALL] * 4
    assert [
        rule.kind
        for rule in BASE_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        BASE_RULES[0].pattern,
        "a(bc)+d[ef]{2}gh[ij]k?l",
        "(ab|cd)(ef|g+)[hi][jk][lm][no][pq]",
    ],
)
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(data=strategies.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(strategies.from_regex(re.compile(pattern, re.ASCII))).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_index_returns_only_documents_with_all_trigrams(spark):
    texts_df = texts(
        make_df(
            spark, [(0, "akia"), (1, "aki"), (2, "kia AKI"), (70, "AKIA"), (200, "kia")]
        )
    )
    candidates = search_postings(
        build_postings(texts_df, ["aki", "kia"]),
        {"access": build_trigram_query("AKIA")},
    )
    assert sorted(candidates.collect()) == [(0, 0b101), (1, 1 << 6)]


def test_spans_match_brute_force_on_fuzzed_texts(spark, at_scale):
    rng = random.Random(1)
    rows = [(i // 2, "".join(rng.choices(TEXT_FRAGMENTS, k=40))) for i in range(600)]
    rows += [
        (None, "é token=abcdefghijkl " * 3000),
        (1, "token=secret: abcdefghijklmnop"),
    ]
    assert {kind for _, text in rows for kind, _, _ in brute_force(text)} >= {
        "assign",
        "access",
        "hex",
        "url_login",
    }
    assert_matches_brute_force(make_df(spark, rows), rows)


def test_handles_edge_cases_and_empty_input(awkward, nothing, capsys):
    assert_matches_brute_force(awkward, make_edge_case_rows())
    scanned_df = scan_secrets(nothing)
    scanned_df.explain()
    assert scanned_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="empty string"):
        Rule("anything", "a*")


def test_job_counts_and_hashes_base_rule_spans(spark, small_dir):
    findings = collect_by_id(secret_findings(spark, small_dir))
    total_spans = 0
    reference_rules = (
        BASE_RULES[0],
        Rule("access", "AKIA[A-Z0-9]+", min_length=18),
        Rule("hex", "[0-9a-f]+", min_length=16),
    )
    for document in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans, row = (
            brute_force(document["text"], reference_rules),
            findings[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == rule.kind for span in spans) for rule in reference_rules
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        total_spans += len(spans)
    assert total_spans > 10
