"""Tests for block-based exact deduplication, checked against full-text comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from doorpulse.llm.exact_dedup import exact_duplicates, assign_content_ids
from doorpulse.llm.queries import exact_duplicate_groups
from tests.compare import assert_same_rows
from tests.helpers import as_tuples
from tests.llm.corpora import make_edge_case_rows, make_df, sort_rows, run_reference_sql


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_small_blocks_distinguish_prefixes_and_permutations(spark, at_scale):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices(["ab", "é", "a", " "], k=rng.randrange(8))))
        for doc_id in range(1500)
    ]
    assert as_tuples(
        exact_duplicates(make_df(spark, rows), block_bytes=3)
    ) == brute_force(rows)


def test_hot_text_gets_content_id_without_bucketing(spark):
    rows = [
        (doc_id, "common" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(6000)
    ]
    content_id_counts = (
        assign_content_ids(make_df(spark, rows)).groupBy("identity.name").count()
    )
    assert (
        content_id_counts.filter("name < 0").collect() == [(-1, 2000)]
        and content_id_counts.count() == 4001
    )


def test_handles_edge_cases_and_empty_input(awkward, nothing):
    assert as_tuples(exact_duplicates(awkward, block_bytes=1 << 17)) == brute_force(
        make_edge_case_rows()
    )
    assert exact_duplicates(nothing).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, small_dir),
        run_reference_sql("exact_duplicate_groups", small_dir),
    )
