"""Tests comparing SimHash and its byte index with a brute-force all-pairs search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from doorpulse.llm.queries import near_duplicate_groups
from doorpulse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)
from tests.brute_force import connected_components
from tests.helpers import as_tuples
from tests.llm.corpora import make_edge_case_rows, make_df, sort_rows, generate_text


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def brute_force(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    return [
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(
            rows, fingerprints, cluster_fingerprints(fingerprints, 2)
        )
    ]


@pytest.mark.parametrize(
    "distance, list_size", [(0, 256), (1, 256), (2, 10_000), (2, 80), (3, 4)]
)
def test_edges_yield_same_components_as_all_pairs_search(
    spark, at_scale, distance, list_size
):
    rng = random.Random(3)
    fingerprints = {0, 2**64 - 1}
    for steps in [600, *[6] * 100]:
        variants = [rng.getrandbits(64)]
        for _ in range(steps):
            variants.append(
                rng.choice(variants[:40])
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        fingerprints.update(variants)
    signed_hashes = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    adjacency = np.eye(len(signed_hashes), dtype=bool)
    for src, dst in find_near_duplicate_edges(
        make_df(spark, zip(signed_hashes), "fingerprint bigint"), distance, list_size
    ).collect():
        adjacency[signed_hashes.index(src), signed_hashes.index(dst)] = True
    np.testing.assert_array_equal(
        connected_components(adjacency | adjacency.T),
        cluster_fingerprints(list(fingerprints), distance),
    )


def test_groups_edited_copies_with_their_original(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 5, 900)} {generate_text(doc_id, doc_id % 4)}",
        )
        for doc_id in range(60)
    ]
    expected = brute_force(rows)
    assert (
        5
        <= len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(expected)
    )
    actual = [
        (doc_id, simhash % 2**64, group_id)
        for doc_id, simhash, group_id in near_duplicates(make_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_edge_cases_and_empty_input(awkward, nothing):
    expected = brute_force(make_edge_case_rows())
    actual = [
        (doc_id, simhash % 2**64, group_id)
        for doc_id, simhash, group_id in near_duplicates(awkward).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    deduped_df = drop_near_duplicates(awkward)
    assert (
        deduped_df.columns == awkward.columns
        and deduped_df.filter("row <> 'mine' OR doc <> 'mine'").isEmpty()
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -(2**63),
        100,
        103,
        104,
        105,
        107,
        107,
        108,
        109,
    ]
    assert near_duplicates(nothing).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    expected = brute_force(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert as_tuples(near_duplicate_groups(spark, small_dir)) == sort_rows(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )
