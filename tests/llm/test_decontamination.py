"""Tests comparing randomized SVD with exact SVD, and leak retrieval with brute-force search."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from doorpulse.llm import decontamination, latent
from doorpulse.llm.corpus import map_texts
from doorpulse.llm.decontamination import (
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from doorpulse.llm.latent import RANK, NUM_TERM_BUCKETS, Passages, fit_latent_space
from doorpulse.llm.queries import benchmark_leaks
from doorpulse.sources.tables import Tables
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_id,
    make_df,
    sort_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def generate_rare_words(rng: random.Random, count: int) -> list[str]:
    return [f"rare{rng.randrange(10**9)}" for _ in range(count)]


def find_leaked_pairs(
    spark, texts: list[list[str]], items: list[list[str]]
) -> set[tuple[int, int]]:
    documents, benchmark = (
        enumerate(map(" ".join, corpus)) for corpus in (texts, items)
    )
    leaks = find_leaks(
        make_df(spark, documents), make_df(spark, benchmark, ITEM_SCHEMA)
    )
    return set(
        map(tuple, leaks.selectExpr("doc_id", "explode(matches.item_id)").collect())
    )


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(200):
        left_seq, right_seq = (
            [rng.randrange(5) for _ in range(rng.randrange(80))] for _ in range(2)
        )
        table = np.zeros((len(left_seq) + 1, len(right_seq) + 1), int).tolist()
        for i, left in enumerate(left_seq):
            for j, right in enumerate(right_seq):
                table[i + 1][j + 1] = max(
                    table[i][j] + (left == right), table[i][j + 1], table[i + 1][j]
                )
        assert common_subsequence_length(left_seq, right_seq) == table[-1][-1]


def test_randomized_svd_recovers_leading_singular_values(spark):
    topics = [[f"{letter}{suffix}" for suffix in "ab"] for letter in "klmnop"]
    corpora = [
        [generate_text(seed, 70, topics[seed % 6]) for seed in seeds]
        for seeds in (range(60), range(100, 108))
    ]
    space = fit_latent_space(
        *(make_df(spark, enumerate(corpus)) for corpus in corpora), rank=6, passes=3
    )
    blocks = []
    for corpus in corpora:
        terms = Passages(pa.array(corpus)).terms
        weights = (
            np.array(
                [np.bincount(row, minlength=NUM_TERM_BUCKETS + 1) for row in terms]
            )
            * space.idf
        )
        blocks.append(
            weights
            / np.linalg.norm(weights, axis=1, keepdims=True)
            / np.sqrt(len(terms))
        )
    matrix = np.vstack(blocks)
    expected = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:6] ** 0.5
    np.testing.assert_allclose(space.singular_values, expected, rtol=0.01)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ space.basis, axis=0), expected, rtol=0.01
    )
    np.testing.assert_allclose(space.basis.T @ space.basis, np.eye(6), atol=1e-4)


def test_peak_driver_memory_is_bounded(spark):
    documents = make_df(spark, [(n, generate_text(n, 200)) for n in range(30)])
    benchmark = make_df(spark, [(1, generate_text(3, 200))], ITEM_SCHEMA)
    tracemalloc.start()
    try:
        leaks = find_leaks(documents, benchmark)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [row.doc_id for row in leaks.filter("contaminated").collect()] == [3]
    assert peak_bytes < 4 * NUM_TERM_BUCKETS * RANK * np.float32().itemsize


def test_only_candidate_texts_are_tokenized_twice(spark, monkeypatch):
    texts = [generate_text(n, 80) for n in range(20)]
    tokenized_texts = []
    item = " ".join(generate_rare_words(random.Random(11), 20))
    texts[5] += f" {item}"

    def map_texts_spy(df, func, schema):
        tokenized_texts.extend(row.text for row in df.collect() if "text" in df.columns)
        return map_texts(df, func, schema)

    for module in (decontamination, latent):
        monkeypatch.setattr(module, "map_texts", map_texts_spy)
    assert find_leaked_pairs(spark, [[text] for text in texts], [[item]]) == {(5, 0)}
    assert [tokenized_texts.count(text) for text in texts] == [
        1 + (n == 5) for n in range(20)
    ]


def test_passages_from_materialized_terms_match_passages_from_text(spark):
    texts = [
        "",
        "One",
        " ... ",
        "«Ünï» CODE, code",
        *(generate_text(n, n) for n in (15, 16, 17, 32, 33, 500)),
    ]
    stored_terms = (
        latent.materialize_terms(make_df(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")["terms"]
        .combine_chunks()
    )
    for offset, count in ((0, len(texts)), (0, 1), (3, 4)):
        actual = Passages(stored_terms.slice(offset, count))
        expected = Passages(pa.array(texts[offset : offset + count]))
        for name in ("segments", "terms", "owner", "start"):
            np.testing.assert_array_equal(
                getattr(actual, name), getattr(expected, name)
            )


def test_flags_quotes_excerpts_and_only_paraphrases_with_answer(spark, at_scale):
    question = generate_text(1, 30).split()
    answer = "forty zebras"
    paraphrase = " ".join(
        word if index % 3 else f"synonym{index}" for index, word in enumerate(question)
    )
    snippets = {
        1: ", ".join(question).upper(),
        2: f"{paraphrase} so it is Forty zebras.",
        3: paraphrase,
        4: f"{' '.join(sorted(question))} {answer}",
        5: answer,
        6: " ".join(generate_text(2, 200).split()[100:125]),
    }
    documents = make_df(
        spark,
        [
            (
                n,
                f"{generate_text(n + 10, 77)} {snippets.get(n, '')} {generate_text(n + 99, 50)}",
            )
            for n in range(60)
        ],
    )
    items = [
        (7, " ".join(question), answer),
        (8, generate_text(2, 200), None),
        (9, generate_text(10, 60), None),
    ]
    results = collect_by_id(
        find_leaks(
            documents,
            make_df(spark, items, f"{ITEM_SCHEMA}, answer string"),
            "answer",
            block_bytes=100,
        )
    )
    leaked_items = {
        n: [match.item_id for match in row.matches]
        for n, row in results.items()
        if row.contaminated
    }
    assert leaked_items == {0: [9], 1: [7], 2: [7], 6: [8]}


def test_recall_against_brute_force_on_edited_items(spark, small_dir):
    rng = random.Random(8)
    tokenize = lambda text: re.findall(r"[^\W_]+", text.lower())
    benchmark = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    items = {row["item_id"]: tokenize(row["text"]) for row in benchmark}
    rows, expected = [], set()
    for document in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        words, item_id = document["text"].split(), rng.choice(list(items))
        edits = (
            rng.choices([[word], [], ["other"], [word, "more"]], [17, 1, 1, 1])[0]
            for word in items[item_id]
        )
        edited = [word for edit in edits for word in edit]
        offset = rng.randrange(len(words) + 1)
        rows.append(
            (document["doc_id"], " ".join(words[:offset] + edited + words[offset:]))
        )
        if common_subsequence_length(items[item_id], edited) >= 0.8 * len(
            items[item_id]
        ):
            expected.add((document["doc_id"], item_id))
    leaks = find_leaks(make_df(spark, rows), Tables(spark, small_dir)["benchmark"])
    actual = set(
        map(tuple, leaks.selectExpr("doc_id", "explode(matches.item_id)").collect())
    )
    assert len(expected) > 800 and len(actual & expected) >= 0.98 * len(expected)


def test_excerpts_at_every_offset_match_brute_force(spark):
    def get_ngrams(words: list[str]) -> set[tuple[str, ...]]:
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    # Synthetic data: items consist of common words, and each text embeds an item excerpt between rare words.
    rng = random.Random(9)
    common_words = [f"common{n}" for n in range(40)]
    items = [rng.choices(common_words, k=70) for _ in range(3)]
    texts = []
    items.append(items[0][:35] + items[1][35:])
    for length in range(12, 17):
        for start in range(70 - length + 1):
            for offset in (start % 16, 16 + start % 32):
                prefix = generate_rare_words(rng, offset)
                suffix = generate_rare_words(rng, rng.choice([0, 5, 40]))
                texts.append(
                    prefix + rng.choice(items)[start : start + length] + suffix
                )
    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if get_ngrams(text) & get_ngrams(item)
    }
    actual = find_leaked_pairs(spark, texts, items)
    assert (
        len(expected) > 400 and actual == expected
    ), f"{len(actual & expected)} of {len(expected)} found"


def test_detects_leaks_regardless_of_surrounding_words(spark):
    # Synthetic data: exact, edited and reversed items, padded with one repeated rare word or many distinct ones.
    rng = random.Random(10)
    common_words = iter(f"common{n}" for n in range(100))
    items = [
        [next(common_words) for _ in range(length)]
        for length in (5, 12, 15, 16, 17, 18)
    ]
    texts, expected = [], set()
    for item_id, item in enumerate(items):
        edited = [
            "other" if index % 7 == 3 else word for index, word in enumerate(item)
        ]
        for offset in range(16, 32):
            for padding in (
                generate_rare_words(rng, 1) * 60,
                generate_rare_words(rng, 60),
            ):
                expected |= {(len(texts), item_id), (len(texts) + 1, item_id)}
                texts += [
                    padding[:offset] + words + padding[offset:]
                    for words in (item, edited, item[::-1])
                ]
    actual = find_leaked_pairs(spark, texts, items)
    assert actual == expected, f"{len(actual & expected)} of {len(expected)} found"


def test_handles_edge_cases_and_empty_input(spark, awkward, nothing):
    excerpt = " ".join(generate_text(1, 90).split()[20:45])
    suffix = generate_text(4, 200_000)[-150:]
    benchmark = make_df(
        spark,
        [(1, excerpt), (1, excerpt), (2, None), (3, ""), (None, suffix)],
        ITEM_SCHEMA,
    )
    clean_df = drop_contaminated(awkward, benchmark)
    expected = [
        row
        for row in make_edge_case_rows()
        if not any(item in (row[1] or "") for item in (excerpt, suffix))
    ]
    assert clean_df.columns == awkward.columns and sort_rows(
        clean_df.select("doc_id", "text").collect()
    ) == sort_rows(expected)
    assert find_leaks(awkward, benchmark.limit(0)).filter(
        "NOT contaminated"
    ).count() == len(make_edge_case_rows())
    assert find_leaks(nothing, benchmark).isEmpty()


def test_job_finds_exactly_the_quoted_items(spark, small_dir):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    documents = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: [n for n, item in items.items() if item in text]
        for doc_id, text in documents.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids for row in benchmark_leaks(spark, small_dir).collect()
    } == expected
