"""A trigram inverted index for finding candidate documents for a regular expression (Cox, 2012).

Postings are bitmaps over blocks of 64 document ids. This avoids skew from long posting lists, even for a
trigram found in every document, and makes intersecting postings a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    lit,
    lower,
    map_from_entries,
    struct,
    try_element_at,
)

# A Boolean query in disjunctive normal form: a text matches if it contains every trigram of any one clause.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset([frozenset()])

_MAX_ALTERNATIVES = 16


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query a lowercased text must satisfy to match the pattern, or ``MATCH_ALL`` if unconstrained."""
    return _analyze(regex_syntax.parse(pattern))[1]


def with_bitmap_position(df: DataFrame) -> DataFrame:
    """Add ``block`` and ``bit`` columns. Rows with the same id share a bit, which can only add false positives."""
    id_expr = "coalesce(doc_id, 0)"
    return df.selectExpr(
        "*", f"{id_expr} >> 6 AS block", f"shiftleft(1L, int({id_expr} & 63)) AS bit"
    )


def build_postings(df: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Index the given trigrams as rows of ``trigram``, ``block`` and ``bits``, the bitmap of matching documents."""
    query_trigrams = array(*map(lit, sorted(trigrams))).cast("array<string>")
    matched_trigrams = F.filter(
        query_trigrams, lambda trigram: contains(col("lowered"), trigram)
    )
    return (
        with_bitmap_position(df)
        .select("block", "bit", lower("text").alias("lowered"))
        .select("block", "bit", explode(matched_trigrams).alias("trigram"))
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("bits"))
    )


def search_postings(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap column of matching documents per query."""

    def build_query_bitmap(query: Query) -> Column:
        get_posting = lambda trigram: coalesce(
            try_element_at("postings", lit(trigram)), lit(0)
        )
        return reduce(
            Column.bitwiseOR,
            (
                reduce(Column.bitwiseAND, map(get_posting, sorted(clause)))
                for clause in query
            ),
        )

    return (
        postings.groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bits"))).alias("postings")
        )
        .select(
            "block",
            *(build_query_bitmap(query).alias(name) for name, query in queries.items()),
        )
        .filter(reduce(Column.bitwiseOR, map(col, queries)) != 0)
    )


def _analyze(sequence: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return a parsed pattern's exact match set (None if unknown or too large) and the query its matches satisfy."""
    literals, is_exact, query = {""}, True, MATCH_ALL
    for operator, argument in sequence:
        strings, item_query = _analyze_item(operator.name, argument)
        if strings is not None and len(literals) * len(strings) <= _MAX_ALTERNATIVES:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(literals)), item_query
            )
            literals, is_exact = strings or {""}, False
    return literals if is_exact else None, _and_queries(
        query, _query_from_strings(literals)
    )


def _analyze_item(operator: str, argument) -> tuple[set[str] | None, Query]:
    if operator == "LITERAL" and argument < 128:
        return {chr(argument).lower()}, MATCH_ALL
    if operator == "IN" and all(
        opcode.name == "LITERAL" and code_point < 128 for opcode, code_point in argument
    ):
        return {chr(code_point).lower() for _, code_point in argument}, MATCH_ALL
    if operator in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, MATCH_ALL
    if operator == "SUBPATTERN":
        return _analyze(argument[-1])
    if operator == "BRANCH":
        strings, queries = zip(*map(_analyze, argument[1]))
        return None if None in strings else set().union(*strings), _simplify_query(
            frozenset().union(*queries)
        )
    if operator.endswith("_REPEAT"):
        min_repeats, max_repeats, subpattern = argument
        strings, query = _analyze(subpattern)
        if min_repeats:
            return strings if max_repeats == 1 else None, query
        if max_repeats == 1 and strings is not None:
            return strings | {""}, MATCH_ALL
    return None, MATCH_ALL


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_query(
        {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings}
    )


def _and_queries(left: Query, right: Query) -> Query:
    """AND two queries, falling back to the smaller one if the result has too many clauses. Neither loses matches."""
    product = _simplify_query(
        {left_clause | right_clause for left_clause in left for right_clause in right}
    )
    return (
        product
        if len(product) <= max(_MAX_ALTERNATIVES, len(left), len(right))
        else min(left, right, key=len)
    )


def _simplify_query(clauses: set[frozenset[str]] | Query) -> Query:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
