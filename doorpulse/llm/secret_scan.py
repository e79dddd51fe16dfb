"""Scan texts for credentials using only DataFrame functions.

Each rule's regex is converted to a trigram query and looked up in an inverted index. The regex then runs
only on the candidate rows, or on every row if it has no required trigrams.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from doorpulse.llm.corpus import join_materialized, texts
from doorpulse.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    search_postings,
    build_trigram_query,
    with_bitmap_position,
)
from doorpulse.session import materialize_as_parquet

_PREFIX_SUM_BLOCK_SIZE = 128


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. The pattern must behave the same in Java and Python and not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``group`` is under ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches an empty string")


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_login", r"(?<=://)[A-Za-z0-9._%-]+:[^\x00-\x20/@]+(?=@)"),
)


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) for every row.

    A span covers the full match, in zero-based code point offsets with an exclusive end. Spans of different
    kinds can overlap; they are sorted by start, with ties broken by rule order. Null and empty texts have no
    spans. Duplicate rows and rows that share an id are each verified against their own text.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    texts_df = texts(documents)
    queries = {
        f"rule_{rule_idx}": build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    if indexed_queries:
        trigrams = {
            trigram
            for query in indexed_queries.values()
            for clause in query
            for trigram in clause
        }
        candidates = materialize_as_parquet(
            search_postings(build_postings(texts_df, trigrams), indexed_queries)
        )
        texts_df = join_materialized(
            with_bitmap_position(texts_df),
            candidates,
            ["block"],
            width=str(8 * len(indexed_queries)),
        )

    rule_spans = []
    for rule_idx, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = (
            col(name).bitwiseAND(col("bit")) != 0
            if name in indexed_queries
            else lit(True)
        )
        rule_spans.append(
            when(
                coalesce(is_candidate, lit(False)), _find_verified_spans(rule, rule_idx)
            )
        )
    sorted_spans = sort_array(flatten(array_compact(F.array(*rule_spans))))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts_df.select("doc_id", spans.alias("spans"))


def _find_verified_spans(rule: Rule, rule_idx: int) -> Column:
    """Return the rule's match spans. Spark exposes no match offsets, so derive them from match and gap lengths."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    offset_deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    match_structs = arrays_zip(
        matches.alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
        _prefix_sums(array_compact(offset_deltas)).alias("end"),
    )
    spans = transform(
        F.filter(
            match_structs, lambda match: length(match["value"]) >= rule.min_length
        ),
        lambda match: struct(
            (match["end"] - length(match["match"])).alias("start"),
            lit(rule_idx).alias("rule"),
            lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )
    return when(text.rlike(rule.pattern), spans)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array, in blocks because each append copies the array."""

    def append_block_sums(totals: Column, block: Column) -> Column:
        initial = F.array(coalesce(try_element_at(totals, lit(-1)), lit(0)))
        block_sums = aggregate(block, initial.cast("array<bigint>"), _append_prefix_sum)
        return concat(totals, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

    def accumulate_blocks(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array), lit(_PREFIX_SUM_BLOCK_SIZE))
        empty_array = F.array().cast("array<bigint>")
        return aggregate(
            block_starts,
            empty_array,
            lambda totals, start: append_block_sums(
                totals, F.slice(array, start, _PREFIX_SUM_BLOCK_SIZE)
            ),
        )

    return _bind_once(values, accumulate_blocks)


def _append_prefix_sum(totals: Column, value: Column) -> Column:
    return concat(totals, F.array(element_at(totals, -1) + value))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), func)[0]
