"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by cosine
similarity. Surrounding text can dilute the similarity of an excerpt or a short item, so passages are also
looked up in two exact indexes of the benchmark: an n-gram index and an inverted term index. Each candidate is
verified on its surrounding text, using the longest common subsequence (LCS) with the item and answer coverage.

The corpus is tokenized into hashed terms once, and these are reused for fitting and retrieval. Only texts
with a candidate are tokenized again, for verification against their exact words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, struct

from doorpulse.llm.batches import (
    HASH_MULTIPLIER,
    iter_chunks,
    concat_ranges,
    release_memory,
    run_start_mask,
    group_offsets,
)
from doorpulse.llm.corpus import (
    DOC_TYPE,
    select_keyed_texts,
    join_materialized,
    map_texts,
    exclude_documents,
)
from doorpulse.llm.latent import (
    PASSAGE_WORDS,
    RANK,
    NUM_TERM_BUCKETS,
    LatentSpace,
    Passages,
    fit_latent_space,
    materialize_terms,
    iter_term_chunks,
    hashes_to_terms,
)
from doorpulse.operators.frames import union_all
from doorpulse.session import sent_to_tasks, materialize_as_parquet

BLOCK_BYTES = 1 << 20

_TRAILING_WORDS = 8
_COMMON_DIRECTIONS = 16
_ITEM_BYTES = 64
_SCORE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 12
_POSTING_BATCH_SIZE = 1 << 15
_NGRAM_BATCH_SIZE = 1 << 14
_FILTER_BITS = 22
# Latent cosine similarity is approximate, so it only needs to reach this fraction of the exact threshold.
_LATENT_MARGIN = 0.8
_MATCH_SCHEMA = pa.schema(
    {"row": pa.int64(), "item": pa.int64()}
    | dict.fromkeys(("cosine", "lcs", "answer"), pa.float64())
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a benchmark item as leaked.

    A passage is a candidate if its TF-IDF cosine similarity with an item passage reaches ``min_cosine``; the
    threshold is lower for items shorter than a passage. It is also a candidate, regardless of its other terms,
    if it covers that fraction of the item passage's squared IDF weight. A leak is confirmed if the LCS ratio
    reaches ``quoted``, or if it reaches ``paraphrased`` and IDF-weighted answer coverage reaches ``answered``.
    To catch excerpts of long items, ``excerpt_words`` consecutive matching words also suffice at any similarity.
    """

    min_cosine: float = 0.35
    quoted: float = 0.8
    paraphrased: float = 0.5
    answered: float = 0.5
    excerpt_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = RANK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (``item_id``, ``cosine``, ``lcs``, ``answer``) per row.

    ``benchmark`` must have ``item_id`` and ``text``. Answers come from ``answer_column``, falling back to the
    item's last eight words. Case and punctuation are ignored. Null or empty texts and items never match, and
    an empty benchmark flags no rows. Duplicate rows get the same result, and all matches are listed, sorted by
    item id. The benchmark is sent to tasks in blocks of about ``block_bytes``, with one search per block.
    """
    keyed_df = select_keyed_texts(documents)
    leaks_df = _find_benchmark_matches(
        keyed_df, benchmark, answer_column, criteria, rank, block_bytes
    )
    return join_materialized(
        keyed_df.drop("text"), leaks_df, ["doc"], width="48 * size(matches)"
    ).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop documents that ``find_leaks`` would flag as contaminated, preserving all columns."""
    return exclude_documents(
        documents,
        _find_benchmark_matches(
            select_keyed_texts(documents),
            benchmark,
            answer_column,
            criteria,
            RANK,
            BLOCK_BYTES,
        ),
    )


def common_subsequence_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Compute the longest common subsequence length with a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        dp_row = (dp_row + (dp_row & mask) | dp_row & ~mask) & full_mask
    return len(item) - dp_row.bit_count()


def _find_benchmark_matches(
    keyed_df: DataFrame,
    benchmark: DataFrame,
    answer: str | None,
    criteria: LeakCriteria,
    rank: int,
    block_bytes: int,
) -> DataFrame:
    string_or_empty = lambda column: coalesce(column.cast("string"), lit(""))
    items_df = materialize_as_parquet(
        benchmark.select(
            col("item_id").cast("bigint"),
            string_or_empty(col("text")).alias("text"),
            string_or_empty(col(answer) if answer else lit(None)).alias("answer"),
        ).distinct()
    )
    terms_df = materialize_terms(keyed_df.select("doc", "text"))
    with sent_to_tasks(
        keyed_df.sparkSession, tuple(fit_latent_space(terms_df, items_df, rank))
    ) as space:
        release_memory()
        matches_df = union_all(
            _find_block_matches(keyed_df, terms_df, space, block, criteria)
            for block in _iter_benchmark_blocks(items_df, block_bytes)
        )
    sorted_matches = sort_array(
        collect_set(struct("item_id", "cosine", "lcs", "answer"))
    )
    return materialize_as_parquet(
        matches_df.groupBy("doc").agg(sorted_matches.alias("matches"))
    )


def _find_block_matches(
    keyed_df: DataFrame,
    terms_df: DataFrame,
    space: Broadcast[tuple],
    block: pa.RecordBatch,
    criteria: LeakCriteria,
) -> DataFrame:
    candidate_keys = materialize_as_parquet(
        map_texts(
            terms_df,
            partial(_filter_candidate_batches, space, block, criteria),
            f"doc {DOC_TYPE}",
        ).distinct()
    )
    candidate_texts = join_materialized(
        keyed_df.select("doc", "text"), candidate_keys, ["doc"], "semi"
    ).hint("rebalance")
    schema = f"doc {DOC_TYPE}, item_id bigint, cosine double, lcs double, answer double"
    return materialize_as_parquet(
        map_texts(
            candidate_texts, partial(_search_batches, space, block, criteria), schema
        )
    )


def _iter_benchmark_blocks(
    items_df: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield items in blocks of about ``block_bytes``, holding one at a time. Always yields at least one block."""
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
    )
    block, size = [], 0
    for item in items_df.toLocalIterator():
        if size >= block_bytes:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, size = [], 0
        block.append(item.asDict())
        size += _ITEM_BYTES + len(item.text.encode()) + len(item.answer.encode())
    yield pa.RecordBatch.from_pylist(block, schema)


def _filter_candidate_batches(
    space: Broadcast[tuple],
    block: pa.RecordBatch,
    criteria: LeakCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    searcher = _BlockSearcher(LatentSpace(*space.value), block, criteria, by_terms=True)
    for chunk in iter_term_chunks(batches):
        yield chunk.select(["doc"]).filter(
            searcher.has_candidates(Passages(chunk["terms"]))
        )


def _search_batches(
    space: Broadcast[tuple],
    block: pa.RecordBatch,
    criteria: LeakCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    searcher = _BlockSearcher(LatentSpace(*space.value), block, criteria)
    for chunk in iter_chunks(batches, 2 << 20):
        matches = pa.RecordBatch.from_pylist(
            list(searcher.leaks(Passages(chunk["text"]))), _MATCH_SCHEMA
        )
        keys = {
            "doc": chunk["doc"].take(matches["row"]),
            "item_id": block["item_id"].take(matches["item"]),
        }
        yield pa.record_batch(
            keys | {name: matches[name] for name in ("cosine", "lcs", "answer")}
        )


class _NgramIndex:
    """Index from hashed n-grams of ``length`` words to the benchmark passages in which they start."""

    def __init__(self, items: Passages, length: int, by_terms: bool):
        keys = _hash_ngrams(
            hashes_to_terms(items.hashes) if by_terms else items.hashes, length
        )
        queries = items.holding(np.arange(len(keys)), length)
        self.keys, self.queries = _distinct_pairs(
            keys[queries >= 0], queries[queries >= 0]
        )
        self.length = length
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> (64 - _FILTER_BITS)] = True

    def pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (document passage, benchmark passage) pairs in which the same n-gram starts."""
        keys = _hash_ngrams(passages.hashes, self.length)
        positions = np.flatnonzero(
            self.filter.take((keys >> (64 - _FILTER_BITS)).view(np.int64))
        )
        rows = passages.holding(positions, self.length)
        rows, keys = _distinct_pairs(rows[rows >= 0], keys[positions[rows >= 0]])
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        for ngram_idx, posting_idx in _iter_range_chunks(
            starts, ends - starts, _PAIR_BATCH_SIZE
        ):
            yield _distinct_pairs(rows[ngram_idx], self.queries[posting_idx])


class _TermIndex:
    """Inverted index for finding passages that cover at least ``min_overlap`` of a benchmark passage's weight.

    To avoid long posting lists for common words, each benchmark passage's lowest-weight terms, up to a third of
    ``min_overlap``, are not indexed. They are assumed present, then verified for pairs that reach the threshold.
    """

    def __init__(self, items: Passages, idf: np.ndarray, min_overlap: float):
        self.terms = np.take_along_axis(
            items.terms, np.argsort(idf[items.terms]), axis=1
        )
        self.share = min_overlap
        self.weights = idf[self.terms] ** 2
        self.weights /= self.weights.sum(axis=1, keepdims=True)
        is_indexed = self.weights.cumsum(axis=1) > min_overlap / 3
        self.needed = min_overlap - (self.weights * ~is_indexed).sum(axis=1)
        order = np.argsort(self.terms[is_indexed])
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` take a much slower path.
        self.queries, self.gains = np.nonzero(is_indexed)[0][order], self.weights[
            is_indexed
        ][order].astype(np.float32)
        self.counts = np.bincount(
            self.terms[is_indexed], minlength=NUM_TERM_BUCKETS + 1
        )
        self.starts, self.is_listed = group_offsets(self.counts), self.counts > 0

    def pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of passage pairs that meet the overlap threshold. Repeated words count once."""
        lookup_mask = self.is_listed.take(passages.terms) & passages.is_new_term
        num_queries = len(self.terms)
        batch_size = max(1, _SCORE_BATCH_SIZE // max(1, num_queries))
        for offset in range(0, len(lookup_mask), batch_size):
            terms = passages.terms[offset : offset + batch_size]
            positions = np.flatnonzero(lookup_mask[offset : offset + batch_size])
            hits = terms.take(positions)
            row_offsets = positions // PASSAGE_WORDS * num_queries
            scores = np.zeros((len(terms), num_queries), np.float32)
            for hit_idx, posting_idx in _iter_range_chunks(
                self.starts[hits], self.counts[hits], _POSTING_BATCH_SIZE
            ):
                np.add.at(
                    scores.ravel(),
                    row_offsets[hit_idx] + self.queries[posting_idx],
                    self.gains[posting_idx],
                )
            for row, query in _iter_nonzero_chunks(scores >= self.needed):
                is_present = (
                    terms[row][:, :, None] == self.terms[query][:, None, :]
                ).any(axis=1)
                is_candidate = (self.weights[query] * is_present).sum(
                    axis=1
                ) >= self.share
                yield offset + row[is_candidate], query[is_candidate]


class _BlockSearcher:
    """Searches a task's texts, or their materialized terms if ``by_terms`` is set, against one benchmark block."""

    def __init__(
        self,
        space: LatentSpace,
        block: pa.RecordBatch,
        criteria: LeakCriteria,
        by_terms: bool = False,
    ):
        self.idf = space.idf
        self.table = space.idf[:, None] * space.basis
        self.criteria = criteria
        self.items = Passages(block["text"])
        self.answers = Passages(block["answer"])
        self.norms = self.items.norms(self.idf)
        fill_ratio = (self.items.terms < NUM_TERM_BUCKETS).mean(axis=1)
        self.least = criteria.min_cosine * np.sqrt(fill_ratio)
        # The leading components capture what all texts have in common. The rest approximate item-specific
        # content, so rescale them to give an exact copy of the item a cosine similarity of 1.
        common, specific = np.hsplit(
            self.items.times(self.table) / self.norms[:, None], [_COMMON_DIRECTIONS]
        )
        specific *= (
            (1 - (common**2).sum(axis=1)) / np.maximum((specific**2).sum(axis=1), 1e-6)
        )[:, None]
        self.queries = (
            np.hstack([common, specific]) / (self.least * _LATENT_MARGIN)[:, None]
        ).astype(np.float32)
        self.excerpts = _NgramIndex(self.items, criteria.excerpt_words, by_terms)
        self.overlaps = _TermIndex(self.items, self.idf, criteria.min_cosine)

    def has_candidates(self, passages: Passages) -> np.ndarray:
        """Return a mask of the texts that have at least one candidate passage."""
        has_candidate = np.zeros(len(passages.counts), bool)
        for passage, _, _ in self._candidates(passages):
            has_candidate[passages.owner[passage]] = True
        return has_candidate

    def leaks(self, passages: Passages) -> Iterator[dict]:
        """Yield the best-scoring match for each (text, leaked item) pair."""

        # Both indexes and the latent search can return the same pair, so cache its verification result.
        @lru_cache(_PAIR_BATCH_SIZE)
        def verify_candidate(passage: int, query: int) -> tuple[float, float] | None:
            return self._evidence(
                passages.words_of(passages.owner[passage]),
                passages.start[passage],
                query,
            )

        best_scores: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, query, cosine in self._candidates(passages):
            key = int(passages.owner[passage]), int(self.items.owner[query])
            if scores := verify_candidate(passage, query):
                best_scores[key] = max(best_scores.get(key, ()), (*scores, cosine))
        for (row, item), (lcs_ratio, answer_coverage, cosine) in best_scores.items():
            yield {
                "row": row,
                "item": item,
                "cosine": min(cosine, 1.0),
                "lcs": lcs_ratio,
                "answer": answer_coverage,
            }

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield pairs from both indexes, then latent-space neighbors that meet the exact cosine threshold."""
        norms = passages.norms(self.idf)
        for row, query in chain(
            self.excerpts.pairs(passages), self.overlaps.pairs(passages)
        ):
            yield from zip(
                row.tolist(),
                query.tolist(),
                self._cosines(passages.terms[row], norms[row], query).tolist(),
            )
        for row, query in self._close_pairs(passages, norms):
            cosine = self._cosines(passages.terms[row], norms[row], query)
            is_candidate = cosine >= self.least[query]
            yield from zip(
                row[is_candidate].tolist(),
                query[is_candidate].tolist(),
                cosine[is_candidate].tolist(),
            )

    def _close_pairs(
        self, passages: Passages, norms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        embeddings = passages.times(self.table)
        embeddings /= norms[:, None]
        batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(self.queries)))
        for offset in range(0, len(embeddings), batch_size):
            for row, query in _iter_nonzero_chunks(
                embeddings[offset : offset + batch_size] @ self.queries.T >= 1
            ):
                yield offset + row, query

    def _cosines(
        self, terms: np.ndarray, norms: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        match_counts = (terms[:, None, :] == self.items.terms[query][:, :, None]).sum(
            axis=1, dtype=np.uint8
        )
        return (match_counts * self.idf[terms] ** 2).sum(axis=1) / (
            norms * self.norms[query]
        )

    def _evidence(
        self, text: np.ndarray, start: int, query: int
    ) -> tuple[float, float] | None:
        """Return the LCS ratio and answer coverage if the item has leaked near the candidate, otherwise None."""
        item_idx = self.items.owner[query]
        item, answer = self.items.words_of(item_idx), self.answers.words_of(item_idx)
        item_start = start - self.items.start[query]
        padding = PASSAGE_WORDS + len(item) // 4
        window = text[
            max(item_start - padding, 0) : item_start
            + len(item)
            + len(answer)
            + padding
        ]
        answer = answer if len(answer) else item[-_TRAILING_WORDS:]
        weights = self.idf[hashes_to_terms(answer)]
        window_words = set(window.tolist())
        criteria = self.criteria
        lcs_ratio = common_subsequence_length(item.tolist(), window.tolist()) / len(
            item
        )
        answer_coverage = float(
            weights[[word in window_words for word in answer.tolist()]].sum()
            / weights.sum()
        )
        is_leak = (
            lcs_ratio >= criteria.quoted
            or (
                lcs_ratio >= criteria.paraphrased
                and answer_coverage >= criteria.answered
            )
            or not _extract_ngrams(item, criteria.excerpt_words).isdisjoint(
                _extract_ngrams(window, criteria.excerpt_words)
            )
        )
        return (lcs_ratio, answer_coverage) if is_leak else None


def _extract_ngrams(words: np.ndarray, length: int) -> set[bytes]:
    return {
        words[start : start + length].tobytes()
        for start in range(len(words) - length + 1)
    }


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(0, len(hashes), _NGRAM_BATCH_SIZE):
        batch_hashes = hashes[offset : offset + _NGRAM_BATCH_SIZE]
        batch_words = words[offset : offset + len(batch_hashes) + length].astype(
            np.uint64
        )
        for position in range(length):
            batch_hashes ^= batch_words[position : position + len(batch_hashes)]
            batch_hashes *= HASH_MULTIPLIER
    return hashes


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (left, right) pairs."""
    order = np.lexsort((right, left))
    order = order[run_start_mask(left[order], right[order])]
    return left[order], right[order]


def _iter_range_chunks(
    starts: np.ndarray, counts: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the ranges ``[start, start + count)`` into (range indices, values) chunks of about ``size`` elements."""
    chunk_starts = np.flatnonzero(run_start_mask(group_offsets(counts) // size))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(counts)]):
        yield np.repeat(np.arange(start, end), counts[start:end]), concat_ranges(
            starts[start:end], counts[start:end]
        )


def _iter_nonzero_chunks(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of a 2D mask's true entries in bounded batches."""
    flat_indices = np.flatnonzero(mask)
    for offset in range(0, len(flat_indices), _PAIR_BATCH_SIZE):
        yield np.divmod(flat_indices[offset : offset + _PAIR_BATCH_SIZE], mask.shape[1])
