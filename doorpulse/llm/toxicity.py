"""Toxicity scoring with a bidirectional GRU over word and character features.

Each word's input vector combines its word embedding, the mean embedding of its character trigrams, and
toxicity log-odds for the word and its short and long character n-grams, derived from counts aggregated in
Spark. The network scores every overlapping window of a text. Labels are document-level, so a text's logit is
a learned weighted mean of its top-k window logits, and training determines how much a single toxic window counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorpulse.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    iter_chunks,
    enumerate_groups,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    sigmoid,
    split_terms,
    group_offsets,
    hash_strings,
)
from doorpulse.llm.corpus import (
    clean_binary_labels,
    join_materialized,
    map_texts,
    texts,
)
from doorpulse.llm.gru import Adam, Weights, backward, forward, init_weights
from doorpulse.ml import SEED
from doorpulse.session import materialize_as_parquet

WINDOW_WORDS = 32
STRIDE_WORDS = 24
THRESHOLD = 0.3
MAX_TRAINING_ROWS = 3_000
MAX_TRAINING_BYTES = 16 << 20
TRAINING_STEPS = 200

_UNITS = 12
_EMBEDDING_SIZE = 6
_EMBEDDING_ROWS = 1 << 15
_GRAM_LENGTHS = (3, 6)
_INPUTS = 2 * _EMBEDDING_SIZE + 1 + 2 * len(_GRAM_LENGTHS)
_NUM_HASH_SLOTS = 1 << 21
_POOLED_WINDOWS = 4
_PRIOR_DOCUMENTS = 4
_SIGNIFICANCE_THRESHOLD = 2.5
_BATCH_PER_CLASS = 12
_LEARNING_RATE, _EMBEDDING_RATE = 0.02, 0.1
_WINDOW_BATCH_SIZE = 512


class ToxicityModel(NamedTuple):
    """GRU weights, hashed ``embeddings`` of shape (size, rows), and log-odds for each word and n-gram hash slot."""

    weights: Weights
    embeddings: np.ndarray
    log_odds: np.ndarray


class _SubwordFeatures(NamedTuple):
    """Hash slots for words and their character n-grams.

    ``grams`` has one row per n-gram size, concatenated across words. ``lengths`` holds each word's n-gram count.
    """

    words: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> _SubwordFeatures:
        lengths = self.lengths[indices]
        return _SubwordFeatures(
            self.words[indices],
            self.grams[:, concat_ranges(group_offsets(self.lengths)[indices], lengths)],
            lengths,
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train a model on texts joined to a ``toxic`` label (0 or 1) on ``doc_id``, ignoring duplicate examples.

    Word and n-gram counts use all labelled texts. The network is fitted on a hash-based sample of whole texts,
    capped at ``max_rows`` rows and ``max_bytes`` bytes, with half of each limit per class. If either class is
    missing, the model predicts a constant score: near 1 if all labels are toxic, otherwise near 0.
    """
    labelled_df = join_materialized(
        texts(documents),
        materialize_as_parquet(clean_binary_labels(labels, "toxic")),
        ["doc_id"],
        "inner",
    )
    hashed_df = labelled_df.selectExpr(
        "label", "text", "xxhash64(text) AS draw", "octet_length(text) AS size"
    )
    labelled_df = materialize_as_parquet(hashed_df.distinct())
    class_counts = {0: 0, 1: 0} | dict(labelled_df.groupBy("label").count().collect())
    base_rate = (class_counts[1] + 0.01) / (class_counts[0] + class_counts[1] + 1)
    slot_counts = np.zeros((2, _NUM_HASH_SLOTS), np.float32)
    partial_counts_df = map_texts(
        labelled_df.select("label", "text"),
        _count_slots,
        "label int, slot bigint, n bigint",
    )
    label, slot, n = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("label", "slot")
        .sum("n")
        .toArrow()
        .columns
    )
    slot_counts[label, slot] = n
    samples = [
        _sample_training_texts(
            labelled_df.filter(f"label = {label}"), max_rows // 2, max_bytes // 2
        )
        for label in (0, 1)
    ]
    return _fit(samples, slot_counts, base_rate, steps)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_windows`` and ``worst_window`` for each row.

    ``predicted`` is 1 when the score is at least ``threshold``. ``worst_window`` is the word offset of the
    highest-scoring window, with ties going to the earliest. A null or empty text is scored as one empty
    window. Rows, including duplicates, are scored independently and without a shuffle.
    """
    schema = "doc_id bigint, score double, n_windows bigint, worst_window bigint"
    scored_df = map_texts(texts(documents), partial(_score_batches, model), schema)
    return scored_df.selectExpr(
        "doc_id",
        "score",
        f"int(score >= {threshold}D) AS predicted",
        "n_windows",
        "worst_window",
    )


def _sample_training_texts(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Array:
    hash_literals = []
    for text_hash, size in (
        labelled_df.select("draw", "size").orderBy("draw").take(max_rows)
    ):
        if size <= max_bytes:
            hash_literals.append(f"{text_hash}L")
            max_bytes -= size
    sample = (
        labelled_df.filter(f"draw IN ({', '.join(hash_literals) or 'NULL'})")
        .select("draw", "text")
        .toArrow()
    )
    return sample.sort_by("draw")["text"].combine_chunks()


def _fit(
    samples: list[pa.Array], slot_counts: np.ndarray, base_rate: float, steps: int
) -> ToxicityModel:
    rng = np.random.default_rng(SEED)
    prior_logit = math.log(base_rate / (1 - base_rate))
    weights = init_weights(_INPUTS, _UNITS, rng) | {
        "pooling": np.zeros(_POOLED_WINDOWS, np.float32)
    }
    model = ToxicityModel(
        weights,
        np.zeros((_EMBEDDING_SIZE, _EMBEDDING_ROWS), np.float32),
        _compute_log_odds(slot_counts, base_rate),
    )
    if all(map(len, samples)):
        # Use leave-one-out counts to avoid target leakage: unseen texts don't contribute to the counts either.
        self_counts = np.eye(2, dtype=np.float32)[:, :, None]
        leave_one_out_models = [
            model._replace(
                log_odds=_compute_log_odds(
                    (slot_counts - self_count).clip(0), base_rate
                )
            )
            for self_count in self_counts
        ]
        optimizer = Adam(weights)
        for step in range(steps):
            batch = [
                sample.take(rng.integers(len(sample), size=_BATCH_PER_CLASS))
                for sample in samples
            ]
            _train_step(
                batch,
                leave_one_out_models,
                optimizer,
                pace=min(1.0, 2 * (1 - step / steps)),
            )
    else:
        weights["heads"][:] = 0
    # Batches are class-balanced, so correct the bias for the true base rate.
    weights["bias"] += prior_logit
    return model


def _train_step(
    batch: list[pa.Array], models: list[ToxicityModel], optimizer: Adam, pace: float
) -> None:
    """Run one gradient step on the highest-scoring windows of each text.

    ``batch`` and ``models`` are indexed by label. ``pace`` scales the learning rates.
    """
    total_gradients: Weights = {}
    for label, (class_texts, model) in enumerate(zip(batch, models)):
        words = split_terms(class_texts)
        features = _extract_subword_features(words.vocabulary)
        vectors, (windows, text_idx, _) = _build_word_vectors(
            model, features
        ), _build_windows(words)
        top_windows = windows[
            :,
            _select_top_windows(
                _compute_window_logits(model, vectors, windows), text_idx
            ).ravel(),
        ]
        trace = forward(
            model.weights, vectors[top_windows], _attention_mask(top_windows)
        )
        pool_weights = _pooling_weights(model)
        logits = trace.logits.reshape(len(class_texts), -1)
        errors = (sigmoid(logits @ pool_weights) - label) / (2 * len(class_texts))
        gradients, input_gradients = backward(
            model.weights, trace, np.outer(errors, pool_weights).ravel()
        )
        gradients["pooling"] = (
            errors @ (logits - (logits @ pool_weights)[:, None]) * pool_weights
        )
        total_gradients = {
            name: total_gradients.get(name, 0) + gradient
            for name, gradient in gradients.items()
        }

        active_features = features.take(top_windows[top_windows >= 0])
        updates = -pace * _EMBEDDING_RATE * input_gradients[top_windows >= 0]
        word_updates = updates[:, :_EMBEDDING_SIZE]
        subword_updates = updates[:, _EMBEDDING_SIZE : 2 * _EMBEDDING_SIZE]
        trigram_updates = np.repeat(
            subword_updates / active_features.lengths[:, None],
            active_features.lengths,
            axis=0,
        )
        np.add.at(
            model.embeddings.T, active_features.words % _EMBEDDING_ROWS, word_updates
        )
        np.add.at(
            model.embeddings.T,
            active_features.grams[0] % _EMBEDDING_ROWS,
            trigram_updates.astype(np.float32),
        )
    optimizer.step(total_gradients, pace * _LEARNING_RATE)


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 3 << 20):
        words = split_terms(chunk["text"])
        windows, text_idx, start = _build_windows(words)
        logits = _compute_window_logits(
            model,
            _build_word_vectors(model, _extract_subword_features(words.vocabulary)),
            windows,
        )
        top_idx = _select_top_windows(logits, text_idx)
        score = sigmoid(logits[top_idx].astype(np.float64) @ _pooling_weights(model))
        columns = {
            "score": score,
            "n_windows": np.bincount(text_idx),
            "worst_window": start[top_idx[:, 0]],
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each hash slot by label within one partition."""
    counts = np.zeros((2, _NUM_HASH_SLOTS), np.int64)
    for chunk in iter_chunks(batches):
        words = split_terms(chunk["text"])
        labels = chunk["label"].to_numpy()
        text_idx, word_ids = _distinct_pairs(words.owners(), words.ids)
        features = _extract_subword_features(words.vocabulary).take(word_ids)
        for pairs in (
            (text_idx, features.words),
            (np.repeat(text_idx, features.lengths), features.grams),
        ):
            slot_text_idx, slot = _distinct_pairs(*pairs)
            np.add.at(counts.ravel(), labels[slot_text_idx] * counts.shape[1] + slot, 1)
    label, slot = np.nonzero(counts)
    yield pa.record_batch(
        {"label": label.astype(np.int32), "slot": slot, "n": counts[label, slot]}
    )


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(high << 32 | low, axis=None)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_log_odds(slot_counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Compute each hash slot's smoothed log-odds of toxicity relative to the base rate.

    The value is 0 unless a likelihood-ratio test finds a significant increase. Otherwise the network would
    overfit to noise in a million non-toxic slots.
    """
    normalized_counts = slot_counts / np.float32([[1 - base_rate], [base_rate]])
    log_likelihood_ratio = (
        slot_counts
        * np.log((normalized_counts + 1e-9) / (slot_counts.sum(axis=0) + 1e-9))
    ).sum(axis=0)
    non_toxic, toxic = normalized_counts + _PRIOR_DOCUMENTS
    return np.log(toxic / non_toxic).clip(0) * (
        log_likelihood_ratio / _SIGNIFICANCE_THRESHOLD - 1
    ).clip(0, 1)


def _extract_subword_features(vocabulary: pa.Array) -> _SubwordFeatures:
    """Hash each word and its character n-grams into slots.

    One n-gram ends at each character and at the trailing space. Those near the start are truncated to prefixes.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 1
    joined = " ".join([*vocabulary.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = group_offsets(lengths)
    hashes, ngram_slots = code_points, []
    for n in range(2, max(_GRAM_LENGTHS) + 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = ord(" ")
        hashes = prefix_hashes * HASH_MULTIPLIER + code_points
        if n in _GRAM_LENGTHS:
            ngram_slots.append(
                mix_hash64(hashes).view(np.int64) & (_NUM_HASH_SLOTS - 1)
            )
    return _SubwordFeatures(
        hash_strings(vocabulary).view(np.int64) & (_NUM_HASH_SLOTS - 1),
        np.array(ngram_slots),
        lengths,
    )


def _build_word_vectors(model: ToxicityModel, features: _SubwordFeatures) -> np.ndarray:
    """Build the input vector for each word, followed by a row of zeros for padding."""
    starts = group_offsets(features.lengths)
    trigram_rows = features.grams[0] % _EMBEDDING_ROWS
    ngram_log_odds = model.log_odds[features.grams]
    columns = [
        *model.embeddings[:, features.words % _EMBEDDING_ROWS],
        *(
            np.add.reduceat(values[trigram_rows], starts) / features.lengths
            for values in model.embeddings
        ),
        model.log_odds[features.words],
        *np.add.reduceat(ngram_log_odds, starts, axis=1) / features.lengths,
        *np.maximum.reduceat(ngram_log_odds, starts, axis=1),
    ]
    vectors = np.zeros((len(starts) + 1, _INPUTS), np.float32)
    vectors[:-1] = np.array(columns, np.float32).T
    return vectors


def _build_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids of shape (step, window), padded with -1, plus each window's text index and start offset.

    The last window of each text is aligned to the end of that text.
    """
    max_start = np.maximum(words.counts - WINDOW_WORDS, 0)
    text_idx, window_idx = enumerate_groups(
        1 + (max_start + STRIDE_WORDS - 1) // STRIDE_WORDS
    )
    start = np.minimum(window_idx * STRIDE_WORDS, max_start[text_idx])
    step = np.arange(WINDOW_WORDS)[:, None]
    flat_idx = np.where(
        step < words.counts[text_idx],
        group_offsets(words.counts)[text_idx] + start + step,
        -1,
    )
    return np.append(words.ids, -1)[flat_idx], text_idx, start


def _attention_mask(windows: np.ndarray) -> np.ndarray:
    return (windows >= 0) | (np.arange(len(windows)) == 0)[:, None]


def _compute_window_logits(
    model: ToxicityModel, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = (
        windows[:, start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE)
    )
    return np.concatenate(
        [
            forward(
                model.weights, vectors.take(batch, axis=0), _attention_mask(batch)
            ).logits
            for batch in batches
        ]
    )


def _select_top_windows(logits: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return each text's top-k window indices by descending logit, repeating them if it has fewer than k."""
    counts = np.bincount(text_idx)
    return np.lexsort((-logits, text_idx))[
        group_offsets(counts)[:, None] + np.arange(_POOLED_WINDOWS) % counts[:, None]
    ]


def _pooling_weights(model: ToxicityModel) -> np.ndarray:
    exp_weights = np.exp(model.weights["pooling"])
    return exp_weights / exp_weights.sum()
