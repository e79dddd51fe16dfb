"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Spark counts the 4-grams of all training texts and derives the lower orders from them. Each language's
model is a set of sorted hash arrays. A text is assigned the language with the lowest cross-entropy (bits
per character), and is rejected if that exceeds a threshold calibrated on held-out texts.

No n-grams are pruned. Models too large for one task are sharded by context. Each shard scores the
characters that follow its contexts, and a text's total cost in bits is the sum over all shards.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    percentile_approx,
    shiftrightunsigned,
    try_element_at,
)

from doorpulse.llm.batches import iter_chunks, mix_hash64, group_offsets, to_list_array
from doorpulse.llm.corpus import join_materialized, map_texts, texts
from doorpulse.operators.frames import union_all
from doorpulse.session import create_small_df, materialize_as_parquet

UNDETERMINED = "und"
SHARD_ENTRIES = 4_000_000
REJECT_RATE = 0.01

# Four 16-bit symbols are packed into one integer, with the last symbol in the lowest bits.
_ORDER, _BITS = 4, 16
_START, _SPACE = 0, ord(" ")
_HOLDOUT_MODULUS = 8
_REFERENCE_TEXT_LENGTH = 500
# The shard key is the n-gram's reversed context, so a context sorts next to the shorter ones it backs off to.
_SHARD_KEY_EXPR = (
    "(((gram >> 16) & 65535) << 32) | (((gram >> 32) & 65535) << 16) | (gram >>> 48)"
)
_SHARD_KEY_RANGE = range(1 << 48)


class HashArray(NamedTuple):
    """A numeric lookup table sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix_hash64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


# One (discounted n-gram probabilities, context backoff weights) pair per order, starting at order 1.
CharacterModel = list[tuple[HashArray, HashArray]]


class Shard(NamedTuple):
    """The part of each language's model needed to score n-grams whose shard key is in ``routes``."""

    routes: range
    models: list[CharacterModel]


class StoredModels(NamedTuple):
    """Materialized ``discounted`` probabilities keyed by ``lang``, ``length`` and ``gram``, with shard boundaries."""

    entries: DataFrame
    names: list[str]
    cuts: list[int]

    def shards(self) -> Iterator[Shard]:
        """Load shards one at a time. Always yields at least one."""
        shift = f"({_BITS} * ({_ORDER} - length))"
        for start, stop in pairwise(self.cuts):
            shard_filter = f"(({_SHARD_KEY_EXPR}) >> {shift}) BETWEEN ({start}L >> {shift}) AND ({stop - 1}L >> {shift})"
            table = self.entries.filter(shard_filter).toArrow()
            yield Shard(
                range(start, stop),
                [
                    _build_character_model(table.filter(pc.field("lang") == lang))
                    for lang in self.names
                ],
            )


class LanguageModels(NamedTuple):
    """Per-language models and baseline cross-entropies, with the rejection threshold for excess entropy."""

    models: StoredModels
    usual_bits: dict[str, float]
    tolerance: float


def train_language_models(
    examples: DataFrame,
    reject_rate: float = REJECT_RATE,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageModels:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``, including duplicates.

    The rejection threshold is calibrated on a held-out eighth of the texts, using models trained on the rest,
    so that about ``reject_rate`` of in-language texts are rejected. The final models use all texts and keep
    every n-gram. They are sent to tasks in shards of about ``shard_entries`` entries, with one scan of the
    texts per shard. Shard size does not affect the results.
    """
    labeled_df = examples.selectExpr(
        "string(lang) AS lang",
        "string(text) AS text",
        f"pmod(xxhash64(text), {_HOLDOUT_MODULUS}) = 0 AS held_back",
    ).filter(r"lang IS NOT NULL AND text RLIKE '\\pL'")
    schema = "lang string, held_back boolean, gram bigint, n bigint"
    ngram_counts = map_texts(
        labeled_df, partial(_count_ngrams, _build_alphabet()), schema
    )
    agg_exprs = F.sum("n").alias("final"), expr("sum(IF(held_back, 0, n)) AS trial")
    entries = _with_lower_orders(
        materialize_as_parquet(ngram_counts.groupBy("lang", "gram").agg(*agg_exprs))
    )
    final_models, calibration_models = _build_discounted_models(entries, shard_entries)
    return LanguageModels(
        final_models,
        *_calibrate_rejection(
            labeled_df.filter("held_back"), calibration_models, reject_rate
        ),
    )


def identify_languages(
    documents: DataFrame, language_models: LanguageModels
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, posterior ``score``, ``cross_entropy`` in bits, and ``rejected``.

    ``lang_pred`` is the most likely trained language, with ties broken by name. ``rejected`` marks texts that
    fit even that language poorly. Texts that are null, empty or contain no letters are labeled ``und`` and
    rejected with score 0, as are all texts if no language was trained. Rows are scored independently, and
    duplicates are preserved.
    """
    predictions = _predict_languages(
        texts(documents), language_models.models, "doc_id bigint"
    )
    is_rejected = expr(f"lang_pred = '{UNDETERMINED}'") | coalesce(
        col("excess") > language_models.tolerance, lit(False)
    )
    return _with_excess_entropy(predictions, language_models.usual_bits).select(
        "doc_id", "lang_pred", "score", "cross_entropy", is_rejected.alias("rejected")
    )


def compute_ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each packed 4-gram's last symbol given the first three, under each model."""
    probs = np.full((len(models), len(ngrams)), 2.0**-_BITS)
    for order in range(_ORDER):
        suffixes = ngrams & np.uint64(2 ** (_BITS * (order + 1)) - 1)
        hashes, ngram_indices = np.unique(mix_hash64(suffixes), return_inverse=True)
        contexts, context_indices = np.unique(
            mix_hash64(suffixes >> np.uint64(_BITS)), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            discounted, backoff_weights = model[order]
            model_probs *= backoff_weights.get(contexts, 1.0)[context_indices]
            model_probs += discounted.get(hashes, 0.0)[ngram_indices]
    return probs


def _with_lower_orders(highest_order_df: DataFrame) -> DataFrame:
    """Add lower-order n-grams and context totals. Lower orders use continuation counts (distinct preceding symbols)."""
    orders = [highest_order_df.withColumn("length", lit(_ORDER))]
    for length in range(_ORDER - 1, 0, -1):
        by_suffix = orders[-1].groupBy(
            "lang", expr(f"gram & {2 ** (_BITS * length) - 1}L AS gram")
        )
        continuation_counts = by_suffix.agg(
            count("*").alias("final"), expr("count_if(trial > 0) AS trial")
        )
        orders.append(continuation_counts.withColumn("length", lit(length)))
    key_cols = ["lang", "length", "context"]
    entries = materialize_as_parquet(
        union_all(orders).withColumn("context", shiftrightunsigned("gram", _BITS))
    )
    totals = entries.groupBy(key_cols).agg(
        F.sum("final").alias("final_total"), F.sum("trial").alias("trial_total")
    )
    return materialize_as_parquet(
        join_materialized(
            entries,
            materialize_as_parquet(totals),
            key_cols,
            "inner",
            "octet_length(lang)",
        ).drop("context")
    )


def _build_discounted_models(
    entries: DataFrame, shard_entries: int
) -> Iterator[StoredModels]:
    """Yield the final models, then the calibration models that exclude the held-out texts."""
    key_cols = ["lang", "length"]
    count_cols = ("final", "trial")
    n1_expr = "(count_if({0} = 1) + 1)"
    n2_expr = "(count_if({0} = 2) + 1)"
    discounts = (
        expr(
            f"{n1_expr} / ({n1_expr} + 2 * {n2_expr}) AS {{0}}_discount".format(
                count_col
            )
        )
        for count_col in count_cols
    )
    order_stats = materialize_as_parquet(
        entries.groupBy(key_cols).agg(count("*").alias("size"), *discounts)
    )
    sizes = order_stats.select("lang", "size").collect()
    languages = sorted({row.lang for row in sizes})
    boundaries = _compute_shard_boundaries(
        entries, shards=-(-sum(row.size for row in sizes) // shard_entries)
    )
    entries = join_materialized(
        entries, order_stats, key_cols, "inner", "octet_length(lang)"
    )
    for count_col in count_cols:
        discounted_expr = (
            f"({count_col} - {count_col}_discount) / {count_col}_total AS discounted"
        )
        yield StoredModels(
            entries.filter(f"{count_col} > 0").selectExpr(
                *key_cols, "gram", discounted_expr
            ),
            languages,
            boundaries,
        )


def _compute_shard_boundaries(entries: DataFrame, shards: int) -> list[int]:
    """Compute shard boundaries between contexts. A context has at most one entry per symbol and language."""
    quantiles = [i / shards for i in range(1, shards)]
    split_points = (
        entries.select(
            percentile_approx(expr(_SHARD_KEY_EXPR), quantiles, 100 * shards)
        ).first()[0]
        if quantiles
        else []
    )
    return sorted({_SHARD_KEY_RANGE.start, *split_points, _SHARD_KEY_RANGE.stop})


def _build_character_model(entries: pa.Table) -> CharacterModel:
    model = []
    for length in range(1, _ORDER + 1):
        order_entries = entries.filter(pc.field("length") == length)
        ngrams = order_entries["gram"].to_numpy().view(np.uint64)
        discounted = order_entries["discounted"].to_numpy()
        contexts, context_indices = np.unique(
            ngrams >> np.uint64(_BITS), return_inverse=True
        )
        model.append(
            (
                HashArray.of(ngrams, discounted),
                HashArray.of(contexts, 1 - np.bincount(context_indices, discounted)),
            )
        )
    return model


def _calibrate_rejection(
    holdout_df: DataFrame, models: StoredModels, reject_rate: float
) -> tuple[dict[str, float], float]:
    correct_df = materialize_as_parquet(
        _predict_languages(
            holdout_df.select("lang", "text"), models, "lang string"
        ).filter("lang = lang_pred")
    )
    baseline_entropy = dict(
        correct_df.groupBy("lang")
        .agg(percentile_approx("cross_entropy", 0.5))
        .collect()
    )
    tolerance = (
        _with_excess_entropy(correct_df, baseline_entropy)
        .select(percentile_approx("excess", 1 - reject_rate))
        .first()[0]
    )
    return baseline_entropy, tolerance or float("inf")


def _with_excess_entropy(
    predictions: DataFrame, baseline_entropy: dict[str, float]
) -> DataFrame:
    """Add ``excess``, the cross-entropy above baseline, scaled down for short texts because of their higher variance."""
    rows = (
        {"lang_pred": lang, "usual": bits} for lang, bits in baseline_entropy.items()
    )
    baseline_df = create_small_df(
        predictions.sparkSession, rows, "lang_pred string, usual double"
    )
    excess = expr(
        f"(cross_entropy - usual) * sqrt(symbols / (symbols + {_REFERENCE_TEXT_LENGTH}))"
    )
    return join_materialized(predictions, baseline_df, ["lang_pred"]).withColumn(
        "excess", excess
    )


def _predict_languages(
    df: DataFrame, models: StoredModels, passthrough_ddl: str
) -> DataFrame:
    languages = array(*map(lit, models.names)).cast("array<string>")
    best_lang = try_element_at(languages, expr("int(array_position(bits, fewest))"))
    return (
        _compute_total_bits(df, models, passthrough_ddl)
        .withColumn("fewest", expr("IF(symbols > 0, array_min(bits), NULL)"))
        .select(
            df.columns[0],
            coalesce(best_lang, lit(UNDETERMINED)).alias("lang_pred"),
            expr(
                "nvl2(fewest, 1 / aggregate(bits, 0D, (sum, own) -> sum + pow(2, fewest - own)), 0D) AS score"
            ),
            expr("try_divide(fewest, symbols) AS cross_entropy"),
            "symbols",
        )
    )


def _compute_total_bits(
    df: DataFrame, models: StoredModels, passthrough_ddl: str
) -> DataFrame:
    """Compute each row's number of ``symbols`` and their cost in ``bits`` per language, without shuffling the texts."""
    schema = f"{passthrough_ddl}, digest string, symbols bigint, bits array<double>"
    prepared_df = df.withColumns(
        {"text": expr(r"IF(text RLIKE '\\pL', text, '')"), "digest": md5("text")}
    )
    score_shard = lambda shard: materialize_as_parquet(
        map_texts(
            prepared_df, partial(_score_batches, _build_alphabet(), shard), schema
        )
    )
    first_scores, *other_scores = map(score_shard, models.shards())
    if not other_scores:
        return first_scores
    sums = array(*(F.sum(col("bits")[i]) for i in range(len(models.names))))
    other_totals = (
        union_all(scores.dropDuplicates(["digest"]) for scores in other_scores)
        .groupBy("digest")
        .agg(sums.alias("rest"))
    )
    joined_df = join_materialized(
        first_scores,
        materialize_as_parquet(other_totals),
        ["digest"],
        "inner",
        "32 + 8 * size(rest)",
    )
    return joined_df.withColumn(
        "bits", expr("zip_with(bits, rest, (one, other) -> one + other)")
    )


def _score_batches(
    alphabet: np.ndarray, shard: Shard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 << 20):
        ngrams, counts = _pack_ngrams(alphabet, chunk["text"])
        bits = np.zeros((len(chunk), len(shard.models)))
        if len(ngrams):
            encoded = pa.array(ngrams).dictionary_encode()
            has_ngrams = counts > 0
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            offsets = group_offsets(counts)[has_ngrams]
            for lang_index, costs in enumerate(
                _compute_ngram_costs(shard, encoded.dictionary.to_numpy())
            ):
                bits[has_ngrams, lang_index] = np.add.reduceat(
                    costs[ngram_indices], offsets
                )
        bits_by_language = to_list_array(
            bits.ravel(), np.full(len(chunk), len(shard.models))
        )
        yield chunk.drop_columns("text").append_column(
            "symbols", pa.array(counts)
        ).append_column("bits", bits_by_language)


def _compute_ngram_costs(shard: Shard, ngrams: np.ndarray) -> np.ndarray:
    """Return the cost in bits per language and n-gram, or 0 for n-grams that belong to another shard."""
    shard_keys = ngrams.view("<u2").reshape(-1, _ORDER)[:, 1:] @ np.array(
        [1 << 32, 1 << 16, 1]
    )
    in_shard = (shard_keys >= shard.routes.start) & (shard_keys < shard.routes.stop)
    costs = np.zeros((len(shard.models), len(ngrams)))
    costs[:, in_shard] = -np.log2(
        compute_ngram_probabilities(shard.models, ngrams[in_shard])
    )
    return costs


def _count_ngrams(
    alphabet: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 4 << 20):
        for lang, is_holdout in set(
            zip(chunk["lang"].to_pylist(), chunk["held_back"].to_pylist())
        ):
            in_group = pc.and_(
                pc.equal(chunk["lang"], lang), pc.equal(chunk["held_back"], is_holdout)
            )
            ngrams, counts = np.unique(
                _pack_ngrams(alphabet, chunk["text"].filter(in_group))[0],
                return_counts=True,
            )
            group_cols = {
                "lang": pa.repeat(lang, len(ngrams)),
                "held_back": pa.repeat(is_holdout, len(ngrams)),
            }
            yield pa.record_batch(
                {**group_cols, "gram": ngrams.view(np.int64), "n": counts}
            )


def _pack_ngrams(
    alphabet: np.ndarray, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed 4-grams of all texts and the number of 4-grams per text.

    Each text is left-padded with start symbols, and each word ends with a single space.
    """
    padding = _ORDER - 1
    padded = [f"{' ' * padding}{text} " for text in strings.to_pylist()]
    symbols = alphabet.take(np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"))
    symbols[
        group_offsets(np.fromiter(map(len, padded), np.int64))[:, None]
        + np.arange(padding)
    ] = _START
    symbols = symbols[(symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)]
    ngrams = np.zeros(len(symbols) - padding, np.uint64)
    for offset in range(_ORDER):
        ngrams <<= np.uint64(_BITS)
        ngrams |= symbols[offset : offset + len(ngrams)]
    counts = (
        np.diff(np.flatnonzero(symbols == _START)[::padding], append=len(symbols))
        - padding
    )
    return ngrams[symbols[padding:] != _START], counts


@cache
def _build_alphabet() -> np.ndarray:
    """Map each code point to a symbol: letters and marks are lowercased, and everything else becomes a space.

    The rare letters that do not fit in 16 bits share the 2,048 code points that Unicode reserves for surrogates.
    """
    symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(symbols)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            symbols[code_point] = lower if lower < 2**_BITS else 0xD800 + lower % 2048
    return symbols
