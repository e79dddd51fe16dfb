"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each document's text. Aggregates over all documents then estimate the quality
of the other documents on the same path and host. Each level is shrunk toward its parent, with the amount of
shrinkage estimated from the between-site variance, so a site with few documents falls back to the global prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
    xxhash64,
)

from doorpulse.llm.batches import iter_chunks, run_start_mask, sigmoid, split_words
from doorpulse.llm.corpus import (
    DOC_TYPE,
    clean_binary_labels,
    select_keyed_texts,
    join_materialized,
    map_texts,
)
from doorpulse.session import materialize_as_parquet

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5

# Each feature is the fraction of a text's words that match the pattern.
_WORD_FEATURE_PATTERNS = {
    "without_letter": r"^\PL*$",
    "with_digit": r"\pN",
    "with_symbol": r"""[^\pL\pM\pN.,;:?'"()-]""",
    "with_stop": r"[.,;:?!]$",
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "short": r"^.{1,3}$",
}
FEATURES = (*_WORD_FEATURE_PATTERNS, "word_length", "stutter", "variety", "line_length")

_SMOOTHING_WORDS = 20
_SMOOTHING_DOCUMENTS = 10
_MAX_DEVIATION = 6
_L2_PENALTY = 0.1
_MAX_PRIOR_STRENGTH = 1e9


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and top-level path directory from a URL, for corpora that have URLs."""
    path = try_parse_url(url, lit("PATH"))
    return lower(try_parse_url(url, lit("HOST"))), regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, posterior ``score`` and ``keep`` per row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). The classifier is fitted on at most
    ``max_training_rows`` labelled rows, sampled by hash. Site statistics cover all rows, but each row is
    excluded from its own priors. Null hosts and paths form regular groups, and duplicate rows are counted
    separately. A text with no words scores 0, and ``threshold`` is inclusive. If the labels contain no
    negative examples, all texts with words are kept.
    """
    scored = _score_rows(
        select_keyed_texts(documents, *_site_keys(host, path)),
        labels,
        max_training_rows,
    )
    keep_expr = f"score >= {threshold} AS keep"
    return scored.selectExpr(
        "doc_id", "text_score", "host_prior", "path_prior", "score", keep_expr
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``keep``, with all their columns."""
    keyed_df = select_keyed_texts(
        documents, *_site_keys(host, path), struct("*").alias("row")
    )
    join_keys = ["doc", "path"]
    rejected = _score_rows(keyed_df.drop("row"), labels, max_training_rows).filter(
        f"score < {threshold}"
    )
    return join_materialized(
        keyed_df,
        materialize_as_parquet(rejected.select(join_keys).distinct()),
        join_keys,
        "anti",
    ).select("row.*")


def _site_keys(host: Column | str, path: Column | str) -> tuple[Column, Column]:
    return xxhash64(host).alias("host"), xxhash64(xxhash64(host), path).alias("path")


def _score_rows(
    keyed_df: DataFrame, labels: DataFrame, max_training_rows: int
) -> DataFrame:
    """Compute text scores, priors and posteriors. Texts are scanned once; later steps use only numeric features."""
    schema = f"doc_id bigint, host bigint, path bigint, doc {DOC_TYPE}, words bigint, "
    features_df = map_texts(
        keyed_df,
        _extract_features,
        schema + ", ".join(f"{name} float" for name in FEATURES),
    )
    features_df = materialize_as_parquet(
        join_materialized(
            features_df,
            materialize_as_parquet(clean_binary_labels(labels, "quality")),
            ["doc_id"],
        )
    )
    scored = (
        features_df.withColumn("logit", _fit_classifier(features_df, max_training_rows))
        .withColumn("text_score", expr("IF(words = 0, 0, 1 / (1 + exp(-logit)))"))
        .withColumn("evidence", coalesce("label", "text_score"))
    )
    agg_exprs = (
        count("*").alias("n"),
        F.sum("evidence").alias("total"),
        expr("sum(evidence * evidence) AS squares"),
    )
    path_stats = materialize_as_parquet(scored.groupBy("host", "path").agg(*agg_exprs))
    mean = path_stats.selectExpr(
        "(coalesce(sum(total), 0) + 0.5) / (coalesce(sum(n), 0) + 1)"
    ).first()[0]
    return (
        join_materialized(
            scored,
            materialize_as_parquet(_estimate_site_priors(path_stats, mean)),
            ["path"],
            "inner",
        )
        .withColumn(
            "path_prior",
            expr("(strength * host_prior + total - evidence) / (strength + n - 1)"),
        )
        .withColumn("path_prior", expr("least(greatest(path_prior, 1e-9), 1 - 1e-9)"))
        .withColumn(
            "shift",
            expr("ln(path_prior / (1 - path_prior))") - math.log(mean / (1 - mean)),
        )
        .withColumn("score", expr("IF(words = 0, 0, 1 / (1 + exp(-logit - shift)))"))
    )


def _estimate_site_priors(path_stats: DataFrame, mean: float) -> DataFrame:
    """Estimate each path's ``host_prior`` from the host's other paths, with ``strength`` as its pseudo-count."""
    host_strength, path_strength = _estimate_prior_strengths(path_stats, mean)
    # Cap a path's effective sample size at ``path_strength`` documents so large paths don't dominate their host.
    path_stats = path_stats.withColumn("weight", 1 / (1 / col("n") + 1 / path_strength))
    path_stats = path_stats.withColumn("vote", expr("weight * total / n"))
    host_stats = materialize_as_parquet(
        path_stats.groupBy("host").agg(
            F.sum("weight").alias("weights"), F.sum("vote").alias("votes")
        )
    )
    effective_count = host_strength + expr("weights - weight")
    return join_materialized(path_stats, host_stats, ["host"], "inner").select(
        "path",
        "n",
        "total",
        ((host_strength * mean + expr("votes - vote")) / effective_count).alias(
            "host_prior"
        ),
        (1 / (1 / effective_count + 1 / path_strength)).alias("strength"),
    )


def _estimate_prior_strengths(
    path_stats: DataFrame, mean: float
) -> tuple[float, float]:
    """Estimate the concentrations of the host and path Beta priors by the method of moments.

    The covariance of two documents on the same host is the between-host variance. On the same path, it also
    includes the between-path variance. Both covariances are computed from sums, without enumerating pairs.
    """
    centered = path_stats.selectExpr(
        "host",
        "n",
        f"n / (n + {_SMOOTHING_DOCUMENTS}) AS weight",
        f"total / n - {mean}D AS gap",
        f"squares - 2 * {mean}D * total + n * {mean**2}D AS spread",
    )
    host_moments = centered.groupBy("host").agg(
        expr("pow(sum(weight * gap), 2) - sum(pow(weight * gap, 2)) AS across"),
        expr("pow(sum(weight), 2) - sum(pow(weight, 2)) AS across_weight"),
        expr(
            "sum(IF(n > 1, pow(weight, 2) * (pow(n * gap, 2) - spread) / n / (n - 1), 0)) AS within"
        ),
        expr("sum(IF(n > 1, pow(weight, 2), 0)) AS within_weight"),
    )
    host_covariance, path_covariance = host_moments.selectExpr(
        *(
            f"greatest(try_divide(sum({name}), sum({name}_weight)), 0)"
            for name in ("across", "within")
        )
    ).first()

    def compute_strength(variance: float) -> float:
        return (
            min(max(mean * (1 - mean) / variance - 1, 1.0), _MAX_PRIOR_STRENGTH)
            if variance > 0
            else _MAX_PRIOR_STRENGTH
        )

    return compute_strength(host_covariance), compute_strength(
        path_covariance - host_covariance
    )


def _fit_classifier(features_df: DataFrame, max_rows: int) -> Column:
    """Fit the classifier and return a column expression for the log-odds that a text is high quality.

    Each feature has separate coefficients above and below its median. Deviations are damped for short
    texts, where they are mostly noise.
    """
    labelled = (
        features_df.filter("label IS NOT NULL AND words > 0")
        .orderBy(xxhash64("doc"))
        .limit(max_rows)
    )
    sample = labelled.select("label", "words", *FEATURES).toArrow()
    labels, word_counts, *feature_columns = (
        column.to_numpy().astype(np.float64) for column in sample.columns
    )
    if labels.all():
        return lit(math.log(len(labels) + 2))
    features = np.column_stack(feature_columns)
    medians = np.median(features, axis=0)
    scales = features.std(axis=0) + 0.01
    damped = (
        (word_counts / (word_counts + _SMOOTHING_WORDS))[:, None]
        * (features - medians)
        / scales
    )
    inputs = np.hstack([np.ones((len(labels), 1)), damped, -damped]).clip(
        0, _MAX_DEVIATION
    )
    intercept, *coefs = _fit_logistic_regression(inputs, labels)
    deviations = [
        f"{sign}(words / (words + {_SMOOTHING_WORDS}) * ({name} - {median}D) / {scale}D)"
        for sign in "+-"
        for name, median, scale in zip(FEATURES, medians, scales)
    ]
    terms = (
        f"{coef}D * least(greatest({deviation}, 0), {_MAX_DEVIATION})"
        for coef, deviation in zip(coefs, deviations)
    )
    return expr(f"{intercept}D + {' + '.join(terms)}")


def _fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with a capped step size."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _L2_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 << 20):
        words = split_words(chunk["text"])
        row_idx, word_counts = words.owners(), np.maximum(words.counts, 1)
        word_features = {
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in _WORD_FEATURE_PATTERNS.items()
        }
        word_features["word_length"] = pc.ln(pc.utf8_length(words.vocabulary))
        features = {
            name: np.bincount(
                row_idx, values.to_numpy(zero_copy_only=False)[words.ids], len(chunk)
            )
            / word_counts
            for name, values in word_features.items()
        }
        features["stutter"] = (
            np.bincount(
                row_idx[~run_start_mask(row_idx, words.ids)], minlength=len(chunk)
            )
            / word_counts
        )
        distinct_counts = np.bincount(
            row_idx[run_start_mask(np.sort(row_idx << 32 | words.ids))],
            minlength=len(chunk),
        )
        features["variety"] = np.log1p(distinct_counts) / np.log1p(word_counts)
        features["line_length"] = np.log(
            word_counts / (1 + pc.count_substring(chunk["text"], "\n").to_numpy())
        )
        keys = {name: chunk[name] for name in ("doc_id", "host", "path", "doc")}
        yield pa.record_batch(
            keys
            | {"words": words.counts}
            | {name: np.float32(features[name]) for name in FEATURES}
        )
