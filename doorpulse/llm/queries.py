"""Corpus jobs. Each applies one operator with its production settings to the tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from doorpulse.llm.decontamination import find_leaks
from doorpulse.llm.exact_dedup import exact_duplicates
from doorpulse.llm.language_id import identify_languages, train_language_models
from doorpulse.llm.line_dedup import dedup_lines
from doorpulse.llm.packing import pack_documents
from doorpulse.llm.quality import score_quality
from doorpulse.llm.secret_scan import BASE_RULES, scan_secrets
from doorpulse.llm.simhash import near_duplicates
from doorpulse.llm.substring_dedup import dedup_substrings
from doorpulse.llm.toxicity import score_toxicity, train_toxicity_model
from doorpulse.sources.tables import Tables

SQL_FOLDER = Path(__file__).parent / "sql"
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file used for packing. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document so they can be removed before training.

    Returns the span count for each base rule, a digest of those spans, and all spans as kind:start:end.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(Tables(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more distinct texts, and report which lines were removed."""
    return dedup_lines(Tables(spark, data_dir)["documents"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and its component's minimum id (Hamming distance <= 2)."""
    groups = near_duplicates(Tables(spark, data_dir)["documents"])
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word window, and hash the remaining text."""
    deduplicated = dedup_substrings(Tables(spark, data_dir)["documents"])
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is suitable for training, given its text and site.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    tables = Tables(spark, data_dir)
    return score_quality(
        tables["documents"], tables["labels"], host="source", path="lang"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained row and size of each document's exact-duplicate group, ignoring whitespace differences."""
    return exact_duplicates(Tables(spark, data_dir)["documents"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability. Labels for a quarter of the ids are ``held_out`` for evaluation."""
    tables = Tables(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        tables["documents"], tables["labels"].filter(~held_out)
    )
    scores = score_toxicity(tables["documents"], model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the ids are ``held_out`` from training for evaluation."""
    documents = Tables(spark, data_dir)["documents"]
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase the benchmark, with the matched item ids and maximum match scores."""
    tables = Tables(spark, data_dir)
    return find_leaks(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "contaminated",
        col("matches.item_id").alias("item_ids"),
        *(
            coalesce(array_max(f"matches.{metric}"), lit(0.0)).alias(metric)
            for metric in ("cosine", "lcs", "answer")
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    return build_piece_manifest(
        pack_documents(
            Tables(spark, data_dir)["documents"], tokenizer_path(tokenizer_dir)
        )
    )


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's metadata and token id checksum, followed by ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split. Null ids are in no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
