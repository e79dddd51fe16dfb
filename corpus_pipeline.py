"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the other tables.
All stages except the last preserve their input columns. Null texts are treated as empty and dropped in the
first stage, duplicate rows are dropped in the third, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from doorpulse.llm.decontamination import drop_contaminated
from doorpulse.llm.line_dedup import drop_recurring_lines
from doorpulse.llm.packing import pack_documents
from doorpulse.llm.quality import drop_low_quality
from doorpulse.llm.queries import build_piece_manifest, tokenizer_path
from doorpulse.llm.simhash import drop_near_duplicates
from doorpulse.session import materialize_as_parquet
from doorpulse.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return drop_low_quality(
        docs, Tables(spark, sf_dir)["labels"], host="source", path="lang"
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents with no remaining lines, and recompute ``n_chars``.

    The first document using a template keeps its lines. Otherwise an article with many edited copies would
    be removed from all of them before near-deduplication could keep one.
    """
    return drop_recurring_lines(docs, keep_first=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per piece with its token ids."""
    return build_piece_manifest(pack_documents(docs, tokenizer_path()), "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
