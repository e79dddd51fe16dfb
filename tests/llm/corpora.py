"""Small test corpora. All words, insults and credentials in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from doorpulse.llm.queries import SQL_FOLDER
from doorpulse.session import create_small_df
from doorpulse.sql_files import read_sql

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ne su ra ti vo be du".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def make_edge_case_rows() -> Rows:
    """Build rows with nulls, blanks, unusual whitespace, non-BMP characters, duplicate rows and IDs, and very long texts."""
    article = generate_text(1, 90)
    return [
        (100, None),
        (101, ""),
        (102, " \t\r\n\x0b\x0c"),
        (103, "one"),
        (104, "Ünï\xa0cöde İ \x1c\x85 \U0001d400\U0001f6aa \x00 é <|endoftext|> it's"),
        (105, article),
        (105, article),
        (106, article.replace(" ", "\n", 7)),
        (107, generate_text(2, 40)),
        (107, generate_text(3, 40)),
        (None, article),
        (None, None),
        (-(2**63), "123 ... !!!"),
        (108, generate_text(4, 200_000)),
        (109, "la " * 30_000),
    ]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(read_sql(name, SQL_FOLDER)))
