from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from doorpulse.session import materialize_as_parquet
from tests.llm.corpora import make_edge_case_rows, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row id version _salt block bit spans label score path host fingerprint first kept_text matches count"


@pytest.fixture(scope="session")
def awkward(spark) -> DataFrame:
    """Return the edge-case documents, with null sources and languages and columns that may cause name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("mine")) | {
        "source": expr("IF(doc_id % 2 = 0, 'site', NULL)"),
        "lang": expr("IF(doc_id > 104, 'xx', NULL)"),
    }
    return materialize_as_parquet(
        make_df(spark, make_edge_case_rows()).withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def nothing(awkward) -> DataFrame:
    return materialize_as_parquet(awkward.limit(0))
