"""Boilerplate line removal using a log-template tree.

As in a fixed-depth log parser (He et al., 2017), each line is routed to a leaf by its token count and leading
tokens, and its variable fields are replaced with wildcards. Instead of updating leaves line by line, this
module separates variable fields from constants by counting tokens per position. The result is therefore
independent of row order, and no leaf has to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    regexp_replace,
    sort_array,
    when,
)

from doorpulse.llm.corpus import (
    select_keyed_texts,
    join_materialized,
    select_keyed_rows,
)
from doorpulse.session import materialize_as_parquet

WILDCARD = "<*>"
MIN_DOCUMENTS = 5

# Email addresses, URLs and tokens containing a digit are treated as variable fields in any position.
_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_FIELD_PATTERN = rf"(?<!\S)(?=\S*?(?:{_VARIABLE_MARKER_PATTERN}))\S+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalizing lines into templates.

    ``leading_tokens`` is the tree depth below the token count level. A line is generalized only if at least
    a ``similarity`` fraction of its tokens, and at least ``min_constants`` tokens, remain constant.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 4


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Drop lines whose template occurs in at least ``min_documents`` distinct texts.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and the
    zero-based ``dropped_lines``. Identical texts, including duplicate rows, count once because they are
    duplicates rather than boilerplate. With ``keep_first``, each template's lines are kept in the document
    with the smallest ID and in its duplicates, so identical texts stay identical. Blank lines are always
    kept. A null or empty text is returned as an empty string with zero lines.
    """
    return _with_deduplicated_text(
        select_keyed_texts(documents), min_documents, keep_first, tree
    ).selectExpr(
        "doc_id",
        "kept_text AS text",
        r"IF(text = '', 0L, size(split(text, '\n'))) AS n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "dropped_lines",
    )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove boilerplate from ``text`` as in ``dedup_lines``, and drop documents that become blank as a result."""
    return (
        _with_deduplicated_text(
            select_keyed_rows(documents), min_documents, keep_first, tree
        )
        .filter(r"size(dropped_lines) = 0 OR kept_text RLIKE '\\S'")
        .select(
            col("row")
            .withField("text", expr("IF(size(dropped_lines) = 0, row.text, kept_text)"))
            .alias("row")
        )
        .select("row.*")
    )


def extract_line_templates(
    keyed_df: DataFrame, min_lines: int = 2, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``doc``, ``line_no`` and the ``template`` hash for each non-blank line in ``keyed_df``.

    Template inference is skipped for leaves with fewer than ``min_lines`` lines or only one distinct token sequence.
    """
    lines = _parse_lines(keyed_df, tree)
    line_hashes = materialize_as_parquet(lines.drop("tokens"))
    leaves = line_hashes.groupBy("leaf").agg(
        expr(f"count(*) >= {min_lines} AND min(wording) < max(wording) AS mixed")
    )
    candidate_lines = join_materialized(
        lines,
        materialize_as_parquet(leaves.filter("mixed").select("leaf")),
        ["leaf"],
        "semi",
    )
    distinct_lines = materialize_as_parquet(
        candidate_lines.selectExpr(
            "leaf", "wording", "array_join(tokens, ' ') AS line"
        ).distinct()
    )
    templated_lines = join_materialized(
        line_hashes,
        materialize_as_parquet(_infer_templates(distinct_lines, tree)),
        ["wording"],
    )
    return templated_lines.selectExpr(
        "doc", "line_no", "coalesce(template, wording) AS template"
    )


def _parse_lines(keyed_df: DataFrame, tree: TemplateTree) -> DataFrame:
    line = col("line")
    masked = when(
        line.rlike(_VARIABLE_MARKER_PATTERN),
        regexp_replace(line, _VARIABLE_FIELD_PATTERN, WILDCARD),
    ).otherwise(line)
    return (
        keyed_df.selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .filter(line.rlike(r"\S"))
        .withColumn("masked", masked)
        # A line with only variable fields, such as a row of numbers, has no template and is compared unmasked.
        .withColumn(
            "tokens",
            expr(
                r"array_remove(split(IF(masked RLIKE '\\pL', masked, line), '\\s+'), '')"
            ),
        )
        .selectExpr(
            "doc",
            "line_no",
            "tokens",
            f"xxhash64(size(tokens), slice(tokens, 1, {tree.leading_tokens})) AS leaf",
            "xxhash64(tokens) AS wording",
        )
    )


def _infer_templates(distinct_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the ``template`` of each distinct token sequence (``wording``) that has variable fields.

    A token's support is the number of distinct sequences in its leaf that have it at the same position. A line's
    ``level`` is its k-th highest support, where k is the number of constants required after the leading tokens.
    Tokens with more than half that support are constants, and the rest are variable fields.
    """
    prefix_length = tree.leading_tokens
    tokens = (
        distinct_lines.selectExpr("leaf", "wording", "split(line, ' ') AS tokens")
        .selectExpr(
            "leaf",
            "wording",
            "size(tokens) AS length",
            "posexplode(tokens) AS (position, token)",
        )
        .filter(f"position >= {prefix_length}")
        .selectExpr("wording", "length", "xxhash64(leaf, position, token) AS slot")
    )
    support_counts = materialize_as_parquet(
        tokens.groupBy("slot").agg(count("*").alias("support")).filter("support > 1")
    )
    required_constants = f"int(greatest(ceil({tree.similarity} * length), {tree.min_constants}, {prefix_length + 1})) - {prefix_length}"
    return (
        join_materialized(tokens, support_counts, ["slot"], "inner")
        .groupBy("wording", "length")
        .agg(expr("sort_array(collect_list(struct(support, slot)), false) AS shared"))
        .selectExpr(
            "wording",
            "shared",
            f"explode(slice(shared.support, {required_constants}, 1)) AS level",
        )
        .selectExpr(
            "wording",
            "xxhash64(sort_array(filter(shared, one -> 2 * one.support > level).slot)) AS template",
        )
    )


def _with_deduplicated_text(
    keyed_df: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    lines = extract_line_templates(keyed_df, min_documents, tree)
    recurring_templates = materialize_as_parquet(
        lines.groupBy("template", "doc.version")
        .agg(F.min("doc.id").alias("id"))
        .groupBy("template")
        .agg(count("*").alias("texts"), F.min("id").alias("first_id"))
        .filter(f"texts >= {min_documents}")
    )
    lines_to_drop = join_materialized(lines, recurring_templates, ["template"], "inner")
    if keep_first:
        lines_to_drop = materialize_as_parquet(
            lines_to_drop.withColumn("version", col("doc.version"))
        )
        first_occurrences = materialize_as_parquet(
            lines_to_drop.filter("doc.id = first_id")
            .select("template", "version")
            .distinct()
        )
        lines_to_drop = join_materialized(
            lines_to_drop, first_occurrences, first_occurrences.columns, "anti"
        )
    dropped_by_doc = materialize_as_parquet(
        lines_to_drop.groupBy("doc").agg(
            sort_array(collect_set("line_no")).alias("dropped_lines")
        )
    )
    # Slice out the ranges between dropped lines, which takes linear time regardless of how many are dropped.
    kept_slices_expr = """transform(array(split(text, '\\n')), lines -> zip_with(
        concat(array(-1), dropped_lines), concat(dropped_lines, array(size(lines))),
        (before, after) -> slice(lines, before + 2, after - before - 1)))[0]"""
    return join_materialized(
        keyed_df, dropped_by_doc, ["doc"], width="4 * size(dropped_lines)"
    ).withColumns(
        {
            "kept_text": expr(
                rf"IF(dropped_lines IS NULL, text, array_join(flatten({kept_slices_expr}), '\n'))"
            ),
            "dropped_lines": expr("coalesce(dropped_lines, array())"),
        }
    )
