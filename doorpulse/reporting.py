"""Helpers for writing job summaries to the ``doorpulse`` logger."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from doorpulse.session import run_concurrently

log = logging.getLogger("doorpulse")

MAX_DISPLAY_ROWS = 50


def report(title: str, figures: DataFrame) -> None:
    """Log up to ``MAX_DISPLAY_ROWS`` rows of a DataFrame as a text table, noting any truncation."""
    rows = figures.take(MAX_DISPLAY_ROWS + 1)
    cells = [
        figures.columns,
        *([_format_value(value) for value in row] for row in rows[:MAX_DISPLAY_ROWS]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    if len(rows) > MAX_DISPLAY_ROWS:
        lines.append("(more rows not shown)")
    log.info("%s\n%s", title, "\n".join(lines))


def report_all(results_by_title: Mapping[str, DataFrame]) -> None:
    """Compute several DataFrames concurrently and log each under its title."""
    spark = next(iter(results_by_title.values())).sparkSession
    run_concurrently(
        spark, [partial(report, *item) for item in results_by_title.items()]
    )


def _format_value(value: object) -> str:
    if value is None:
        return "null"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
