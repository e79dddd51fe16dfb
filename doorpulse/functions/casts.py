"""Strict casts from raw strings to column types.

Spark's built-in casts are permissive: they accept ``2025`` as a timestamp, ``yes`` as a boolean and ``7d`` or
``Infinity`` as a number. These helpers validate the format first and return null for invalid input.
"""

from __future__ import annotations

import sys

from doorpulse.functions.sql import literal

_INTEGER_PATTERN = r"[+-]?[0-9]+"
TYPE_PATTERNS = {
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    "boolean": r"(?i:true|false)|1|0",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
}


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def parse_as(text: str, column_type: str) -> str:
    """Cast a string to ``column_type``, returning null if it is malformed or out of range."""
    if column_type == "string":
        return text
    parsed = f"try_cast({text} AS {column_type})"
    if column_type == "double":
        parsed = finite_or_null(parsed)
    return (
        f"IF({matches(text, TYPE_PATTERNS[column_type])}, {parsed}, NULL)"
        if column_type in TYPE_PATTERNS
        else parsed
    )


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null so that they do not propagate through aggregates."""
    return f"IF(abs({number}) <= {literal(sys.float_info.max)}, {number}, NULL)"
