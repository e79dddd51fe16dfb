"""Expressions for cleaning raw input strings."""

from __future__ import annotations

from itertools import product

from doorpulse.functions.sql import literal, literals

# Placeholders that upstream sources use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

# Characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(text: str) -> str:
    """Replace exact missing-value tokens with null. Tokens padded with whitespace are left unchanged."""
    return f"IF({text} IN ({literals(MISSING_TOKENS)}), NULL, {text})"


def equals_ignore_case(text: str, word: str) -> str:
    """Compare text to a short word, ignoring case. An ``IN`` list of case variants is much faster than ``lower``."""
    case_variants = map("".join, product(*zip(word.lower(), word.upper())))
    return f"({text} IN ({literals(case_variants)}))"


def clean_text(text: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is ``nan``."""
    return f"nullif(btrim({text}, {literal(WHITE_SPACE)}), 'nan')"
