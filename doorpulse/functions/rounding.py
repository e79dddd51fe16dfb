"""Deterministic rounding that is independent of summation order."""

from __future__ import annotations


def to_decimal(number: str, decimal_type: str) -> str:
    """Cast a double to a decimal type, rounding half away from zero and returning null on overflow.

    An intermediate cast to scale 11 removes floating-point summation error, so an exact tie
    such as 0.125 rounds correctly even if it was computed as 0.12499999999999.
    """
    return f"try_cast(try_cast({number} AS DECIMAL(38, 11)) AS {decimal_type})"


def mean_half_even(decimal_column: str, scale: int) -> str:
    """Compute the exact mean of a decimal column with at most ``scale`` decimal places, rounded half to even."""
    scale_factor = 10**scale
    scaled_sum = f"CAST(sum({decimal_column}) * {scale_factor} AS DECIMAL(22, 0))"
    return (
        f"(bround(try_divide({scaled_sum}, count({decimal_column}))) / {scale_factor})"
    )
