"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` use the session time zone and are off by an hour
around daylight saving transitions. These helpers use interval arithmetic to avoid that.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from doorpulse.functions.sql import literal

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = literal(datetime(1970, 1, 1))


def interval(duration: timedelta) -> str:
    """Convert a timedelta to a SQL day-time interval."""
    return f"make_dt_interval({duration.days}, 0, 0, {duration.seconds}.{duration.microseconds:06d})"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def days_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional days."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_DAY})"


def time_bucket(timestamp: str, bucket_size: timedelta) -> str:
    """Return the index of the epoch-aligned bucket of length ``bucket_size`` that contains ``timestamp``."""
    return f"floor({seconds_between(EPOCH, f'({timestamp})')} / {literal(bucket_size.total_seconds())})"


def in_lookback(timestamp: str, cutoff: str, lookback: timedelta) -> str:
    """Check whether ``timestamp`` is in the ``lookback`` window ending at ``cutoff``, including both bounds."""
    return (
        f"({timestamp} >= {cutoff} - {interval(lookback)} AND {timestamp} <= {cutoff})"
    )


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def local_time_to_instant(local_time: str, time_zone: str) -> str:
    """Convert a local timestamp in ``time_zone`` to an instant (``TIMESTAMP_LTZ``)."""
    return f"CAST(concat(string({local_time}), ' ', {literal(time_zone)}) AS timestamp_ltz)"


def instant_to_local_time(instant: str, time_zone: str) -> str:
    """Convert an instant to a local timestamp in ``time_zone``."""
    utc_time = (
        f"{EPOCH} + unix_micros({instant}) * {interval(timedelta(microseconds=1))}"
    )
    return f"convert_timezone('UTC', {literal(time_zone)}, {utc_time})"
