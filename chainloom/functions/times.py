"""Block timestamps and calendar periods in UTC, regardless of the session time zone."""

from __future__ import annotations

_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def block_time(epoch_seconds: str) -> str:
    """Convert epoch seconds to a timestamp; null outside the years 1970 to 9999."""
    in_range = f"{epoch_seconds} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}"
    return f"timestamp_seconds(IF({in_range}, {epoch_seconds}, NULL))"


def lacks_block_time(epoch_seconds: str) -> str:
    """Check whether `block_time` is null, using a predicate that supports Parquet pushdown."""
    out_of_range = f"{epoch_seconds} < 0 OR {epoch_seconds} > {_MAX_EPOCH_SECONDS}"
    return f"({epoch_seconds} IS NULL OR {out_of_range})"


def header_time(epoch_seconds: str) -> str:
    """Return a feed message's timestamp, even before 1970; null outside the years 1 to 9999."""
    in_range = f"{epoch_seconds} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}"
    return f"timestamp_seconds(IF({in_range}, {epoch_seconds}, NULL))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a block timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def week_start(date: str) -> str:
    """Return the Monday of the week containing `date`."""
    return f"date_sub({date}, weekday({date}))"
