"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.paths import as_col


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> Column:
    """A timestamp as UTC text."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_col(ts).cast("timestamp_ntz")), pattern)


def hour_text(ts: Column | str) -> Column:
    """The hour of a timestamp as ``yyyy-MM-ddTHH:00:00Z``."""
    return utc_text(ts, "yyyy-MM-dd'T'HH':00:00Z'")


def lit_ts(iso: str) -> Column:
    """A UTC timestamp literal from ISO text such as ``2026-03-29T00:00:00Z``."""
    return F.lit(iso).cast("timestamp")
