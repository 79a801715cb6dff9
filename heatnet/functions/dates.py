"""Calendar days that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp column."""
    days = F.floor(F.unix_seconds(F.col(timestamp)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
