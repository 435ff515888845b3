"""Epoch-millisecond time helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp`` (an instant)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def epoch_day(col: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))


def format_millis(col: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss:SSS`` in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.timestamp_millis(c).cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss:SSS")
