"""Calendar dates of instants in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(instant: Column) -> Column:
    days = F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(instant: Column) -> Column:
    """``YYYY-MM``."""
    return F.date_format(utc_date(instant), "yyyy-MM")
