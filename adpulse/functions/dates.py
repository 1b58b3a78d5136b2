"""Typing and rounding of text times.

Task times are written as ``year-month-day hour:minute:second`` where every
field but the year may have one or two digits. Parsing is strict: month 13,
day 31 of a 30-day month or any trailing text give null instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENIENT_TIME_FORMAT = "yyyy-M-d H:m:s"
DATE_KEY_FORMAT = "yyyyMMdd"


def parse_time(text: Column, fmt: str = LENIENT_TIME_FORMAT) -> Column:
    """Timestamp (session zone, UTC in these jobs) from text, or null when unparseable."""
    return F.try_to_timestamp(text, F.lit(fmt))


def parse_date_key(text: Column) -> Column:
    """Date from ``yyyyMMdd`` text, or null."""
    return F.try_to_timestamp(text, F.lit(DATE_KEY_FORMAT)).cast("date")


def normalize_timestamps(df: DataFrame, cols: list[str],
                         fmt: str = LENIENT_TIME_FORMAT) -> DataFrame:
    """Replace text time columns by typed timestamps; bad text becomes null."""
    return df.withColumns({c: parse_time(F.col(c), fmt) for c in cols})


def utc_literal(value) -> Column:
    """A timestamp literal for a time given in UTC.

    A naive ``datetime`` is taken as UTC (PySpark would otherwise read it in the
    Python process's local zone); aware values and text are used as they are.
    """
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
