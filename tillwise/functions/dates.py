"""Date arithmetic on point-of-sale timestamps, which have no time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, trunc

ANALYSIS_DATE = datetime(2025, 1, 1)

TimestampLike = Column | date | str


def as_timestamp_ntz(value: TimestampLike) -> Column:
    """Cast a date or timestamp to ``timestamp_ntz``, treating dates as midnight."""
    return (value if isinstance(value, Column) else lit(str(value))).cast(
        "timestamp_ntz"
    )


def recency_days(last_purchase: Column, as_of: TimestampLike = ANALYSIS_DATE) -> Column:
    """Return the number of whole 24-hour periods from ``last_purchase`` to ``as_of``, truncated toward zero.

    A purchase at 23:00 the evening before is 0 days old, and later purchases give 0 or less. Subtracting
    ``timestamp_ntz`` values makes the result independent of the session time zone and daylight saving time.
    """
    return extract(
        lit("DAY"), as_timestamp_ntz(as_of) - as_timestamp_ntz(last_purchase)
    ).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")
