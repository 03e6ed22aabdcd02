"""Calendar dates in UTC, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp.

    Spark's own date functions use the session's time zone; the microseconds
    since 1970 do not depend on it.
    """
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """First day of the timestamp's calendar month in UTC."""
    return F.trunc(utc_date(timestamp), "month")
