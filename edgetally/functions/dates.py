"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day of an instant, 0 to 23."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def month_start(day: Column | str) -> Column:
    """The first day of the month of a date."""
    return F.trunc(_col(day), "month")


def utc_month_start(ts: Column | str) -> Column:
    """The first day of the UTC month of an instant."""
    return month_start(utc_day(ts))
