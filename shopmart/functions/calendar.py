"""Calendar expressions on a DATE column.

Weekdays count Sunday as 0; week numbers and the year of a week follow ISO
8601, so 2021-01-03 is week 53 of 2020.  Names are full English names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """20240229 for 2024-02-29."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def iso_year_week(d: Column) -> Column:
    """ISO year x 100 + ISO week."""
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def days_between(later: Column | dt.date, earlier: Column) -> Column:
    """Signed whole days from ``earlier`` to ``later``."""
    if isinstance(later, dt.date):
        later = F.lit(later)
    return F.datediff(later, earlier).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def ntz_literal(value: dt.datetime | Column) -> Column:
    """A zone-free timestamp literal with the same wall-clock time as ``value``.

    Parsed from text, so neither the Python process's nor the session's
    time zone shifts it (a plain ``lit`` of a datetime goes through both).
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
