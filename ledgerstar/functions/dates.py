"""Calendar expressions: date keys, parts, English names and ISO numbering.

Every function maps a date ``Column`` to a ``Column`` built from Spark's
native date functions, so they run inside whole-stage code generation.
Names are always English and weekday numbers never depend on the
session's locale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str) -> Column:
    """Drop the time of day (or parse an ISO date) to a date."""
    return _col(c).cast("date")


def today(as_of: _dt.date | str | None = None) -> Column:
    """The as-of date: ``as_of`` when given, otherwise the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from start to end: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def date_key(c: Column | str) -> Column:
    """Integer key yyyyMMdd of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (week 1 holds the year's first Thursday)."""
    return F.weekofyear(_col(c)).cast("int")


def month_name(c: Column | str) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(c), "MMMM")


def month_short(c: Column | str) -> Column:
    """First three letters of the English month name, e.g. Jan."""
    return F.date_format(_col(c), "MMM")


def day_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. Sunday."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday; a NULL date gives false."""
    return F.coalesce(F.weekday(_col(c)) >= 5, F.lit(False))


def half_year(c: Column | str) -> Column:
    """1 for January to June, otherwise 2."""
    return F.when(F.month(_col(c)) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int")


def quarter_label(c: Column | str) -> Column:
    """Label such as 'Q1 2012'."""
    d = _col(c)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "),
                    F.year(d).cast("string"))


def add_days(c: Column | str, n: Column | str | int) -> Column:
    """Add a number (or a column) of days to a date."""
    days = F.lit(n) if isinstance(n, int) else _col(n)
    return F.date_add(_col(c), days.cast("int"))


def calendar_columns(day: Column | str) -> list[Column]:
    """The calendar dimension's columns for one date column, in order."""
    d = _col(day)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        half_year(d).alias("half_year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        month_short(d).alias("month_short"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        day_name(d).alias("day_name"),
        iso_weekday(d).alias("day_of_week"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        iso_week(d).alias("week_of_year"),
        quarter_label(d).alias("quarter_label"),
        is_weekend(d).alias("is_weekend"),
    ]
