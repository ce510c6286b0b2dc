"""Calendar features. They use only dates, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the year, month, day of month, day of year and ISO week, keyed by column name."""
    return {
        "obs_year": F.year(date),
        "obs_month": F.month(date),
        "obs_day": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
        "iso_week": F.weekofyear(date),
    }


def week_based_day(date: Column) -> Column:
    """Return the day number used to train legacy models, counted in ISO weeks from 1 January.

    It equals the day of year unless the date or 1 January falls in a week of an adjacent ISO
    year. In that case it is off by a year's worth of weeks: 2011-06-10 gives -203.
    """
    return 1 + _iso_year_day_index(date) - _iso_year_day_index(F.trunc(date, "year"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def _iso_year_day_index(date: Column) -> Column:
    return 7 * F.weekofyear(date) + F.weekday(date)
