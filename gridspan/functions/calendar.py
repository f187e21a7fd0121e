"""Calendar attributes used by tariffs and typical-day patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspan.functions._util import as_col

#: Periods of the longest day, when clocks go back.
LONGEST_DAY = 50

# High season runs May to October; the rest of the year is low season.
HIGH_SEASON_MONTHS = (5, 6, 7, 8, 9, 10)


def season(date, high_months=HIGH_SEASON_MONTHS) -> Column:
    return F.when(F.month(as_col(date)).isin(list(high_months)), F.lit("high")).otherwise(
        F.lit("low")
    )


def is_weekend(date) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(as_col(date)).isin(1, 7)


def day_name(date) -> Column:
    """English weekday name, Monday ... Sunday."""
    return F.date_format(as_col(date), "EEEE")


def year_bounds(first: int, last: int | None = None) -> tuple[dt.date, dt.date]:
    """Inclusive date bounds of the years ``first`` to ``last``.

    Filtering on a date range (rather than ``year(col) = y``) lets Parquet
    statistics and partition pruning skip data.
    """
    last = first if last is None else last
    return dt.date(first, 1, 1), dt.date(last, 12, 31)


def in_years(date, first: int | None, last: int | None = None) -> Column:
    d = as_col(date)
    if first is None and last is None:
        return F.lit(True)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (d >= F.lit(dt.date(first, 1, 1)))
    if last is not None:
        cond = cond & (d <= F.lit(dt.date(last, 12, 31)))
    return cond


SHORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def parse_short_date(text) -> Column:
    """``dd/mm/yy`` to a date: ``yy`` from 69 to 99 is 19yy, otherwise 20yy.

    Null when the text does not match or names no real day.
    """
    s = as_col(text)
    yy = F.regexp_extract(s, SHORT_DATE, 3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(
        s.rlike(SHORT_DATE),
        F.try_to_date(
            F.format_string(
                "%04d-%02d-%02d",
                year,
                F.regexp_extract(s, SHORT_DATE, 2).cast("int"),
                F.regexp_extract(s, SHORT_DATE, 1).cast("int"),
            ),
            "yyyy-MM-dd",
        ),
    )
