"""Date helpers: real calendar days from split parts, days left, month arithmetic."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: str) -> date:
    """A ``YYYY-MM-DD`` parameter as a date; impossible days such as 2024-02-31 raise ValueError."""
    return date.fromisoformat(text)


def real_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The calendar date of the split parts, or null when a part is null or they form no real date."""
    y = F.col(year)
    stamp = F.try_make_timestamp_ntz(
        years=y, months=F.col(month), days=F.col(day), hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    )
    # Years outside 1..9999 make the timestamp builder raise even in its try form.
    return F.when(y.between(1, 9999), F.to_date(stamp))


def days_remaining(end: str | Column, as_of: date) -> Column:
    """Signed whole days from ``as_of`` to the end date: 0 on the last day, negative after."""
    end_col = F.col(end) if isinstance(end, str) else end
    return F.datediff(end_col, F.lit(as_of))


def month_starts(year: int) -> list[date]:
    """First days of the twelve months of ``year``."""
    return [date(year, m, 1) for m in range(1, 13)]


def days_in_month(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def month_length(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Number of days of the (year, month) given as columns; null for an invalid month."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
    )
