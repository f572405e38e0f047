"""Measures: seconds to hours with exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hours(seconds: Column | str) -> Column:
    """Summed seconds as hours rounded half up to one decimal, as a double.

    The division runs on decimals, so 900 s is exactly 0.25 h and rounds to 0.3; a
    double division would round some exact halves down. Null stays null.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.round(s.cast("decimal(38,0)") / F.lit(3600), 1).cast("double")


def hours_to_double(hours: Column | str) -> Column:
    """Summed decimal hours as a double, unrounded."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return h.cast("double")


def count_or_zero(value: Column | str) -> Column:
    """A count read leniently: a missing value, or text that is not a number, becomes 0."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.try_cast("long"), v.try_cast("double").try_cast("long"), F.lit(0).cast("long"))
