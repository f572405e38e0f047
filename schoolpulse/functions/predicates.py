"""Row filters of the reports, written so that Catalyst pushes them into the scan.

Fact tables keep the calendar day in separate ``year``, ``month`` and ``day`` columns.
A day range is tested with comparisons on those bare columns, not on a date built from
them: the bare form prunes ``year``/``month`` partitions and reaches the Parquet reader as
pushed filters, and it lets an impossible stored day (such as February 30) compare like
any other instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolpulse.settings import STUDENT_ROLE, TEACHER_ROLE


def all_of(conditions: Iterable[Column]) -> Column:
    """AND of the conditions; an empty list is true."""
    conditions = list(conditions)
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """OR of the conditions; an empty list is false."""
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def on_or_after(day: date, year: str = "year", month: str = "month", dom: str = "day") -> Column:
    """The split day columns are on or after ``day``, compared part by part.

    SQL's three-valued logic decides null parts: a null month only drops a row whose
    year alone does not already settle the comparison.
    """
    y, m, d = F.col(year), F.col(month), F.col(dom)
    return (y > day.year) | ((y == day.year) & ((m > day.month) | ((m == day.month) & (d >= day.day))))


def on_or_before(day: date, year: str = "year", month: str = "month", dom: str = "day") -> Column:
    """The split day columns are on or before ``day``; the mirror of :func:`on_or_after`."""
    y, m, d = F.col(year), F.col(month), F.col(dom)
    return (y < day.year) | ((y == day.year) & ((m < day.month) | ((m == day.month) & (d <= day.day))))


def in_day_range(start: date | None, end: date | None, year: str = "year", month: str = "month", dom: str = "day") -> Column:
    """The split day columns fall from ``start`` to ``end`` inclusive; ``None`` is open."""
    conditions = []
    if start is not None:
        conditions.append(on_or_after(start, year, month, dom))
    if end is not None:
        conditions.append(on_or_before(end, year, month, dom))
    return all_of(conditions)


def in_month(year: int, month: int) -> Column:
    """Rows of one calendar month (equality on the split columns; prunes partitions)."""
    return (F.col("year") == year) & (F.col("month") == month)


def created_between(start: date | None, end: date | None, column: str = "user_created_on") -> Column:
    """The timestamp falls on a calendar day from ``start`` to ``end``; the whole end day counts.

    Written as a half-open timestamp range so that it appears in the scan's pushed
    filters. With both bounds open every row passes, null timestamps included.
    """
    ts = F.col(column)
    conditions = []
    if start is not None:
        conditions.append(ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        conditions.append(ts < F.lit(end + timedelta(days=1)).cast("timestamp_ntz"))
    return all_of(conditions)


def is_teacher(column: str = "user_role") -> Column:
    """The role is exactly the teacher role; null for a null role."""
    return F.col(column) == F.lit(TEACHER_ROLE)


def is_student(column: str = "user_role") -> Column:
    """The role is exactly the student role; null for a null role."""
    return F.col(column) == F.lit(STUDENT_ROLE)


def allowed_reseller(excluded: Iterable[str], column: str = "region_name") -> Column:
    """A non-null reseller name that is not in ``excluded`` (exact match)."""
    name = F.col(column)
    excluded = list(excluded)
    if not excluded:
        return name.isNotNull()
    return name.isNotNull() & ~name.isin(excluded)


def is_active(column: str = "status") -> Column:
    """Active roster rows: status exactly 1."""
    return F.col(column) == 1


def scope(reseller: str | None = None, center: str | None = None) -> Column:
    """Equality on reseller name, school name or both; arguments left as None are not tested."""
    conditions = []
    if reseller is not None:
        conditions.append(F.col("region_name") == F.lit(reseller))
    if center is not None:
        conditions.append(F.col("center_name") == F.lit(center))
    return all_of(conditions)
