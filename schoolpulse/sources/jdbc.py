"""Reading the reporting tables from a relational database over JDBC, in even parallel slices.

Each slice is a query of its own with a condition on the table, and every row meets exactly one
of them. Dated tables are sliced by day: one small query counts their rows by day, and runs of days
with about equally many rows become the slices, so neither a busy season nor a large school
makes one of them long. The other tables are sliced by the remainder of an id. Rows without
a day or id have a slice of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.sources.schemas import DATED_TABLES, SCHEMAS
from schoolpulse.sources.tables import typed

#: The id whose remainder slices a table that has no days.
SLICE_IDS = {"users": "user_id", "roster_changes": "user_id", "seat_limits": "center_id"}

#: A stored day as one number that sorts like the calendar; impossible days have theirs too.
_DAY = "(year * 10000 + month * 100 + day)"


def id_slices(column: str, slices: int) -> list[str]:
    """Conditions that deal rows out by the remainder of an id, and one for rows without it."""
    return [f"ABS(MOD({column}, {slices})) = {k}" for k in range(slices)] + [f"{column} IS NULL"]


def day_slices(days: Iterable[tuple[int, int]], slices: int) -> list[str]:
    """Conditions for runs of days with about equally many rows, and one for rows without a day.

    ``days`` holds (day as a number, rows). No slice has more than its even share plus one day.
    Years are compared on their own too, so that a database can use an index or partitions on them.
    """
    days = sorted(days)
    total, before, starts = sum(rows for _, rows in days), 0, {}
    for day, rows in days:
        starts.setdefault(before * slices // total, day)
        before += rows
    firsts = [*starts.values()]
    # The outer slices are open, so that rows loaded since the days were counted are read too.
    conditions = []
    for first, after in zip([None, *firsts[1:]], [*firsts[1:], None]):
        bounds = [] if first is None else [f"year >= {first // 10000}", f"{_DAY} >= {first}"]
        bounds += [] if after is None else [f"year <= {after // 10000}", f"{_DAY} < {after}"]
        conditions.append(" AND ".join(bounds or [f"{_DAY} IS NOT NULL"]))
    return conditions + [f"{_DAY} IS NULL"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    name: str,
    slices: int = 64,
) -> DataFrame:
    """Read ``table`` in about ``slices`` parallel queries, typed as the reporting table ``name``.

    Every row is read exactly once, whatever its values.
    """
    props = dict(properties)
    if name in DATED_TABLES:
        counted = f"(SELECT {_DAY} AS slice_day, COUNT(*) AS slice_rows FROM {table} GROUP BY {_DAY}) d"
        days = spark.read.jdbc(url, counted, properties=props).where("slice_day IS NOT NULL").collect()  # a row for each calendar day
        predicates = day_slices([(int(d.slice_day), int(d.slice_rows)) for d in days], slices)
    else:
        predicates = id_slices(SLICE_IDS[name], slices)
    return typed(spark.read.jdbc(url, table, predicates=predicates, properties=props), SCHEMAS[name])


def jdbc_reader(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    table_names: Mapping[str, str],
    slices: int = 64,
) -> Callable[[str], DataFrame]:
    """A table reader for :class:`schoolpulse.sources.tables.Tables` and snapshots.

    ``table_names`` maps each reporting table to its name in the database.
    """

    def read(name: str) -> DataFrame:
        return read_jdbc_table(spark, url, table_names[name], properties, name, slices)

    return read
