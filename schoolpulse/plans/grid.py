"""The overview grid: default order, pages, filters, search, status line and layouts.

The grid is a set of DataFrame-to-DataFrame steps over the overview, so a caller can
filter, search, sort and page any overview (one reseller's, another period's) the same
way, and only the rows of the requested page leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.activity import HOURS_COLUMNS
from schoolpulse.operators.ordering import page, with_position
from schoolpulse.operators.search import column_matches, text_matches
from schoolpulse.plans.overview import OVERVIEW_COLUMNS
from schoolpulse.sources.sinks import export_csv

ROW_KEY = ["region_id", "center_id"]

# The grid's columns in display order, with their header titles.
GRID_TITLES = [
    ("center_name", "School"),
    ("region_name", "Reseller Name"),
    ("center_created_date", "Center created date"),
    ("session_start_date", "Session start date"),
    ("session_end_date", "Session end date"),
    ("days_remaining", "Days remaining"),
    ("users_added", "Users added"),
    ("teachers_added", "Teachers added"),
    ("students_added", "Students added"),
    ("hours_spent", "Hours Total"),
    ("hours_teachers", "Hours Teachers"),
    ("hours_students", "Hours Students"),
    ("num_logins", "Total logins"),
    ("teacher_logins", "Teacher logins"),
    ("student_logins", "Student logins"),
    ("regd_users", "Total users"),
    ("regd_teachers", "Total teachers"),
    ("regd_students", "Total students"),
    ("trainer_limit", "Trainer limit"),
    ("student_limit", "Student limit"),
    ("product", "Product"),
    ("license_key", "License key"),
]
GRID_COLUMNS = [c for c, _ in GRID_TITLES]

# The earlier, compact overview layout, with the session end shown as the expiry date.
COMPACT_COLUMNS = [
    "region_id",
    "center_id",
    "region_name",
    "center_name",
    "regd_users",
    "regd_teachers",
    "regd_students",
    "trainer_limit",
    "student_limit",
    "center_created_date",
    "expiry_date",
    "product",
    "license_key",
    "hours_spent",
    "hours_teachers",
    "hours_students",
    "num_logins",
    "teacher_logins",
    "student_logins",
]

PAGE_SIZES = (10, 25, 50, 100, 1000)


def tie_breakers() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ROW_KEY]


def default_order() -> list[Column]:
    """Newest school first (unknown creation dates last), then the row key."""
    return [F.col("center_created_date").desc_nulls_last(), *tie_breakers()]


def sort_order(column: str, ascending: bool = True, text: bool = False) -> list[Column]:
    """Order by one grid column, then the row key. Text compares lower-cased, null as empty."""
    key = F.lower(F.coalesce(F.col(column), F.lit(""))) if text else F.col(column)
    first = key.asc_nulls_first() if ascending else key.desc_nulls_last()
    return [first, *tie_breakers()]


def multi_sort_order(keys: list[tuple[str, bool]], text_columns: tuple[str, ...] = ("region_name", "center_name", "product", "license_key")) -> list[Column]:
    """Order by several grid columns, each ascending or descending, then the row key.

    Text columns compare lower-cased with null as empty text; other columns keep nulls
    first when ascending and last when descending.
    """
    order = []
    for column, ascending in keys:
        key = F.lower(F.coalesce(F.col(column), F.lit(""))) if column in text_columns else F.col(column)
        order.append(key.asc_nulls_first() if ascending else key.desc_nulls_last())
    return [*order, *tie_breakers()]


def grid_order(overview: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Every overview row with its 1-based position in the order (default: newest first)."""
    return with_position(overview, order or default_order())


def grid_page(overview: DataFrame, number: int = 1, size: int = 10, order: list[Column] | None = None) -> DataFrame:
    """One page of the grid in the order (default: newest first), with positions."""
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    return page(overview, order or default_order(), number, size)


def active_centers(overview: DataFrame) -> DataFrame:
    """Rows whose session has not ended on the as-of day: days remaining is 0 or more."""
    return overview.filter(F.col("days_remaining") >= 0)


def column_search(overview: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose shown text of ``column`` contains a match of the regular expression."""
    return overview.filter(column_matches(overview, column, pattern))


def search(overview: DataFrame, query: str) -> DataFrame:
    """Rows where every term of the query occurs in some grid column, ignoring case."""
    return overview.filter(text_matches(overview, query, GRID_COLUMNS, HOURS_COLUMNS))


def grid_info(overview: DataFrame, query: str, number: int, size: int) -> DataFrame:
    """The status line: total rows, matching rows, first and last position shown on the page."""
    matching = F.count_if(text_matches(overview, query, GRID_COLUMNS, HOURS_COLUMNS))
    counts = overview.agg(F.count(F.lit(1)).alias("total"), matching.alias("matching"))
    first = (number - 1) * size + 1
    shown = F.col("matching") >= first
    return counts.select(
        "total",
        "matching",
        F.when(shown, F.lit(first)).otherwise(F.lit(0)).cast("long").alias("first_shown"),
        F.when(shown, F.least(F.lit(number * size), F.col("matching"))).otherwise(F.lit(0)).cast("long").alias("last_shown"),
    )


def grid_request(
    overview: DataFrame,
    query: str = "",
    active_only: bool = False,
    sort: Sequence[tuple[str, bool]] = (),
    size: int = 10,
    number: int | None = None,
) -> DataFrame:
    """Rows matching a grid user's search and filter, in their sort order, with position and page.

    ``sort`` lists columns with True for ascending; without it the newest school comes first.
    Returns page ``number``, or all pages if it is None.
    """
    rows = search(active_centers(overview) if active_only else overview, query)
    order = multi_sort_order(list(sort)) if sort else default_order()
    shown = grid_order(rows, order) if number is None else grid_page(rows, number, size, order)
    return shown.withColumn("page", F.ceil(F.col("position") / size).cast("long"))


def compact(overview: DataFrame) -> DataFrame:
    """The compact layout of the overview."""
    return overview.withColumn("expiry_date", F.col("session_end_date")).select(COMPACT_COLUMNS)


def titled(overview: DataFrame) -> DataFrame:
    """The 22 grid columns in display order, under their header titles (for export)."""
    return overview.select([F.col(c).alias(t) for c, t in GRID_TITLES])


def export_grid(overview: DataFrame, directory: str, as_of: date, order: list[Column] | None = None) -> str:
    """Export the grid (every row, in grid order and layout) as CSV to
    ``<directory>/data_export_<as_of>``; returns that path."""
    path = f"{directory.rstrip('/')}/data_export_{as_of.isoformat()}"
    rows = overview.orderBy(*(order or default_order()))
    export_csv(titled(rows), path)
    return path


__all__ = [
    "OVERVIEW_COLUMNS",
    "GRID_COLUMNS",
    "active_centers",
    "column_search",
    "compact",
    "default_order",
    "export_grid",
    "multi_sort_order",
    "grid_info",
    "grid_order",
    "grid_page",
    "grid_request",
    "search",
    "sort_order",
    "titled",
]
