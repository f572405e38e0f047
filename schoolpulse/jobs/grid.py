"""Grid jobs over the standard overview."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.jobs import overview as overview_jobs
from schoolpulse.jobs.sqltext import allowed_where, overview_cte, quote
from schoolpulse.functions.text import search_terms
from schoolpulse.plans import grid as plans
from schoolpulse.plans.overview import center_overview
from schoolpulse.settings import STANDARD, ReportSettings
from schoolpulse.sources.tables import load_tables

_S = STANDARD

# The standard grid interactions.
SEARCH_QUERY = 'riverside "knowledge systems"'
LICENSE_KEY_PATTERN = "^LK-[0-9A-F]{4}(-[0-9A-F]{4}){3}$"

_OVERVIEW = f"WITH {overview_cte(_S.start, _S.end, _S.as_of, allowed_where(_S.excluded))}\n"
_DEFAULT_ORDER = "center_created_date DESC NULLS LAST, region_id ASC NULLS FIRST, center_id ASC NULLS FIRST"
_NAME_ORDER = "lower(coalesce(center_name, '')) ASC, region_id ASC NULLS FIRST, center_id ASC NULLS FIRST"


def _overview(spark: SparkSession, path: str, settings: ReportSettings) -> DataFrame:
    return overview_jobs.center_overview(spark, path, settings)


def grid_default_order(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Every overview row with its position in the default order, newest school first."""
    return plans.grid_order(_overview(spark, path, settings))


GRID_DEFAULT_ORDER_SQL = (
    _OVERVIEW + f"SELECT *, CAST(row_number() OVER (ORDER BY {_DEFAULT_ORDER}) AS BIGINT) AS position FROM overview"
)


def grid_first_page(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The ten newest schools, as the grid opens."""
    return plans.grid_page(_overview(spark, path, settings), 1, 10)


GRID_FIRST_PAGE_SQL = GRID_DEFAULT_ORDER_SQL.replace("FROM overview", "FROM overview QUALIFY position <= 10")


def grid_sorted_page(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Page two of 25 rows sorted by school name."""
    order = plans.sort_order("center_name", ascending=True, text=True)
    return plans.grid_page(_overview(spark, path, settings), 2, 25, order)


GRID_SORTED_PAGE_SQL = (
    _OVERVIEW
    + f"SELECT *, CAST(row_number() OVER (ORDER BY {_NAME_ORDER}) AS BIGINT) AS position FROM overview "
    + "QUALIFY position BETWEEN 26 AND 50"
)


def grid_active_centers(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Overview rows of schools whose session has not ended."""
    return plans.active_centers(_overview(spark, path, settings))


GRID_ACTIVE_CENTERS_SQL = _OVERVIEW + "SELECT * FROM overview WHERE days_remaining >= 0"


def grid_column_search(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Overview rows whose licence key has the standard short form."""
    return plans.column_search(_overview(spark, path, settings), "license_key", LICENSE_KEY_PATTERN)


GRID_COLUMN_SEARCH_SQL = (
    _OVERVIEW + f"SELECT * FROM overview WHERE regexp_matches(coalesce(license_key, ''), {quote(LICENSE_KEY_PATTERN)})"
)


def _shown_sql(column: str) -> str:
    if column in ("hours_spent", "hours_teachers", "hours_students"):
        text = f"printf('%.1f', {column})"
    elif column in ("center_created_date", "session_start_date", "session_end_date"):
        text = f"strftime({column}, '%Y-%m-%d')"
    else:
        text = f"CAST({column} AS VARCHAR)"
    return f"lower(coalesce({text}, ''))"


def _search_sql(query: str) -> str:
    terms = []
    for term in search_terms(query):
        needle = f"lower({quote(term)})"
        terms.append("(" + " OR ".join(f"contains({_shown_sql(c)}, {needle})" for c in plans.GRID_COLUMNS) + ")")
    return " AND ".join(terms) if terms else "TRUE"


def grid_search(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Overview rows matching the standard free-text search."""
    return plans.search(_overview(spark, path, settings), SEARCH_QUERY)


GRID_SEARCH_SQL = _OVERVIEW + f"SELECT * FROM overview WHERE {_search_sql(SEARCH_QUERY)}"


def grid_info(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The status line for page two of ten rows of the standard search."""
    return plans.grid_info(_overview(spark, path, settings), SEARCH_QUERY, 2, 10)


_GRID_COUNTS_SQL = (
    _OVERVIEW
    + f"""SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE {_search_sql(SEARCH_QUERY)}) AS BIGINT) AS matching
FROM overview"""
)
GRID_INFO_SQL = f"""SELECT total, matching,
  CAST(CASE WHEN matching >= 11 THEN 11 ELSE 0 END AS BIGINT) AS first_shown,
  CAST(CASE WHEN matching >= 11 THEN least(20, matching) ELSE 0 END AS BIGINT) AS last_shown
FROM ({_GRID_COUNTS_SQL})"""


# A grid user's request: a search among active schools, busiest first.
REQUEST = replace(STANDARD, reseller=None, search="school", active_only=True, sort=(("num_logins", False), ("center_name", True)))


def grid_request(spark: SparkSession, path: str, settings: ReportSettings = REQUEST) -> DataFrame:
    """The overview as a grid user asks for it: searched, filtered, sorted and paged."""
    s = settings
    tables = load_tables(spark, path, s.collation)
    rows = center_overview(tables, s.start, s.end, s.as_of, s.excluded, s.reseller)
    return plans.grid_request(rows, s.search, s.active_only, s.sort, s.page_size, s.page)


GRID_REQUEST_SQL = (
    _OVERVIEW
    + f"""SELECT *, CAST(row_number() OVER (ORDER BY num_logins DESC NULLS LAST, {_NAME_ORDER}) AS BIGINT) AS position,
  CAST((position + 9) // 10 AS BIGINT) AS page
FROM overview WHERE days_remaining >= 0 AND {_search_sql(REQUEST.search)}"""
)


def grid_compact(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The overview in the earlier 17-column layout."""
    return plans.compact(_overview(spark, path, settings))


GRID_COMPACT_SQL = (
    _OVERVIEW
    + "SELECT "
    + ", ".join("session_end_date AS expiry_date" if c == "expiry_date" else c for c in plans.COMPACT_COLUMNS)
    + " FROM overview"
)
