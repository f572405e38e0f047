"""Picker list and freshness jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.jobs.sqltext import quote, sql_list
from schoolpulse.plans import lookups as plans
from schoolpulse.settings import NO_DATA_TEXT, STANDARD, ReportSettings
from schoolpulse.sources.tables import load_tables

_S = STANDARD


def reseller_options(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The resellers a user may pick."""
    return plans.reseller_options(load_tables(spark, path, settings.collation).users, settings.excluded)


RESELLER_OPTIONS_SQL = (
    f"SELECT DISTINCT region_name FROM users WHERE region_name IS NOT NULL AND region_name NOT IN {sql_list(_S.excluded)}"
)


def center_options(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The school names of the standard reseller in the daily usage table."""
    return plans.center_options(load_tables(spark, path, settings.collation).daily_usage, settings.reseller)


CENTER_OPTIONS_SQL = f"SELECT DISTINCT center_name FROM daily_usage WHERE region_name = {quote(_S.reseller)}"


def batch_options(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The batches of the standard school of the standard reseller."""
    return plans.batch_options(load_tables(spark, path, settings.collation).daily_usage, settings.center, settings.reseller)


BATCH_OPTIONS_SQL = (
    f"SELECT DISTINCT batch_name FROM daily_usage WHERE region_name = {quote(_S.reseller)} "
    f"AND center_name = {quote(_S.center)}"
)


def batch_options_any_reseller(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The batches of the standard school name across all resellers."""
    return plans.batch_options(load_tables(spark, path, settings.collation).daily_usage, settings.center)


BATCH_OPTIONS_ANY_RESELLER_SQL = f"SELECT DISTINCT batch_name FROM daily_usage WHERE center_name = {quote(_S.center)}"


def last_updated(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The earliest roster load day."""
    return plans.last_updated(load_tables(spark, path, settings.collation).users)


LAST_UPDATED_SQL = (
    f"SELECT coalesce(strftime(min(timestamp), '%Y-%m-%d'), {quote(NO_DATA_TEXT)}) AS lastUpdated FROM users"
)


def center_options_by_reseller(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Every reseller's school picker list as an array and as JSON."""
    return plans.center_options_by_reseller(load_tables(spark, path, settings.collation).daily_usage)


CENTER_OPTIONS_BY_RESELLER_SQL = """WITH lists AS (
  SELECT region_name,
    list_concat(
      coalesce(list_sort(array_agg(DISTINCT center_name) FILTER (WHERE center_name IS NOT NULL)), []::VARCHAR[]),
      CASE WHEN bool_or(center_name IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END
    ) AS centers
  FROM daily_usage GROUP BY region_name
)
SELECT region_name, centers, CAST(to_json(centers) AS VARCHAR) AS options_json FROM lists"""


def option_hierarchy(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The reseller, school and batch hierarchy behind all pickers, with first and last days."""
    return plans.option_hierarchy(load_tables(spark, path, settings.collation).daily_usage)


OPTION_HIERARCHY_SQL = """SELECT region_name, center_name, batch_name,
  min(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS first_day,
  max(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS last_day,
  CAST(count(*) AS BIGINT) AS row_count
FROM daily_usage GROUP BY region_name, center_name, batch_name"""
