"""Heatmap jobs for the standard month and drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.functions.dates import days_in_month
from schoolpulse.jobs.sqltext import quote
from schoolpulse.plans import heatmaps as plans
from schoolpulse.settings import STANDARD, ReportSettings
from schoolpulse.sources.tables import load_tables

_S = STANDARD
_N = days_in_month(_S.year, _S.month)
_MONTH = f"year = {_S.year} AND month = {_S.month}"


def _matrix_sql(table: str, value: str, cast: str, entity: str, source: str, where: str) -> str:
    cells = ",\n  ".join(
        f"CAST(sum({value}) FILTER (WHERE day = {d}) AS {cast}) AS d{d:02d}" for d in range(1, _N + 1)
    )
    return (
        f"SELECT {source} AS {entity},\n  {cells}\nFROM {table}\n"
        f"WHERE {_MONTH} AND day BETWEEN 1 AND {_N} AND {where}\nGROUP BY {source}"
    )


_RESELLER = f"region_name = {quote(_S.reseller)}"
_CENTER = f"center_name = {quote(_S.center)}"


def usage_heatmap_reseller(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours per reseller and day of the standard month."""
    return plans.usage_heatmap(load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month)


USAGE_HEATMAP_RESELLER_SQL = _matrix_sql("daily_usage", "usage_hours", "DOUBLE", "reseller_name", "region_name", "TRUE")


def usage_heatmap_center(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours per school name and day of the standard month, for the standard reseller."""
    return plans.usage_heatmap(load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month, settings.reseller)


USAGE_HEATMAP_CENTER_SQL = _matrix_sql("daily_usage", "usage_hours", "DOUBLE", "center_name", "center_name", _RESELLER)


def usage_heatmap_batch(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours per batch and day of the standard month, for the standard school."""
    return plans.usage_heatmap(
        load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month, settings.reseller, settings.center
    )


USAGE_HEATMAP_BATCH_SQL = _matrix_sql(
    "daily_usage", "usage_hours", "DOUBLE", "batch_name", "batch_name", f"{_RESELLER} AND {_CENTER}"
)


def login_heatmap_reseller(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Logins per reseller and day of the standard month."""
    return plans.login_heatmap(load_tables(spark, path, settings.collation).daily_logins, settings.year, settings.month)


LOGIN_HEATMAP_RESELLER_SQL = _matrix_sql("daily_logins", "login_count", "BIGINT", "reseller_name", "region_name", "TRUE")


def login_heatmap_center(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Logins per school name and day of the standard month, for the standard reseller."""
    return plans.login_heatmap(load_tables(spark, path, settings.collation).daily_logins, settings.year, settings.month, settings.reseller)


LOGIN_HEATMAP_CENTER_SQL = _matrix_sql("daily_logins", "login_count", "BIGINT", "center_name", "center_name", _RESELLER)


def login_heatmap_batch(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Logins per batch and day of the standard month, for the standard school."""
    return plans.login_heatmap(
        load_tables(spark, path, settings.collation).daily_logins, settings.year, settings.month, settings.reseller, settings.center
    )


LOGIN_HEATMAP_BATCH_SQL = _matrix_sql(
    "daily_logins", "login_count", "BIGINT", "batch_name", "batch_name", f"{_RESELLER} AND {_CENTER}"
)


def usage_heatmap_observed_days(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The reseller usage matrix with columns only for days that hold data."""
    return plans.observed_days_heatmap(load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month)


def heatmap_dense(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The school usage matrix of the standard reseller with every school and day, gaps 0."""
    return plans.dense_center_heatmap(load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month, settings.reseller)


HEATMAP_DENSE_SQL = (
    "SELECT center_name,\n  "
    + ",\n  ".join(
        f"CAST(coalesce(sum(usage_hours) FILTER (WHERE {_MONTH} AND day = {d}), 0) AS DOUBLE) AS d{d:02d}"
        for d in range(1, _N + 1)
    )
    + f"\nFROM daily_usage WHERE {_RESELLER} AND center_name IS NOT NULL GROUP BY center_name"
)


def heatmap_intensity(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each non-empty cell of the reseller usage matrix scaled between its minimum and maximum."""
    return plans.heatmap_intensity(load_tables(spark, path, settings.collation).daily_usage, settings.year, settings.month)


HEATMAP_INTENSITY_SQL = f"""WITH cells AS (
  SELECT region_name AS reseller_name, CAST(day AS INTEGER) AS day, CAST(sum(usage_hours) AS DOUBLE) AS hours_spent
  FROM daily_usage WHERE {_MONTH} AND day BETWEEN 1 AND {_N}
  GROUP BY region_name, day HAVING sum(usage_hours) IS NOT NULL
), b AS (SELECT min(hours_spent) AS lo, max(hours_spent) AS hi FROM cells)
SELECT reseller_name, day, hours_spent,
  CASE WHEN hi = lo THEN 0.0 ELSE (hours_spent - lo) / (hi - lo) END AS intensity
FROM cells, b"""


def heatmap_labels(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Printed labels of the reseller usage, reseller login and school login matrices."""
    t = load_tables(spark, path, settings.collation)
    return plans.heatmap_labels(t.daily_usage, t.daily_logins, settings.year, settings.month, settings.reseller)


HEATMAP_LABELS_SQL = f"""
SELECT 'usage_reseller' AS matrix, region_name AS entity, CAST(day AS INTEGER) AS day,
  printf('%.1f', CAST(sum(usage_hours) AS DOUBLE)) AS label
FROM daily_usage WHERE {_MONTH} AND day BETWEEN 1 AND {_N}
GROUP BY region_name, day HAVING sum(usage_hours) IS NOT NULL
UNION ALL
SELECT 'logins_reseller', region_name, CAST(day AS INTEGER), CAST(sum(login_count) AS VARCHAR)
FROM daily_logins WHERE {_MONTH} AND day BETWEEN 1 AND {_N}
GROUP BY region_name, day HAVING sum(login_count) IS NOT NULL
UNION ALL
SELECT 'logins_center', center_name, CAST(day AS INTEGER), printf('%.1f', CAST(sum(login_count) AS DOUBLE))
FROM daily_logins WHERE {_MONTH} AND day BETWEEN 1 AND {_N} AND {_RESELLER}
GROUP BY center_name, day HAVING sum(login_count) IS NOT NULL"""


def login_cells_lenient(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Reseller login cells of the standard month, missing counts read as 0."""
    return plans.lenient_login_cells(load_tables(spark, path, settings.collation).daily_logins, settings.year, settings.month)


LOGIN_CELLS_LENIENT_SQL = f"""SELECT region_name AS reseller_name, day, CAST(coalesce(sum(login_count), 0) AS BIGINT) AS num_logins
FROM daily_logins WHERE {_MONTH} GROUP BY region_name, day"""


def heatmap_cells_all_months(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Usage cells of every day at reseller, school and batch level."""
    return plans.all_month_cells(load_tables(spark, path, settings.collation).daily_usage)


HEATMAP_CELLS_ALL_MONTHS_SQL = """
SELECT 'reseller' AS level, region_name, CAST(NULL AS VARCHAR) AS center_name, CAST(NULL AS VARCHAR) AS batch_name,
  year, month, day, CAST(sum(usage_hours) AS DOUBLE) AS hours_spent
FROM daily_usage GROUP BY region_name, year, month, day
UNION ALL
SELECT 'center', region_name, center_name, NULL, year, month, day, CAST(sum(usage_hours) AS DOUBLE)
FROM daily_usage GROUP BY region_name, center_name, year, month, day
UNION ALL
SELECT 'batch', region_name, center_name, batch_name, year, month, day, CAST(sum(usage_hours) AS DOUBLE)
FROM daily_usage GROUP BY region_name, center_name, batch_name, year, month, day"""


def daily_hours_and_logins(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours and logins per batch and day, side by side, over all dates."""
    t = load_tables(spark, path, settings.collation)
    return plans.daily_hours_and_logins(t.daily_usage, t.daily_logins)


_DAILY_KEYS = ["region_name", "center_name", "batch_name", "year", "month", "day"]
DAILY_HOURS_AND_LOGINS_SQL = f"""WITH u AS (
  SELECT {', '.join(_DAILY_KEYS)}, CAST(sum(usage_hours) AS DOUBLE) AS hours_spent FROM daily_usage GROUP BY ALL
), l AS (
  SELECT {', '.join(_DAILY_KEYS)}, CAST(sum(login_count) AS BIGINT) AS num_logins FROM daily_logins GROUP BY ALL
)
SELECT {', '.join(f'coalesce(u.{k}, l.{k}) AS {k}' for k in _DAILY_KEYS)}, u.hours_spent, l.num_logins
FROM u FULL OUTER JOIN l ON {' AND '.join(f'u.{k} IS NOT DISTINCT FROM l.{k}' for k in _DAILY_KEYS)}"""
