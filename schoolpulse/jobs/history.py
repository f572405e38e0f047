"""Roster history jobs: who was registered where, and for how long."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.plans import history as plans
from schoolpulse.settings import STANDARD, STUDENT_ROLE, TEACHER_ROLE, ReportSettings
from schoolpulse.sources.tables import load_tables
from schoolpulse.workspace import new_folder

# The months that reports for any period cover without settings.
HISTORY = replace(STANDARD, start=date(2022, 1, 1), end=date(2024, 12, 31))


def _stored(spark: SparkSession, frame: DataFrame, folder: str | None, name: str) -> DataFrame:
    """``frame`` written as table ``name`` and read back; a rerun in the same folder replaces it."""
    path = f"{folder}/{name}.parquet" if folder else new_folder(spark, name)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def roster_periods(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The change log as dated periods, stored as a table: when each user held which role at a school.

    :func:`schoolpulse.plans.history.roster_on` returns the roster of any day from it.
    """
    changes = load_tables(spark, path, settings.collation).roster_changes
    return _stored(spark, plans.roster_periods(changes), settings.folder, "roster-periods")


def _periods_sql(role: str, rows: str = "roster_changes") -> str:
    return f"""known AS (
  SELECT *, {role} AS held FROM {rows} WHERE user_id IS NOT NULL AND center_id IS NOT NULL AND changed_on IS NOT NULL
),
moments AS (
  SELECT *, lead(changed_on) OVER member AS until, row_number() OVER member AS nth
  FROM (SELECT DISTINCT user_id, center_id, changed_on FROM known)
  WINDOW member AS (PARTITION BY user_id, center_id ORDER BY changed_on)
),
active AS (
  SELECT DISTINCT m.*, held FROM moments m JOIN known USING (user_id, center_id, changed_on) WHERE status = 1
),
runs AS (
  SELECT *, nth - row_number() OVER (PARTITION BY user_id, center_id, held ORDER BY nth) AS run FROM active
),
periods AS (
  SELECT user_id, center_id, held, min(changed_on) AS valid_from, CASE WHEN count(*) = count(until) THEN max(until) END AS valid_to
  FROM runs GROUP BY user_id, center_id, held, run
)"""


ROSTER_PERIODS_SQL = f"WITH {_periods_sql('user_role')} SELECT user_id, center_id, held AS user_role, valid_from, valid_to FROM periods"


def users_in_period(spark: SparkSession, path: str, settings: ReportSettings = HISTORY) -> DataFrame:
    """Distinct users, teachers and students of each school in every month, quarter and year.

    Stores who was registered in each month; any span of these months can be counted from that
    table with :func:`schoolpulse.plans.history.users_in_spans`. Open bounds are those of the
    as-of day's year.
    """
    start, end = settings.start or settings.as_of.replace(month=1), settings.end or settings.as_of
    start, end = date(start.year, 1, 1), date(end.year, 12, 31)
    periods = plans.roster_periods(load_tables(spark, path, settings.collation).roster_changes)
    members = _stored(spark, plans.month_members(periods, start, end), settings.folder, "month-members")
    return plans.users_in_spans(members, plans.calendar_spans(start, end))


USERS_IN_PERIOD_SQL = f"""WITH {_periods_sql('user_role')},
spans AS (
  SELECT CAST(s AS DATE) AS period_start, CAST(s + n - INTERVAL 1 DAY AS DATE) AS period_end
  FROM (SELECT unnest([INTERVAL 1 MONTH, INTERVAL 3 MONTH, INTERVAL 12 MONTH]) AS n, unnest([1, 3, 12]) AS months),
    range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(s)
  WHERE (month(s) - 1) % months = 0
)
SELECT period_start, period_end, center_id, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE held = '{TEACHER_ROLE}') AS teachers,
  count(DISTINCT user_id) FILTER (WHERE held = '{STUDENT_ROLE}') AS students
FROM spans JOIN periods ON valid_from < period_end + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to > period_start)
GROUP BY ALL"""


def double_registrations(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Users registered at two schools at the same time, and since when."""
    return plans.double_registrations(plans.stays(load_tables(spark, path, settings.collation).roster_changes))


DOUBLE_REGISTRATIONS_SQL = f"""WITH {_periods_sql('true')}
SELECT a.user_id, a.center_id AS center_id_a, b.center_id AS center_id_b,
  greatest(a.valid_from, b.valid_from) AS both_from, least(a.valid_to, b.valid_to) AS both_to
FROM periods a JOIN periods b ON a.user_id = b.user_id AND a.center_id < b.center_id
  AND (a.valid_to IS NULL OR b.valid_from < a.valid_to) AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)"""


def user_retention(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """How long users stay at each school, as of the as-of day."""
    return plans.user_retention(load_tables(spark, path, settings.collation).roster_changes, settings.as_of)


USER_RETENTION_SQL = f"""WITH {_periods_sql('true', f"(FROM roster_changes WHERE CAST(changed_on AS DATE) <= DATE '{STANDARD.as_of}')")},
lengths AS (
  SELECT center_id, valid_to IS NOT NULL AS over,
    CAST(floor(epoch_us(coalesce(valid_to, TIMESTAMP '{STANDARD.as_of}' + INTERVAL 1 DAY) - valid_from) / 86400e6) AS INT) AS days
  FROM periods
),
risks AS (
  SELECT center_id, days, (SELECT count(*) FROM lengths o WHERE o.center_id = l.center_id AND o.days >= l.days) AS at_risk, count(*) AS ended
  FROM lengths l WHERE over GROUP BY center_id, days
)
SELECT center_id, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY center_id ORDER BY days) AS share_staying FROM risks"""
