"""Licence jobs: seat limits over time and activity around the licensed term."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.jobs import sqltext as q
from schoolpulse.plans import licences as plans
from schoolpulse.settings import STANDARD, ReportSettings
from schoolpulse.sources.tables import load_tables

# The months that the seat history covers without settings.
HISTORY = replace(STANDARD, start=date(2022, 1, 1), end=date(2024, 12, 31))


def seat_usage_history(spark: SparkSession, path: str, settings: ReportSettings = HISTORY) -> DataFrame:
    """Registered teachers and students against seat limits at each month end.

    An open start is January of the as-of day's year, an open end the as-of day's month.
    """
    t = load_tables(spark, path, settings.collation)
    start = settings.start or date(settings.as_of.year, 1, 1)
    return plans.seat_usage_history(t.roster_changes, t.seat_limits, start, settings.end or settings.as_of)


SEAT_USAGE_HISTORY_SQL = """WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m)
),
seen AS (
  SELECT e.month_end, c.*, rank() OVER (PARTITION BY e.month_end, center_id, user_id ORDER BY changed_on DESC) AS age
  FROM ends e JOIN roster_changes c ON CAST(changed_on AS DATE) <= month_end
  WHERE center_id IS NOT NULL AND user_id IS NOT NULL
),
people AS (
  SELECT month_end, center_id,
    count(DISTINCT user_id) FILTER (WHERE age = 1 AND status = 1 AND user_role = 'INSTRUCTOR') AS teachers,
    count(DISTINCT user_id) FILTER (WHERE age = 1 AND status = 1 AND user_role = 'LEARNER') AS students
  FROM seen GROUP BY ALL
),
rules AS (
  SELECT month_end, s.*, rank() OVER (PARTITION BY month_end, center_id ORDER BY valid_from DESC) AS age
  FROM ends JOIN seat_limits s ON valid_from <= month_end WHERE center_id IS NOT NULL
),
limits AS (
  SELECT month_end, center_id, max(trainer_limit) AS trainer_limit, max(student_limit) AS student_limit
  FROM rules WHERE age = 1 GROUP BY ALL
)
SELECT month_end, center_id, coalesce(teachers, 0) AS regd_teachers, trainer_limit,
  coalesce(teachers, 0) > trainer_limit AS teachers_over,
  coalesce(students, 0) AS regd_students, student_limit, coalesce(students, 0) > student_limit AS students_over
FROM people FULL JOIN limits USING (month_end, center_id)"""


def term_activity(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours and logins of each school before, during and after its licensed term."""
    t = load_tables(spark, path, settings.collation)
    return plans.term_activity(t.users, t.usage_events, t.login_events)


_PERIOD = """CASE WHEN year * 10000 + month * 100 + day < CAST(strftime(term_start, '%Y%m%d') AS INT) THEN 'before'
    WHEN year * 10000 + month * 100 + day > CAST(strftime(term_end, '%Y%m%d') AS INT) THEN 'after' ELSE 'in_term' END"""
_PERIODS = ("before", "in_term", "after")


def _period_sum(column: str, period: str) -> str:
    return f"coalesce(sum({column}) FILTER (WHERE period = '{period}'), 0)"


TERM_ACTIVITY_SQL = f"""WITH terms AS (
  SELECT center_id, min(session_start_date) AS term_start, max(session_end_date) AS term_end
  FROM users WHERE center_id IS NOT NULL GROUP BY center_id
),
facts AS (
  SELECT center_id, year, month, day, actual_seconds AS seconds, 0 AS login FROM usage_events
  UNION ALL SELECT center_id, year, month, day, NULL, 1 FROM login_events
),
placed AS (
  SELECT t.*, seconds, login, {_PERIOD} AS period
  FROM terms t LEFT JOIN (SELECT * FROM facts WHERE year + month + day IS NOT NULL) f ON f.center_id = t.center_id
)
SELECT center_id, term_start, term_end,
  {", ".join(f"{q.hours(_period_sum('seconds', p))} AS hours_{p}" for p in _PERIODS)},
  {", ".join(f"CAST({_period_sum('login', p)} AS BIGINT) AS logins_{p}" for p in _PERIODS)}
FROM placed GROUP BY center_id, term_start, term_end"""
