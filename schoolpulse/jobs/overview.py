"""Overview jobs: the per-school overview, its variants and roll-ups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.functions.dates import days_in_month

from schoolpulse.jobs import sqltext as q
from schoolpulse.operators import activity
from schoolpulse.plans import overview as plans
from schoolpulse.settings import STANDARD, ReportSettings
from schoolpulse.sources.tables import load_tables

_S = STANDARD
_ALLOWED = q.allowed_where(_S.excluded)


def center_roster(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Active roster per reseller and school, demo resellers excluded."""
    return plans.center_roster(load_tables(spark, path, settings.collation).users, settings.as_of, settings.excluded)


CENTER_ROSTER_SQL = f"WITH {q.roster_cte(_S.as_of, _ALLOWED)}\nSELECT * FROM roster"


def center_roster_padded(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The landing overview before dates are chosen: roster rows, range columns null."""
    return plans.pad_to_overview(center_roster(spark, path, settings))


CENTER_ROSTER_PADDED_SQL = f"""WITH {q.roster_cte(_S.as_of, _ALLOWED)}
SELECT region_id, center_id, region_name, center_name, regd_users, regd_teachers, regd_students,
  trainer_limit, student_limit, center_created_date, session_start_date, session_end_date, days_remaining,
  CAST(NULL AS BIGINT) AS users_added, CAST(NULL AS BIGINT) AS teachers_added, CAST(NULL AS BIGINT) AS students_added,
  CAST(NULL AS DOUBLE) AS hours_spent, CAST(NULL AS DOUBLE) AS hours_teachers, CAST(NULL AS DOUBLE) AS hours_students,
  CAST(NULL AS BIGINT) AS num_logins, CAST(NULL AS BIGINT) AS teacher_logins, CAST(NULL AS BIGINT) AS student_logins,
  product, license_key
FROM roster"""


def hours_by_center(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Hours per school in the standard range: total, teachers, students."""
    return activity.hours_by_center(load_tables(spark, path, settings.collation).usage_events, settings.start, settings.end)


HOURS_BY_CENTER_SQL = f"WITH {q.measures_ctes(_S.start, _S.end)}\nSELECT * FROM hours"


def logins_by_center(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Logins per school in the standard range: total, teachers, students."""
    return activity.logins_by_center(load_tables(spark, path, settings.collation).login_events, settings.start, settings.end)


LOGINS_BY_CENTER_SQL = f"WITH {q.measures_ctes(_S.start, _S.end)}\nSELECT * FROM logins"


def added_by_center(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Users, teachers and students added per school in the standard range."""
    return activity.added_by_center(load_tables(spark, path, settings.collation).users, settings.start, settings.end)


ADDED_BY_CENTER_SQL = f"WITH {q.measures_ctes(_S.start, _S.end)}\nSELECT * FROM added"


def center_overview(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The flagship overview of every allowed reseller for the standard range."""
    return plans.center_overview(
        load_tables(spark, path, settings.collation), settings.start, settings.end, settings.as_of, settings.excluded
    )


CENTER_OVERVIEW_SQL = f"WITH {q.overview_cte(_S.start, _S.end, _S.as_of, _ALLOWED)}\nSELECT * FROM overview"


def center_overview_reseller(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The overview of one named reseller; the exclusion list does not apply."""
    tables = plans.facts_of_reseller(load_tables(spark, path, settings.collation), settings.reseller)
    return plans.center_overview(tables, settings.start, settings.end, settings.as_of, reseller=settings.reseller)


CENTER_OVERVIEW_RESELLER_SQL = (
    f"WITH {q.overview_cte(_S.start, _S.end, _S.as_of, 'region_name = ' + q.quote(_S.reseller))}\n"
    "SELECT * FROM overview"
)


def center_overview_all_time(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The overview with open date bounds: all-time users added, hours and logins."""
    return plans.center_overview(load_tables(spark, path, settings.collation), None, None, settings.as_of, settings.excluded)


CENTER_OVERVIEW_ALL_TIME_SQL = f"WITH {q.overview_cte(None, None, _S.as_of, _ALLOWED)}\nSELECT * FROM overview"


def overview_by_month(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The overview for each month of the settings' year, tagged with the month's first day."""
    return plans.overview_by_month(load_tables(spark, path, settings.collation), settings.year, settings.as_of, settings.excluded)


def _overview_by_month_sql(year: int) -> str:
    blocks = []
    for m in range(1, 13):
        first, last = date(year, m, 1), date(year, m, days_in_month(year, m))
        blocks.append(
            f"SELECT DATE '{first.isoformat()}' AS month_start, * FROM ("
            f"WITH {q.overview_cte(first, last, _S.as_of, _ALLOWED)} SELECT * FROM overview)"
        )
    return "\nUNION ALL\n".join(blocks)


OVERVIEW_BY_MONTH_SQL = _overview_by_month_sql(_S.year)


def reseller_summary(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """The overview rolled up per reseller for the standard range."""
    return plans.reseller_summary(
        load_tables(spark, path, settings.collation), settings.start, settings.end, settings.as_of, settings.excluded
    )


RESELLER_SUMMARY_SQL = f"""WITH {q.overview_cte(_S.start, _S.end, _S.as_of, _ALLOWED)},
secs AS (SELECT center_id, sum(actual_seconds) AS seconds FROM usage_events WHERE {q.day_range(_S.start, _S.end)} GROUP BY center_id)
SELECT o.region_id, min(o.region_name) AS region_name, CAST(count(*) AS BIGINT) AS schools,
  CAST(coalesce(sum(o.regd_users), 0) AS BIGINT) AS regd_users,
  CAST(coalesce(sum(o.regd_students), 0) AS BIGINT) AS regd_students,
  CAST(coalesce(sum(o.users_added), 0) AS BIGINT) AS users_added,
  CAST(coalesce(sum(o.num_logins), 0) AS BIGINT) AS num_logins,
  coalesce({q.hours('sum(s.seconds)')}, 0.0) AS hours_spent
FROM overview o LEFT JOIN secs s ON o.center_id = s.center_id
GROUP BY o.region_id"""


def inactive_centers(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Roster schools with no usage and no login at all in the standard range."""
    return plans.inactive_centers(
        load_tables(spark, path, settings.collation), settings.start, settings.end, settings.as_of, settings.excluded
    )


INACTIVE_CENTERS_SQL = f"""WITH {q.roster_cte(_S.as_of, _ALLOWED)}
SELECT region_id, center_id, region_name, center_name, regd_users, days_remaining FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM usage_events u WHERE u.center_id = r.center_id AND {q.day_range(_S.start, _S.end)})
  AND NOT EXISTS (SELECT 1 FROM login_events l WHERE l.center_id = r.center_id AND {q.day_range(_S.start, _S.end)})"""


def sessions_ending_soon(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Roster schools whose session ends within 90 days of the as-of day."""
    return plans.sessions_ending_soon(load_tables(spark, path, settings.collation).users, settings.as_of, 90, settings.excluded)


SESSIONS_ENDING_SOON_SQL = f"""WITH {q.roster_cte(_S.as_of, _ALLOWED)}
SELECT region_id, center_id, region_name, center_name, session_end_date, days_remaining, regd_users, regd_students
FROM roster WHERE days_remaining BETWEEN 0 AND 90"""


def seat_usage(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Registered teachers and students of each roster school against its seat limits."""
    return plans.seat_usage(load_tables(spark, path, settings.collation).users, settings.as_of, settings.excluded)


SEAT_USAGE_SQL = f"""WITH {q.roster_cte(_S.as_of, _ALLOWED)}
SELECT region_id, center_id, regd_teachers, trainer_limit, regd_teachers > trainer_limit AS teachers_over,
  regd_students, student_limit, regd_students > student_limit AS students_over
FROM roster"""
