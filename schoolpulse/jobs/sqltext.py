"""Pieces of DuckDB SQL shared by the jobs' independent statements of their results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def day_range(start: date | None, end: date | None) -> str:
    """Inclusive range over split year, month, day columns, compared part by part."""
    parts = []
    if start is not None:
        y, m, d = start.year, start.month, start.day
        parts.append(f"(year > {y} OR (year = {y} AND (month > {m} OR (month = {m} AND day >= {d}))))")
    if end is not None:
        y, m, d = end.year, end.month, end.day
        parts.append(f"(year < {y} OR (year = {y} AND (month < {m} OR (month = {m} AND day <= {d}))))")
    return " AND ".join(parts) if parts else "TRUE"


def created_range(start: date | None, end: date | None) -> str:
    parts = []
    if start is not None:
        parts.append(f"user_created_on >= TIMESTAMP '{start.isoformat()} 00:00:00'")
    if end is not None:
        parts.append(f"user_created_on < TIMESTAMP '{(end + timedelta(days=1)).isoformat()} 00:00:00'")
    return " AND ".join(parts) if parts else "TRUE"


def hours(seconds_sum: str) -> str:
    """Exact half-up rounding of seconds to tenths of an hour, as a double."""
    x = f"({seconds_sum})"
    return f"CAST(sign({x}) * ((abs({x}) * 10 + 1800) // 3600) / 10.0 AS DOUBLE)"


ATTRS = [
    "region_name",
    "center_name",
    "center_created_on",
    "session_start_date",
    "session_end_date",
    "trainer_limit",
    "student_limit",
    "product",
    "license_key",
]


def _field(name: str) -> str:
    return f"struct_extract(a, '{name}')"


def roster_cte(as_of: date, where: str) -> str:
    """CTE ``roster``: the active roster report over users rows matching ``where``."""
    pack = ", ".join(f"'{a}': {a}" for a in ATTRS)
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in ATTRS)
    return f"""
roster_groups AS (
  SELECT region_id, center_id,
    CAST(count(DISTINCT user_id) AS BIGINT) AS regd_users,
    CAST(count(DISTINCT CASE WHEN user_role = 'INSTRUCTOR' THEN user_id END) AS BIGINT) AS regd_teachers,
    CAST(count(*) FILTER (WHERE user_role = 'LEARNER') AS BIGINT) AS regd_students,
    first({{{pack}}} ORDER BY {order}) AS a
  FROM users WHERE status = 1 AND {where}
  GROUP BY region_id, center_id
),
roster AS (
  SELECT region_id, center_id, {_field('region_name')} AS region_name, {_field('center_name')} AS center_name,
    regd_users, regd_teachers, regd_students,
    {_field('trainer_limit')} AS trainer_limit, {_field('student_limit')} AS student_limit,
    CAST({_field('center_created_on')} AS DATE) AS center_created_date,
    {_field('session_start_date')} AS session_start_date, {_field('session_end_date')} AS session_end_date,
    CAST(date_diff('day', DATE '{as_of.isoformat()}', {_field('session_end_date')}) AS INTEGER) AS days_remaining,
    {_field('product')} AS product, {_field('license_key')} AS license_key
  FROM roster_groups
)"""


def allowed_where(excluded: Iterable[str]) -> str:
    excluded = list(excluded)
    if not excluded:
        return "region_name IS NOT NULL"
    return f"region_name IS NOT NULL AND region_name NOT IN {sql_list(excluded)}"


def measures_ctes(start: date | None, end: date | None) -> str:
    """CTEs ``added``, ``hours`` and ``logins`` per center_id for the range."""
    return f"""
added AS (
  SELECT center_id,
    CAST(count(DISTINCT user_id) AS BIGINT) AS users_added,
    CAST(count(DISTINCT CASE WHEN user_role = 'INSTRUCTOR' THEN user_id END) AS BIGINT) AS teachers_added,
    CAST(count(DISTINCT CASE WHEN user_role = 'LEARNER' THEN user_id END) AS BIGINT) AS students_added
  FROM users WHERE {created_range(start, end)} GROUP BY center_id
),
hours AS (
  SELECT center_id,
    {hours('sum(actual_seconds)')} AS hours_spent,
    {hours("sum(CASE WHEN user_role = 'INSTRUCTOR' THEN actual_seconds ELSE 0 END)")} AS hours_teachers,
    {hours("sum(CASE WHEN user_role = 'LEARNER' THEN actual_seconds ELSE 0 END)")} AS hours_students
  FROM usage_events WHERE {day_range(start, end)} GROUP BY center_id
),
logins AS (
  SELECT center_id,
    CAST(count(*) AS BIGINT) AS num_logins,
    CAST(count(*) FILTER (WHERE user_role = 'INSTRUCTOR') AS BIGINT) AS teacher_logins,
    CAST(count(*) FILTER (WHERE user_role = 'LEARNER') AS BIGINT) AS student_logins
  FROM login_events WHERE {day_range(start, end)} GROUP BY center_id
)"""


OVERVIEW_SELECT = """
SELECT r.region_id, r.center_id, r.region_name, r.center_name, r.regd_users, r.regd_teachers, r.regd_students,
  r.trainer_limit, r.student_limit, r.center_created_date, r.session_start_date, r.session_end_date, r.days_remaining,
  ad.users_added, ad.teachers_added, ad.students_added,
  h.hours_spent, h.hours_teachers, h.hours_students,
  l.num_logins, l.teacher_logins, l.student_logins,
  r.product, r.license_key
FROM roster r
LEFT JOIN added ad ON r.center_id = ad.center_id
LEFT JOIN hours h ON r.center_id = h.center_id
LEFT JOIN logins l ON r.center_id = l.center_id"""


def overview_cte(start: date | None, end: date | None, as_of: date, where: str) -> str:
    """CTE ``overview``: the full overview for the range over roster rows matching ``where``."""
    return f"""{roster_cte(as_of, where)},
{measures_ctes(start, end)},
overview AS ({OVERVIEW_SELECT}
)"""
