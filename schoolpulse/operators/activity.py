"""Activity per school from the fact tables: hours, logins and users added.

Each aggregate reduces a fact table to one row per school before any join, and Spark
combines partial sums on the map side, so a hot school costs one small partial row per
task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.measures import to_hours
from schoolpulse.functions.predicates import created_between, in_day_range, is_student, is_teacher

HOURS_COLUMNS = ["hours_spent", "hours_teachers", "hours_students"]
LOGIN_COLUMNS = ["num_logins", "teacher_logins", "student_logins"]
ADDED_COLUMNS = ["users_added", "teachers_added", "students_added"]


def role_seconds(role_test) -> F.Column:
    """Seconds of rows with the role; other rows add 0, so only an all-null group is null."""
    return F.when(role_test, F.col("actual_seconds")).otherwise(F.lit(0))


def seconds_by_center(usage: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Unrounded seconds per center_id (null is one group): total, teachers, students."""
    rows = usage.filter(in_day_range(start, end))
    return rows.groupBy("center_id").agg(
        F.sum("actual_seconds").alias("seconds"),
        F.sum(role_seconds(is_teacher())).alias("teacher_seconds"),
        F.sum(role_seconds(is_student())).alias("student_seconds"),
    )


def hours_by_center(usage: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Hours per school in the day range: each column summed, then rounded half up to a tenth."""
    secs = seconds_by_center(usage, start, end)
    return secs.select(
        "center_id",
        to_hours("seconds").alias("hours_spent"),
        to_hours("teacher_seconds").alias("hours_teachers"),
        to_hours("student_seconds").alias("hours_students"),
    )


def logins_by_center(logins: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Login rows per school in the day range: all roles, teachers and students."""
    rows = logins.filter(in_day_range(start, end))
    return rows.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("num_logins"),
        F.count_if(is_teacher()).alias("teacher_logins"),
        F.count_if(is_student()).alias("student_logins"),
    )


def added_by_center(users: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Distinct users, teachers and students created in the range, per school.

    Status and reseller play no part. The per-user step spreads a large school over
    tasks by user id before the per-school count.
    """
    rows = users.filter(created_between(start, end))
    per_user = rows.groupBy("center_id", "user_id").agg(
        F.max(F.coalesce(is_teacher(), F.lit(False))).alias("is_teacher"),
        F.max(F.coalesce(is_student(), F.lit(False))).alias("is_student"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("center_id").agg(
        F.count("user_id").alias("users_added"),
        F.count_if(known & F.col("is_teacher")).alias("teachers_added"),
        F.count_if(known & F.col("is_student")).alias("students_added"),
    )


def activity_rows(usage: DataFrame, logins: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Usage and login rows stacked in one shape: login rows carry null seconds.

    ``extra`` names further columns both inputs have (such as a month key) to keep.
    """
    base = ["center_id", "user_role", "year", "month", "day", *extra]
    u = usage.select(*base, "actual_seconds", F.lit(False).alias("is_login"))
    lg = logins.select(*base, F.lit(None).cast("long").alias("actual_seconds"), F.lit(True).alias("is_login"))
    return u.unionByName(lg)


def activity_seconds_and_logins(rows: DataFrame, keys: Sequence[str] = ("center_id",)) -> DataFrame:
    """Per key (default center_id): unrounded seconds (total, teachers, students) of the
    usage rows and login counts of the login rows; a side without rows leaves its
    columns null."""
    usage, login = ~F.col("is_login"), F.col("is_login")
    return rows.groupBy(*keys).agg(
        F.sum(F.when(usage, F.col("actual_seconds"))).alias("seconds"),
        F.sum(F.when(usage, role_seconds(is_teacher()))).alias("teacher_seconds"),
        F.sum(F.when(usage, role_seconds(is_student()))).alias("student_seconds"),
        F.sum(F.when(login, F.lit(1))).cast("long").alias("num_logins"),
        F.sum(F.when(login, F.when(is_teacher(), 1).otherwise(0))).cast("long").alias("teacher_logins"),
        F.sum(F.when(login, F.when(is_student(), 1).otherwise(0))).cast("long").alias("student_logins"),
    )


def hours_from_seconds(totals: DataFrame, keys: Sequence[str] = ("center_id",)) -> DataFrame:
    """Round the summed seconds of :func:`activity_seconds_and_logins` to hours."""
    return totals.select(
        *keys,
        to_hours("seconds").alias("hours_spent"),
        to_hours("teacher_seconds").alias("hours_teachers"),
        to_hours("student_seconds").alias("hours_students"),
        *LOGIN_COLUMNS,
    )


def activity_by_center(usage: DataFrame, logins: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Hours and logins per school in the day range, from one aggregation of both tables.

    Equal to :func:`hours_by_center` and :func:`logins_by_center` matched on
    ``center_id`` (a school with rows in only one table has nulls for the other), but
    with one shuffle of partial rows instead of two.
    """
    in_range = in_day_range(start, end)
    rows = activity_rows(usage.filter(in_range), logins.filter(in_range))
    return hours_from_seconds(activity_seconds_and_logins(rows))
