"""Schools against their licences over time: seat limits at each month end, and activity
before, during and after the licensed term."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.measures import to_hours
from schoolpulse.functions.predicates import is_active, is_student, is_teacher
from schoolpulse.operators.activity import activity_rows


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def seat_usage_history(roster_changes: DataFrame, seat_limits: DataFrame, start: date, end: date) -> DataFrame:
    """Registered teachers and students of each school against its seat limits, at the end
    of each month from ``start``'s to ``end``'s.

    A user's state at a school is their latest change up to that day (all rows of that
    moment hold together), a school's limits are those of its latest row. A school appears
    from its first dated row on; rows without a date, school or user are left out, and
    repeated rows change nothing. A flag is null without a limit.

    Every user is first reduced to one state a month and every school to one change of its
    counts a month, so that the windows run over months, not over changes.
    """
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1

    def dated(rows: DataFrame, day: str) -> DataFrame:
        month = F.greatest(_month_number(day), F.lit(first))
        return rows.where(F.col(day).isNotNull() & F.col("center_id").isNotNull()).withColumn("month", month).where(F.col("month") <= last)

    def holds(role: Column) -> Column:
        return F.max(F.coalesce(is_active() & role, F.lit(False)).cast("int"))

    user = ["center_id", "user_id"]
    moments = (
        dated(roster_changes, "changed_on")
        .where(F.col("user_id").isNotNull())
        .groupBy(*user, "month", "changed_on")
        .agg(holds(is_teacher()).alias("teacher"), holds(is_student()).alias("student"))
    )
    states = moments.groupBy(*user, "month").agg(F.max(F.struct("changed_on", "teacher", "student")).alias("state"))
    earlier = Window.partitionBy(*user).orderBy("month")

    def change(role: str) -> Column:
        now = F.col(f"state.{role}")
        return (now - F.coalesce(F.lag(now).over(earlier), F.lit(0))).alias(role)

    changes = states.select("center_id", "month", change("teacher"), change("student"), F.lit(None).alias("limits"))
    limits = (
        dated(seat_limits, "valid_from")
        .groupBy("center_id", "month", "valid_from")
        .agg(F.max("trainer_limit").alias("trainer"), F.max("student_limit").alias("learner"))
        .select("center_id", "month", F.lit(0).alias("teacher"), F.lit(0).alias("student"), F.struct("valid_from", "trainer", "learner").alias("limits"))
    )
    months = (
        changes.unionByName(limits)
        .groupBy("center_id", "month")
        .agg(F.sum("teacher").alias("teacher"), F.sum("student").alias("student"), F.max("limits").alias("limits"))
    )
    school = Window.partitionBy("center_id").orderBy("month")
    so_far = school.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("month").over(school) - 1, F.lit(last))
    totals = months.select(
        "center_id",
        F.sum("teacher").over(so_far).alias("regd_teachers"),
        F.sum("student").over(so_far).alias("regd_students"),
        F.last("limits", ignorenulls=True).over(so_far).alias("limits"),
        F.sequence("month", until).alias("months"),
    ).withColumn("month", F.explode("months"))
    return totals.select(
        F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"),
        "center_id",
        "regd_teachers",
        F.col("limits.trainer").alias("trainer_limit"),
        (F.col("regd_teachers") > F.col("limits.trainer")).alias("teachers_over"),
        "regd_students",
        F.col("limits.learner").alias("student_limit"),
        (F.col("regd_students") > F.col("limits.learner")).alias("students_over"),
    )


def term_activity(users: DataFrame, usage: DataFrame, logins: DataFrame) -> DataFrame:
    """Hours and logins of every roster school before, in and after its licensed term.

    The term runs from the school's earliest session start to its latest session end, both
    included; a side without a date is open. Stored days compare part by part, so impossible
    ones count too; rows that lack a part are left out. The facts become one row for each
    school and day before they meet the terms.
    """
    terms = (
        users.where("center_id is not null")
        .groupBy("center_id")
        .agg(F.min("session_start_date").alias("term_start"), F.max("session_end_date").alias("term_end"))
    )
    days = (
        activity_rows(usage, logins)
        .where("center_id is not null and year is not null and month is not null and day is not null")
        .groupBy("center_id", "year", "month", "day")
        .agg(F.sum("actual_seconds").alias("seconds"), F.count_if("is_login").alias("logins"))
    )

    def parts(day: str) -> Column:
        return F.struct(F.year(day).alias("year"), F.month(day).alias("month"), F.day(day).alias("day"))

    stored = F.struct("year", "month", "day")
    period = (
        F.when(F.col("term_start").isNotNull() & (stored < parts("term_start")), "before")
        .when(F.col("term_end").isNotNull() & (stored > parts("term_end")), "after")
        .otherwise("in_term")
    )
    periods = ("before", "in_term", "after")

    def total(column: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == name, F.col(column))), F.lit(0))

    return (
        terms.join(days, "center_id", "left")
        .withColumn("period", period)
        .groupBy("center_id", "term_start", "term_end")
        .agg(
            *[to_hours(total("seconds", p)).alias(f"hours_{p}") for p in periods],
            *[total("logins", p).alias(f"logins_{p}") for p in periods],
        )
    )
