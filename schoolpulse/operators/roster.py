"""Roster aggregates: registered users, teachers and students per reseller and school.

The distinct counts run in two steps. The first groups by (reseller, school, user), so
a school that holds a third of all roster rows is still spread over many tasks by user
id; the second step counts the per-user rows of each school. School attributes are
picked by a separate aggregation whose map side already reduces each task's rows to one
per school.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.dates import days_remaining
from schoolpulse.functions.predicates import is_student, is_teacher
from schoolpulse.operators.keys import join_on_keys

ROSTER_KEYS = ["region_id", "center_id"]

# Attributes shown once per school; they are picked together from one roster row.
ROSTER_ATTRIBUTES = [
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

ROSTER_COLUMNS = [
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
    "session_start_date",
    "session_end_date",
    "days_remaining",
    "product",
    "license_key",
]


def roster_counts(users: DataFrame) -> DataFrame:
    """Per (region_id, center_id): distinct users, distinct teachers and student rows.

    ``regd_students`` counts student rows, repeats included, while the two other counts
    are distinct non-null user ids, so it may exceed ``regd_users``.
    """
    per_user = users.groupBy(*ROSTER_KEYS, "user_id").agg(
        F.max(F.coalesce(is_teacher(), F.lit(False))).alias("is_teacher"),
        F.count_if(is_student()).alias("student_rows"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy(*ROSTER_KEYS).agg(
        F.count("user_id").alias("regd_users"),
        F.count_if(known & F.col("is_teacher")).alias("regd_teachers"),
        F.sum("student_rows").alias("regd_students"),
    )


def roster_attributes(users: DataFrame) -> DataFrame:
    """Per (region_id, center_id): the school attributes, all taken from one row.

    The smallest attribute tuple is taken (nulls sort first), so the pick is the same
    under any partitioning and never mixes values of different rows. A minimum over structs
    sorts its rows, so repeated attributes are hashed away first.
    """
    attributes = users.select(*ROSTER_KEYS, *ROSTER_ATTRIBUTES).distinct()
    return attributes.groupBy(*ROSTER_KEYS).agg(F.min(F.struct(*ROSTER_ATTRIBUTES)).alias("attrs"))


def roster(users: DataFrame, as_of: date) -> DataFrame:
    """The roster report over already-filtered roster rows, one row per (region_id, center_id)."""
    joined = join_on_keys(roster_counts(users), roster_attributes(users), ROSTER_KEYS)
    a = F.col("attrs")
    return joined.select(
        "region_id",
        "center_id",
        a["region_name"].alias("region_name"),
        a["center_name"].alias("center_name"),
        "regd_users",
        "regd_teachers",
        "regd_students",
        a["trainer_limit"].alias("trainer_limit"),
        a["student_limit"].alias("student_limit"),
        F.to_date(a["center_created_on"]).alias("center_created_date"),
        a["session_start_date"].alias("session_start_date"),
        a["session_end_date"].alias("session_end_date"),
        days_remaining(a["session_end_date"], as_of).alias("days_remaining"),
        a["product"].alias("product"),
        a["license_key"].alias("license_key"),
    )
