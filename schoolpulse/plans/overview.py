"""The per-school overview and the reports derived from it.

The overview is the roster of active users per reseller and school, with the school's
activity in a date range attached: users added, hours spent and logins, in total and by
teachers and students. Activity is matched to roster rows on ``center_id`` alone, so a
school listed under two resellers shows its whole activity on both rows, and a school
with no activity in the range gets null measures rather than 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolpulse.functions.dates import month_length, month_starts
from schoolpulse.functions.measures import to_hours
from schoolpulse.functions.predicates import allowed_reseller, any_of, in_day_range, is_active, is_student, is_teacher
from schoolpulse.operators.activity import (
    ADDED_COLUMNS,
    HOURS_COLUMNS,
    LOGIN_COLUMNS,
    activity_by_center,
    activity_rows,
    activity_seconds_and_logins,
    added_by_center,
    hours_from_seconds,
)
from schoolpulse.operators.roster import ROSTER_COLUMNS, roster
from schoolpulse.sources.tables import Tables

OVERVIEW_COLUMNS = ROSTER_COLUMNS[:13] + ADDED_COLUMNS + HOURS_COLUMNS + LOGIN_COLUMNS + ROSTER_COLUMNS[13:]

RANGE_COLUMN_TYPES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in ADDED_COLUMNS},
    **{c: T.DoubleType() for c in HOURS_COLUMNS},
    **{c: T.LongType() for c in LOGIN_COLUMNS},
}


def roster_rows(users: DataFrame, excluded: Iterable[str] = (), reseller: str | None = None) -> DataFrame:
    """Active roster rows of allowed resellers, or of one named reseller.

    Naming a reseller replaces the exclusion list, so a demo reseller can still be
    reported on when asked for by name.
    """
    if reseller is not None:
        return users.filter(is_active() & (F.col("region_name") == F.lit(reseller)))
    return users.filter(is_active() & allowed_reseller(excluded))


def center_roster(
    users: DataFrame,
    as_of: date,
    excluded: Iterable[str] = (),
    reseller: str | None = None,
) -> DataFrame:
    """Active roster per (region_id, center_id): user counts, seat limits, term and days left."""
    return roster(roster_rows(users, excluded, reseller), as_of)


def pad_to_overview(roster_df: DataFrame) -> DataFrame:
    """The roster in the overview's schema, with the nine date-range columns null."""
    padded = roster_df.withColumns(
        {c: F.lit(None).cast(t) for c, t in RANGE_COLUMN_TYPES.items()}
    )
    return padded.select(OVERVIEW_COLUMNS)


def center_overview(
    tables: Tables,
    start: date | None,
    end: date | None,
    as_of: date,
    excluded: Iterable[str] = (),
    reseller: str | None = None,
) -> DataFrame:
    """The overview: roster plus users added, hours and logins in ``start``..``end``.

    ``None`` bounds are open; with both open every fact row and every roster row counts
    (all-time figures). Facts are summed per school before they meet the roster, also for
    one named reseller, so no fact row is ever moved by school on its own.
    """
    users = tables.users
    roster_df = center_roster(users, as_of, excluded, reseller)
    joined = roster_df.join(added_by_center(users, start, end), "center_id", "left").join(
        activity_by_center(tables.usage_events, tables.login_events, start, end), "center_id", "left"
    )
    return joined.select(OVERVIEW_COLUMNS)


def facts_of_reseller(tables: Tables, reseller: str, most: int = 5_000) -> Tables:
    """The same tables, with usage and logins of one reseller's schools only.

    The school ids become a condition of the scan, so that files sorted by school are mostly
    skipped. A reseller with more than ``most`` schools gets the tables as they are: its overview is
    the same, read from all facts.
    """
    schools = roster_rows(tables.users, reseller=reseller).select("center_id").distinct()
    ids = [row.center_id for row in schools.limit(most + 1).collect()]
    if len(ids) > most:
        return tables
    own = F.col("center_id").isin([i for i in ids if i is not None])
    return Tables(lambda name: tables.table(name).where(own) if name in ("usage_events", "login_events") else tables.table(name))


def overview_by_month(
    tables: Tables,
    year: int,
    as_of: date,
    excluded: Iterable[str] = (),
) -> DataFrame:
    """The overview for each month of ``year``, one block of roster rows per month.

    Instead of twelve overviews, each fact table is aggregated once by (school, month),
    keeping only days that exist in their month, as a month's day range would; the
    roster rows are repeated for the twelve months by a generator, not a join.
    """
    users = tables.users
    roster_df = center_roster(users, as_of, excluded)
    months = F.array(*[F.lit(d) for d in month_starts(year)])
    roster_months = roster_df.withColumn("month_start", F.explode(months))

    def month_rows(df: DataFrame) -> DataFrame:
        valid_day = (F.col("day") >= 1) & (F.col("day") <= month_length(F.lit(year), F.col("month")))
        return df.filter((F.col("year") == year) & F.col("month").between(1, 12) & valid_day).withColumn(
            "month_start", F.make_date(F.lit(year), F.col("month"), F.lit(1))
        )

    keys = ["center_id", "month_start"]
    rows = activity_rows(month_rows(tables.usage_events), month_rows(tables.login_events), ["month_start"])
    activity = hours_from_seconds(activity_seconds_and_logins(rows, keys), keys)
    created = users.filter(
        (F.col("user_created_on") >= F.lit(date(year, 1, 1)).cast("timestamp_ntz"))
        & (F.col("user_created_on") < F.lit(date(year + 1, 1, 1)).cast("timestamp_ntz"))
    ).withColumn("month_start", F.trunc(F.to_date("user_created_on"), "month"))
    per_user = created.groupBy("center_id", "month_start", "user_id").agg(
        F.max(F.coalesce(is_teacher(), F.lit(False))).alias("is_teacher"),
        F.max(F.coalesce(is_student(), F.lit(False))).alias("is_student"),
    )
    known = F.col("user_id").isNotNull()
    added = per_user.groupBy("center_id", "month_start").agg(
        F.count("user_id").alias("users_added"),
        F.count_if(known & F.col("is_teacher")).alias("teachers_added"),
        F.count_if(known & F.col("is_student")).alias("students_added"),
    )
    joined = roster_months.join(added, keys, "left").join(activity, keys, "left")
    return joined.select("month_start", *OVERVIEW_COLUMNS)


def reseller_summary(
    tables: Tables,
    start: date | None,
    end: date | None,
    as_of: date,
    excluded: Iterable[str] = (),
) -> DataFrame:
    """The overview rolled up per reseller id.

    Counts are sums of the overview's columns (0 when all are null). Hours are summed in
    seconds over the reseller's schools first and rounded once, so the reseller total is
    not a sum of rounded school figures.
    """
    in_range = in_day_range(start, end)
    activity = activity_seconds_and_logins(activity_rows(tables.usage_events.filter(in_range), tables.login_events.filter(in_range)))
    schools = center_roster(tables.users, as_of, excluded)
    rows = schools.join(added_by_center(tables.users, start, end), "center_id", "left").join(activity, "center_id", "left")
    zero = F.lit(0).cast("long")
    return rows.groupBy("region_id").agg(
        F.min("region_name").alias("region_name"),
        F.count(F.lit(1)).alias("schools"),
        F.coalesce(F.sum("regd_users"), zero).alias("regd_users"),
        F.coalesce(F.sum("regd_students"), zero).alias("regd_students"),
        F.coalesce(F.sum("users_added"), zero).alias("users_added"),
        F.coalesce(F.sum("num_logins"), zero).alias("num_logins"),
        F.coalesce(to_hours(F.sum("seconds")), F.lit(0.0)).alias("hours_spent"),
    )


def inactive_centers(
    tables: Tables,
    start: date | None,
    end: date | None,
    as_of: date,
    excluded: Iterable[str] = (),
) -> DataFrame:
    """Roster schools with no usage row and no login row in the range.

    A usage row with zero or null seconds is still activity, so schools are dropped by
    anti-joins against the ids with any in-range fact row. The ids are made distinct
    first, which each task does for its own rows before the shuffle, so the join sides
    hold one row per school, however many rows a hot school has.
    """
    roster_df = center_roster(tables.users, as_of, excluded)
    used = tables.usage_events.filter(in_day_range(start, end)).select("center_id").distinct()
    logged = tables.login_events.filter(in_day_range(start, end)).select("center_id").distinct()
    idle = roster_df.join(used, "center_id", "left_anti").join(logged, "center_id", "left_anti")
    return idle.select("region_id", "center_id", "region_name", "center_name", "regd_users", "days_remaining")


def sessions_ending_soon(
    users: DataFrame, as_of: date, window_days: int = 90, excluded: Iterable[str] = ()
) -> DataFrame:
    """Roster schools whose session ends within ``window_days`` of ``as_of`` (today included)."""
    roster_df = center_roster(users, as_of, excluded)
    return roster_df.filter(F.col("days_remaining").between(0, window_days)).select(
        "region_id",
        "center_id",
        "region_name",
        "center_name",
        "session_end_date",
        "days_remaining",
        "regd_users",
        "regd_students",
    )


def seat_usage(users: DataFrame, as_of: date, excluded: Iterable[str] = ()) -> DataFrame:
    """Registered teachers and students against seat limits; a flag is null without a limit."""
    roster_df = center_roster(users, as_of, excluded)
    return roster_df.select(
        "region_id",
        "center_id",
        "regd_teachers",
        "trainer_limit",
        (F.col("regd_teachers") > F.col("trainer_limit")).alias("teachers_over"),
        "regd_students",
        "student_limit",
        (F.col("regd_students") > F.col("student_limit")).alias("students_over"),
    )


def reseller_followup(
    tables: Tables,
    start: date | None,
    end: date | None,
    as_of: date,
    window_days: int = 90,
    excluded: Iterable[str] = (),
) -> DataFrame:
    """Roster schools that need their reseller's attention, with the reasons.

    A school is listed when it had no activity in ``start``..``end``, when its session ends
    within ``window_days`` of ``as_of``, or when it has more teachers or students than seats
    (null without a limit, which is no reason).
    """
    in_range = in_day_range(start, end)
    facts = [t.where(in_range).select("center_id") for t in (tables.usage_events, tables.login_events)]
    active = facts[0].union(facts[1]).distinct().withColumn("active", F.lit(True))
    reasons = {
        "inactive": F.col("active").isNull(),
        "ending_soon": F.coalesce(F.col("days_remaining").between(0, window_days), F.lit(False)),
        "teachers_over": F.col("regd_teachers") > F.col("trainer_limit"),
        "students_over": F.col("regd_students") > F.col("student_limit"),
    }
    schools = center_roster(tables.users, as_of, excluded).join(active, "center_id", "left").withColumns(reasons)
    return schools.where(any_of(F.col(r) for r in reasons)).select(
        "region_id", "center_id", "region_name", "center_name", "days_remaining", *reasons
    )
