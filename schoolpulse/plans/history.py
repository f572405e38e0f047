"""The roster over time: who held which role where, from the log of changes.

A user's state at a school is all rows of the latest moment up to a given time. Everything here
works on periods between such moments, half-open: ``valid_from`` belongs to the period,
``valid_to`` no longer does and is null while it lasts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.predicates import is_active, is_student, is_teacher
from schoolpulse.operators.ordering import with_position

MEMBER = ["user_id", "center_id"]


def _periods(changes: DataFrame, value: str) -> DataFrame:
    """(user_id, center_id, value, valid_from, valid_to): when each user held each value at a school.

    A value is held while a row of the user's state has it and is active. Windows run within
    one user and school, over distinct moments, so they stay short.
    """
    known = changes.where("user_id is not null and center_id is not null and changed_on is not null")
    # Null is a value too: it is kept inside a struct, which sets don't leave out.
    states = known.groupBy(*MEMBER, "changed_on").agg(F.collect_set(F.when(is_active(), F.struct(value))).alias("held"))
    in_time = Window.partitionBy(*MEMBER).orderBy("changed_on")

    def misses(held: Column) -> Column:
        return F.coalesce(~F.array_contains(held, F.col("one")), F.lit(True))

    edges = (
        states.withColumns({"until": F.lead("changed_on").over(in_time), "before": F.lag("held").over(in_time), "after": F.lead("held").over(in_time)})
        .withColumn("one", F.explode("held"))
        .select(*MEMBER, "changed_on", "until", F.col(f"one.{value}").alias(value), misses(F.col("before")).alias("starts"), misses(F.col("after")).alias("ends"))
        .where("starts or ends")
    )
    # Starts and ends of one value take turns, so a start that is no end is followed by its end.
    following = F.lead("until").over(Window.partitionBy(*MEMBER, value).orderBy("changed_on"))
    return (
        edges.withColumn("valid_to", F.when(F.col("ends"), F.col("until")).otherwise(following))
        .where("starts")
        .select(*MEMBER, value, F.col("changed_on").alias("valid_from"), "valid_to")
    )


def roster_periods(changes: DataFrame) -> DataFrame:
    """(user_id, center_id, user_role, valid_from, valid_to): every unbroken period in which a user held a role.

    Repeated rows and changes that leave the role in place don't split a period. Rows without
    a user, school or moment are left out; a null role is a role.
    """
    return _periods(changes, "user_role")


def stays(changes: DataFrame) -> DataFrame:
    """(user_id, center_id, valid_from, valid_to): unbroken periods at a school, in whatever roles."""
    return _periods(changes.withColumn("present", F.lit(True)), "present").drop("present")


def roster_on(periods: DataFrame, day: date) -> DataFrame:
    """(user_id, center_id, user_role): the roster as it stood at the end of ``day``."""
    midnight = F.lit(day + timedelta(days=1)).cast("timestamp_ntz")
    holds = (F.col("valid_from") < midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))
    return periods.where(holds).select(*MEMBER, "user_role")


# Distinct users of any span of months ---------------------------------------------------


def month_members(periods: DataFrame, start: date, end: date) -> DataFrame:
    """Who was registered at each school in each month from ``start``'s to ``end``'s, as bitmaps.

    Returns (center_id, month, bucket, users, teachers, students). A school's users are numbered
    without gaps, so a bitmap of 4 kB holds 32,768 of them; larger schools have further buckets,
    and bitmaps of smaller ones end with the byte of the last user.
    Bitmaps of several months merge by OR, which counts nobody twice: store this table and
    :func:`users_in_spans` answers any span of its months without the roster.

    Periods are dealt out by school and bucket first. After that they are repeated for their
    years only, each of which fills the bitmaps of its twelve months: grouping sorts these rows,
    and one for every month of a period would be up to twelve times as many.
    """
    first, last = start.replace(day=1), end.replace(day=1)
    past = (last + timedelta(days=32)).replace(day=1)
    held = periods.where((F.col("valid_from") < F.lit(past).cast("timestamp_ntz")) & F.coalesce(F.col("valid_to") > F.lit(first).cast("timestamp_ntz"), F.lit(True)))
    people = held.groupBy("center_id", "user_id").agg(F.collect_list(F.struct("user_role", "valid_from", "valid_to")).alias("held"))
    ranked = with_position(people, ["center_id", "user_id"], "rank")
    schools = ranked.groupBy("center_id").agg(F.min("rank").alias("first"))
    number = F.col("rank") - F.col("first") + 1
    # The last moment of a period is just before its end.
    final = F.to_date(F.col("one.valid_to") - F.expr("INTERVAL '0.000001' SECOND"))
    begins = F.greatest(F.to_date("one.valid_from"), F.lit(first))
    ends = F.least(F.coalesce(final, F.lit(end)), F.lit(past - timedelta(days=1)))
    kinds = {"users": F.lit(True), "teachers": F.col("teacher"), "students": F.col("student")}

    def members(kind: str, month: int) -> Column:
        there = F.lit(month).between(F.col("from_month"), F.col("to_month"))
        return F.bitmap_construct_agg(F.when(there & kinds[kind], F.col("bit"))).alias(f"{kind}_{month}")

    def month_row(month: int) -> Column:
        return F.struct(F.make_date("year", F.lit(month), F.lit(1)).alias("month"), *[F.left(f"{kind}_{month}", F.col("bytes")).alias(kind) for kind in kinds])

    years = (
        ranked.join(schools, "center_id")
        .select("center_id", F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"), "held")
        .repartition("center_id", "bucket")
        .withColumn("one", F.explode("held"))
        .select("center_id", "bucket", "bit", F.col("one.user_role").alias("user_role"), begins.alias("begins"), ends.alias("ends"))
        .withColumn("year", F.explode(F.sequence(F.year("begins"), F.year("ends"))))
        .select(
            *["center_id", "bucket", "year", "bit", is_teacher().alias("teacher"), is_student().alias("student")],
            F.when(F.year("begins") == F.col("year"), F.month("begins")).otherwise(1).alias("from_month"),
            F.when(F.year("ends") == F.col("year"), F.month("ends")).otherwise(12).alias("to_month"),
        )
        .groupBy("center_id", "bucket", "year")
        .agg((F.max("bit") / 8 + 1).cast("int").alias("bytes"), *[members(kind, month) for month in range(1, 13) for kind in kinds])
    )
    return (
        years.select("center_id", "bucket", F.explode(F.array(*map(month_row, range(1, 13)))).alias("one"))
        .select("center_id", "one.month", "bucket", *[f"one.{kind}" for kind in kinds])
        .where(F.bitmap_count("users") > 0)
    )


def calendar_spans(start: date, end: date) -> list[tuple[date, date]]:
    """First and last days of all whole months, quarters and years from ``start``'s year to ``end``'s."""
    spans = []
    for year in range(start.year, end.year + 1):
        for length in (1, 3, 12):
            for month in range(1, 13, length):
                after = date(year + (month + length > 12), (month + length - 1) % 12 + 1, 1)
                spans.append((date(year, month, 1), after - timedelta(days=1)))
    return spans


def users_in_spans(members: DataFrame, spans: Iterable[tuple[date, date]]) -> DataFrame:
    """Distinct users, teachers and students registered at each school at any time in each span.

    ``members`` is the table of :func:`month_members`; a span is the first day of a month and the
    last day of the same or a later one. Schools without users in a span have no row.
    """
    spark = members.sparkSession
    asked = spark.createDataFrame(list(spans), "period_start date, period_end date")
    months = asked.withColumn("month", F.explode(F.sequence("period_start", F.trunc("period_end", "month"), F.expr("INTERVAL 1 MONTH"))))
    kinds = ["users", "teachers", "students"]
    # Merged bitmaps have their full 4 kB whatever the school's size, so the stored ones are dealt out.
    dealt = members.join(F.broadcast(months), "month").repartition("center_id", "bucket")
    merged = dealt.groupBy("period_start", "period_end", "center_id", "bucket")
    counted = merged.agg(*[F.bitmap_count(F.bitmap_or_agg(kind)).alias(kind) for kind in kinds])
    return counted.groupBy("period_start", "period_end", "center_id").agg(*[F.sum(kind).alias(kind) for kind in kinds])


# Stays compared --------------------------------------------------------------------------


def double_registrations(stayed: DataFrame) -> DataFrame:
    """Users registered at two schools at once: each pair of schools and unbroken common period.

    Of two stays that overlap, the later one begins within the earlier. So each stay is looked up
    by the month in which it begins among the months that its user's other stays cover; stays
    that are never near each other don't meet, and each overlap is found once. Only users with
    several schools take part. Stays that merely touch don't overlap.
    """
    month = F.months_between(F.trunc(F.to_date("valid_from"), "month"), F.lit(date(1970, 1, 1))).cast("int")
    several = stayed.groupBy("user_id").agg(F.min("center_id").alias("low"), F.max("center_id").alias("high"), F.max(month).alias("latest"))
    own = stayed.join(several.where("low < high").drop("low", "high"), "user_id").withColumn("month", month)
    left = F.months_between(F.trunc(F.to_date("valid_to"), "month"), F.lit(date(1970, 1, 1))).cast("int")
    earlier = own.select(
        "user_id",
        F.struct("valid_from", "center_id").alias("began"),
        F.col("valid_to").alias("left"),
        # No stay of the user begins after the latest month, so an open stay needs no later ones.
        F.explode(F.sequence("month", F.least(F.coalesce(left, F.col("latest")), F.col("latest")))).alias("month"),
    )
    later = own.select("user_id", "month", "center_id", "valid_from", "valid_to")
    begins_within = (F.struct("valid_from", "center_id") > F.col("began")) & (F.col("left").isNull() | (F.col("valid_from") < F.col("left")))
    other = F.col("began.center_id")
    return (
        earlier.join(later, ["user_id", "month"])
        .where(begins_within & (other != F.col("center_id")))
        .select(
            "user_id",
            F.least(other, "center_id").alias("center_id_a"),
            F.greatest(other, "center_id").alias("center_id_b"),
            F.col("valid_from").alias("both_from"),
            F.least("left", "valid_to").alias("both_to"),
        )
    )


def user_retention(changes: DataFrame, as_of: date) -> DataFrame:
    """The share of a school's users still registered after any number of days.

    A survival estimate: stays that have not ended by the end of ``as_of`` count as at risk for
    as long as they have lasted, and never as ended. One row for each school and number of full
    days after which a stay ended: (center_id, days, at_risk, ended, share_staying).

    Stays are counted by length first, so the windows hold one row for each length.
    """
    midnight = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    known = stays(changes.where(F.col("changed_on") < midnight))
    length = F.extract(F.lit("DAY"), F.coalesce("valid_to", midnight) - F.col("valid_from")).cast("int")
    lengths = known.groupBy("center_id", length.alias("days")).agg(F.count("*").alias("stays"), F.count("valid_to").alias("ended"))
    longest_first = Window.partitionBy("center_id").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(longest_first)).where("ended > 0")
    so_far = Window.partitionBy("center_id").orderBy("days")
    # The product of the shares that stay, as a sum of logarithms; nobody is left after a share of 0.
    stay = 1 - F.col("ended") / F.col("at_risk")
    product = F.when(F.col("at_risk") == F.col("ended"), 0.0).otherwise(F.exp(F.sum(F.ln(F.when(stay > 0, stay))).over(so_far)))
    return at_risk.select("center_id", "days", "at_risk", "ended", product.alias("share_staying"))
