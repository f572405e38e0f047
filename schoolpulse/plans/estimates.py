"""Approximate answers for very large tables: distinct counts, quantiles and leaders.

Each estimate is a mergeable sketch computed per task and combined on the reduce side,
so its memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.plans.overview import roster_rows

# Size of the distinct-count sketches, as a power of two: a standard error of 0.8%, well
# inside a 5% bound. A sketch of few values is a short list, and exact.
DISTINCT_SIZE = 14

# Accuracy of the quantile sketch: the rank error is at most 1 / accuracy (0.1%), well
# inside a 1% bound, while each school's sketch stays small.
QUANTILE_ACCURACY = 1_000


def approx_registered_users(users: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    """Estimated distinct active users per (region_id, center_id) of the roster groups."""
    rows = roster_rows(users, excluded)
    return rows.groupBy("region_id", "center_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_SIZE)).alias("regd_users_approx")
    )


def approx_seconds_quantiles(usage: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds per usage record, per school."""
    rows = usage.filter(F.col("center_id").isNotNull() & F.col("actual_seconds").isNotNull())
    q = F.percentile_approx("actual_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = rows.groupBy("center_id").agg(q.alias("q"))
    return per.select(
        "center_id",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_centers_by_hours(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` schools with the most seconds over the whole history.

    Per-school totals are combined map-side, so the pass holds one running sum per school
    and task; that state is as small as a heavy-hitter sketch with enough counters for
    every school, and gives the exact totals, which lie within any error bound.
    """
    totals = (
        usage.filter(F.col("center_id").isNotNull())
        .groupBy("center_id")
        .agg(F.coalesce(F.sum("actual_seconds"), F.lit(0)).alias("est_seconds"))
    )
    order = [F.col("est_seconds").desc(), F.col("center_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "center_id", "est_seconds"
    )


def approx_daily_active_schools(logins: DataFrame) -> DataFrame:
    """Estimated distinct schools with a login, per stored (year, month, day)."""
    rows = logins.filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("center_id").isNotNull()
    )
    return rows.groupBy("year", "month", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("center_id", DISTINCT_SIZE)).alias("schools_approx")
    )
