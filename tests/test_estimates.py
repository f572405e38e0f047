"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from schoolpulse.plans import estimates, overview
from schoolpulse.settings import DEMO_RESELLERS
from schoolpulse.sources.tables import load_tables


def test_registered_users_within_five_percent(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    exact = overview.center_roster(t.users, dt.date(2024, 6, 30), DEMO_RESELLERS)
    est = estimates.approx_registered_users(t.users, DEMO_RESELLERS)
    cond = [exact["region_id"].eqNullSafe(est["region_id"]), exact["center_id"].eqNullSafe(est["center_id"])]
    joined = exact.join(est, cond, "full")
    assert joined.filter(F.col("regd_users").isNull() | F.col("regd_users_approx").isNull()).count() == 0
    bad = joined.filter(F.abs(F.col("regd_users_approx") - F.col("regd_users")) > F.greatest(F.col("regd_users") * 0.05, F.lit(2)))
    assert bad.count() == 0


def test_seconds_quantiles_rank_error(spark, odd_dir):
    usage = load_tables(spark, odd_dir).usage_events.filter(F.col("center_id").isNotNull() & F.col("actual_seconds").isNotNull())
    q = estimates.approx_seconds_quantiles(usage)
    joined = usage.join(q, "center_id")
    shares = joined.groupBy("center_id").agg(
        *[
            agg
            for level, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))
            for agg in (
                (F.avg((F.col("actual_seconds") < F.col(col)).cast("double")) <= level + 0.01).alias(f"{col}_below"),
                (F.avg((F.col("actual_seconds") <= F.col(col)).cast("double")) >= level - 0.01).alias(f"{col}_at"),
            )
        ],
        F.max((F.col("p50") <= F.col("p90")) & (F.col("p90") <= F.col("p99"))).alias("ordered"),
    )
    row = shares.agg(*[F.min(F.col(c).cast("int")).alias(c) for c in shares.columns if c != "center_id"]).collect()[0]
    assert all(v == 1 for v in row.asDict().values())


def test_top_centers_include_every_heavy_school(spark, odd_dir):
    usage = load_tables(spark, odd_dir).usage_events
    top = estimates.approx_top_centers_by_hours(usage, 10)
    totals = usage.filter(F.col("center_id").isNotNull()).groupBy("center_id").agg(F.sum("actual_seconds").alias("s"))
    grand = usage.agg(F.sum("actual_seconds")).collect()[0][0]
    heavy = {r[0] for r in totals.filter(F.col("s") > 0.05 * grand).collect()}
    listed = {r["center_id"] for r in top.collect()}
    assert heavy <= listed and top.count() == 10
    check = top.join(totals, "center_id").filter(F.abs(F.col("est_seconds") - F.col("s")) > 0.01 * grand)
    assert check.count() == 0


def test_daily_active_schools_within_bound(spark, odd_dir):
    logins = load_tables(spark, odd_dir).login_events
    est = estimates.approx_daily_active_schools(logins)
    exact = (
        logins.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("center_id").isNotNull())
        .groupBy("year", "month", "day").agg(F.countDistinct("center_id").alias("n"))
    )
    joined = exact.join(est, ["year", "month", "day"], "full")
    assert joined.filter(F.col("n").isNull() | F.col("schools_approx").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("schools_approx") - F.col("n")) > F.greatest(F.col("n") * 0.05, F.lit(2))).count() == 0
