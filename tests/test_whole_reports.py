"""Reports that must not leave out schools or count them twice, with hand-worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from schoolpulse.plans import estimates, overview
from tests import builders


def test_leaders_count_missing_seconds_as_none(spark):
    usage = builders.usage(spark, {"center_id": 1}, {"center_id": 2, "actual_seconds": None})
    assert [tuple(r) for r in estimates.approx_top_centers_by_hours(usage).collect()] == [(1, 1, 60), (2, 2, 0)]


def test_facts_are_summed_before_they_move(spark):
    tables = builders.tables(spark, users_rows=[{}], usage_rows=[{}], login_rows=[{}])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = overview.center_overview(tables, None, None, dt.date(2024, 6, 30), reseller="North Resellers")
        plan = report._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftSemi" not in plan
    assert report.first().hours_spent == 0.0
