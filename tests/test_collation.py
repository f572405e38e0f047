"""Exact matching by default, and matching under a collation chosen at load time."""

from __future__ import annotations

import datetime as dt

from schoolpulse.plans import heatmaps, overview
from schoolpulse.sources.tables import Tables
from tests import builders as b


def collated(spark, collation, **frames):
    return Tables(collation=collation, **frames)


def test_lower_case_role_counts_as_student_only_under_a_collation(spark):
    users = b.users(spark, {"user_id": 1, "user_role": "learner"}, {"user_id": 2, "user_role": "LEARNER"})
    exact = overview.center_roster(users, dt.date(2024, 6, 30)).collect()[0]
    assert exact["regd_students"] == 1
    t = collated(spark, "UNICODE_CI_AI", users=users)
    folded = overview.center_roster(t.users, dt.date(2024, 6, 30)).collect()[0]
    assert folded["regd_students"] == 2


def test_names_merge_under_a_collation(spark):
    # Made-up school names differing only in case and accents.
    daily = b.daily_usage(spark, {"center_name": "École Nord"}, {"center_name": "ecole nord"})
    exact = heatmaps.usage_heatmap(daily, 2024, 2, "North Resellers")
    assert exact.count() == 2
    t = collated(spark, "UNICODE_CI_AI", daily_usage=daily)
    assert heatmaps.usage_heatmap(t.daily_usage, 2024, 2, "north resellers").count() == 1
