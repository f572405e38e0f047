"""Small reports against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from schoolpulse.plans import lookups, overview
from tests import builders as b

NORTH, ALPHA = "North Resellers", "Alpha School"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_each_month_has_its_own_activity(spark):
    t = b.tables(
        spark,
        [{"user_created_on": dt.datetime(2024, 2, 29, 23)}],
        [{"month": 2, "day": 29, "actual_seconds": 3600}, {"month": 2, "day": 30, "actual_seconds": 7200}],
        [{"month": 3, "day": 31}],
    )
    found = {r.month_start: (r.users_added, r.hours_spent, r.num_logins) for r in overview.overview_by_month(t, 2024, dt.date(2024, 6, 30)).collect()}
    assert len(found) == 12
    busy = {day.month: values for day, values in found.items() if any(v is not None for v in values)}
    assert busy == {2: (1, 1.0, None), 3: (None, None, 1)}


def test_seats_and_ending_sessions(spark):
    teacher = {"user_role": "INSTRUCTOR", "trainer_limit": 1, "student_limit": None}
    users = b.users(spark, {**teacher, "user_id": 1}, {**teacher, "user_id": 2})
    assert rows(overview.seat_usage(users, dt.date(2024, 6, 30))) == [(1, 10, 2, 1, True, 0, None, None)]
    ending = {day: overview.sessions_ending_soon(users, day).count() for day in (dt.date(2024, 10, 1), dt.date(2024, 10, 2), dt.date(2024, 12, 31), dt.date(2025, 1, 1))}
    assert list(ending.values()) == [0, 1, 1, 0]


def test_reseller_summary_sums_schools(spark):
    t = b.tables(
        spark,
        [{}, {"center_id": 11, "user_id": 101}],
        [{"actual_seconds": 900}, {"center_id": 11, "actual_seconds": 900}, {"center_id": 12, "actual_seconds": 9000}],
        [{}],
    )
    assert rows(overview.reseller_summary(t, None, None, dt.date(2024, 6, 30))) == [(1, NORTH, 2, 2, 2, 2, 1, 0.5)]


def test_pickers(spark):
    daily = b.daily_usage(spark, {}, {"day": 30}, {"center_name": "Beta"}, {"region_name": "South", "batch_name": "B9"}, {"center_name": None})
    assert rows(lookups.center_options(daily, NORTH)) == [(ALPHA,), ("Beta",), (None,)]
    assert rows(lookups.batch_options(daily, ALPHA, NORTH)) == [("B1",)]
    assert rows(lookups.batch_options(daily, ALPHA)) == [("B1",), ("B9",)]
    assert rows(lookups.center_options_by_reseller(daily)) == [
        (NORTH, [ALPHA, "Beta", None], '["Alpha School","Beta",null]'),
        ("South", [ALPHA], '["Alpha School"]'),
    ]
    first = dt.date(2024, 2, 1)
    assert rows(lookups.option_hierarchy(daily)) == [
        (NORTH, ALPHA, "B1", first, first, 2),
        (NORTH, "Beta", "B1", first, first, 1),
        (NORTH, None, "B1", first, first, 1),
        ("South", ALPHA, "B9", first, first, 1),
    ]
