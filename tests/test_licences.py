"""Seat limits over time and activity around the term, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from schoolpulse.plans.licences import seat_usage_history, term_activity
from tests import builders


def test_seats_follow_the_latest_state_and_limits(spark):
    def at(month, day, hour=0):
        return dt.datetime(2023, month, day, hour)

    changes = [
        {"user_id": 1, "center_id": 10, "user_role": "INSTRUCTOR", "status": 1, "changed_on": dt.datetime(2020, 5, 1)},
        {"user_id": 2, "center_id": 10, "user_role": "INSTRUCTOR", "status": 1, "changed_on": at(1, 31, 23)},
        {"user_id": 2, "center_id": 10, "user_role": "INSTRUCTOR", "status": 1, "changed_on": at(1, 31, 23)},
        {"user_id": 1, "center_id": 10, "user_role": "INSTRUCTOR", "status": 0, "changed_on": at(3, 2)},
        {"user_id": 2, "center_id": 10, "user_role": "LEARNER", "status": 1, "changed_on": at(3, 5)},
        {"user_id": 2, "center_id": 10, "user_role": "INSTRUCTOR", "status": 1, "changed_on": at(3, 5)},
        {"user_id": 3, "center_id": 10, "user_role": None, "status": None, "changed_on": at(2, 1)},
        {"user_id": None, "center_id": 11, "user_role": "LEARNER", "status": 1, "changed_on": at(1, 1)},
        {"user_id": 4, "center_id": 10, "user_role": "LEARNER", "status": 1, "changed_on": None},
    ]
    limits = [
        {"center_id": 10, "valid_from": dt.date(2023, 2, 1), "trainer_limit": 1, "student_limit": None},
        {"center_id": 10, "valid_from": dt.date(2023, 3, 31), "trainer_limit": None, "student_limit": 5},
        {"center_id": 10, "valid_from": dt.date(2023, 3, 31), "trainer_limit": 1, "student_limit": 0},
        {"center_id": 12, "valid_from": dt.date(2023, 3, 1), "trainer_limit": 3, "student_limit": 3},
    ]
    found = seat_usage_history(
        builders.rows_df(spark, "roster_changes", changes), builders.rows_df(spark, "seat_limits", limits), dt.date(2023, 1, 1), dt.date(2023, 3, 1)
    )
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2023, 1, 31), 10, 2, None, None, 0, None, None),
        (dt.date(2023, 2, 28), 10, 2, 1, True, 0, None, None),
        (dt.date(2023, 3, 31), 10, 1, 1, False, 1, 5, False),
        (dt.date(2023, 3, 31), 12, 0, 3, False, 0, 3, False),
    ]


def test_term_days_count_as_in_term(spark):
    t = builders.tables(
        spark,
        [{}, {"center_id": 11, "session_start_date": None, "session_end_date": None, "status": 0}, {"center_id": 12}, {"center_id": None}],
        [
            {"year": 2023, "month": 12, "day": 31, "actual_seconds": 3600},
            {"month": 1, "day": 1, "actual_seconds": 900},
            {"month": 12, "day": 31, "actual_seconds": None},
            {"year": 2025, "month": 2, "day": 30, "actual_seconds": 7200},
            {"day": None, "actual_seconds": 99999},
            {"center_id": 11, "actual_seconds": 3600},
        ],
        [{"year": 2023}, {}, {}, {"center_id": None}],
    )
    found = {r.center_id: tuple(r)[3:] for r in term_activity(t.users, t.usage_events, t.login_events).collect()}
    assert found == {10: (1.0, 0.3, 2.0, 1, 2, 0), 11: (0.0, 1.0, 0.0, 0, 0, 0), 12: (0.0, 0.0, 0.0, 0, 0, 0)}


def test_empty_tables_give_no_rows(spark):
    t = builders.tables(spark)
    assert term_activity(t.users, t.usage_events, t.login_events).count() == 0
    empty = [builders.rows_df(spark, name, []) for name in ("roster_changes", "seat_limits")]
    assert seat_usage_history(*empty, dt.date(2023, 1, 1), dt.date(2023, 3, 1)).count() == 0
