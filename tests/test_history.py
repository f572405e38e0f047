"""Roster periods, users of any span, stays at two schools and retention, on made-up changes."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from schoolpulse.plans import history
from schoolpulse.sources.schemas import SCHEMAS

AT = dt.datetime


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["roster_changes"])


def test_roles_become_periods(spark):
    day = [AT(2024, 1, d) for d in range(1, 32)]
    rows = [
        (1, 10, "LEARNER", 1, day[1]),
        (1, 10, "LEARNER", 1, day[1]),  # repeated
        (1, 10, "LEARNER", 1, day[4]),  # still held
        (1, 10, "INSTRUCTOR", 1, day[6]),
        (1, 10, None, 1, day[6]),  # two rows hold at once, a null role too
        (1, 10, None, 1, day[8]),
        (1, 10, None, 0, day[9]),
        (1, 10, "LEARNER", 1, day[12]),  # comes back
        (2, 10, "LEARNER", None, day[3]),
        (None, 10, "LEARNER", 1, day[3]),
        (3, None, "LEARNER", 1, day[3]),
        (3, 10, "LEARNER", 1, None),
    ]
    periods = history.roster_periods(changes(spark, rows))
    assert {tuple(r)[2:] for r in periods.collect()} == {
        ("LEARNER", day[1], day[6]),
        ("INSTRUCTOR", day[6], day[8]),
        (None, day[6], day[9]),
        ("LEARNER", day[12], None),
    }
    assert {tuple(r)[2:] for r in history.stays(changes(spark, rows)).collect()} == {(day[1], day[9]), (day[12], None)}
    assert {r.user_role for r in history.roster_on(periods, day[7].date()).collect()} == {"INSTRUCTOR", None}
    assert [r.user_role for r in history.roster_on(periods, day[5].date()).collect()] == ["LEARNER"]
    assert history.roster_on(periods, day[9].date()).count() == 0


def random_changes(seed, users=40, schools=5, rows=400):
    """Made-up changes with open ends, ties, repeats and a user who is everywhere."""
    pick = random.Random(seed)
    found = []
    for _ in range(rows):
        user = 1 if pick.random() < 0.3 else pick.randrange(users)
        moment = AT(2023, 1, 1) + dt.timedelta(hours=pick.randrange(0, 24 * 500, 12))
        found.append((user, pick.randrange(schools), pick.choice(["LEARNER", "INSTRUCTOR", "x"]), pick.choice([1, 1, 0]), moment))
    return found + found[:20]


def test_spans_are_counted_from_the_stored_months_alone(spark, tmp_path):
    periods = history.roster_periods(changes(spark, random_changes(1)))
    start, end = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    history.month_members(periods, start, end).write.parquet(str(tmp_path / "months"))
    spans = history.calendar_spans(start, end) + [(dt.date(2023, 2, 1), dt.date(2024, 3, 31))]
    assert len(set(spans)) == 2 * 17 + 1
    got = {tuple(r) for r in history.users_in_spans(spark.read.parquet(str(tmp_path / "months")), spans).collect()}
    want, rows = set(), periods.collect()
    for first, last in spans:
        low, high = AT(first.year, first.month, 1), AT(last.year, last.month, last.day) + dt.timedelta(days=1)
        there = [r for r in rows if r.valid_from < high and (r.valid_to is None or r.valid_to > low)]
        for school in {r.center_id for r in there}:
            own = [r for r in there if r.center_id == school]
            counts = [len({r.user_id for r in own if role in (None, r.user_role)}) for role in (None, "INSTRUCTOR", "LEARNER")]
            want.add((first, last, school, *counts))
    assert got == want


def test_more_users_than_one_bitmap_holds(spark):
    one = spark.range(70_000).selectExpr("id AS user_id", "id % 2 AS center_id", "'LEARNER' AS user_role", "TIMESTAMP_NTZ '2024-01-31 23:59:59' AS valid_from")
    periods = one.selectExpr("*", "valid_from + INTERVAL 1 SECOND AS valid_to")
    members = history.month_members(periods, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    found = history.users_in_spans(members, [(dt.date(2024, 1, 1), dt.date(2024, 2, 29)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))])
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(0, 35_000, 0, 35_000), (1, 35_000, 0, 35_000)]


def test_bitmaps_are_as_long_as_a_school_has_users(spark):
    # Made-up periods: nine users in turns, one of them for over a year, and nobody in December 2023.
    rows = [(user, 10, "LEARNER" if user < 9 else None, AT(2023, user, 1), AT(2023, user + 1, 1)) for user in range(1, 10)]
    rows += [(1, 10, "INSTRUCTOR", AT(2024, 1, 31, 12), None), (2, 11, "LEARNER", AT(2022, 12, 31), AT(2024, 1, 1))]
    periods = spark.createDataFrame(rows, "user_id long, center_id long, user_role string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    members = history.month_members(periods, dt.date(2023, 2, 1), dt.date(2025, 2, 28)).selectExpr("center_id", "month", "length(users) AS bytes", "bitmap_count(users) AS users").collect()
    own = {r.month: r.users for r in members if r.center_id == 10}
    assert own == {dt.date(2023, m, 1): 1 for m in range(2, 10)} | {dt.date(2024, m, 1): 1 for m in range(1, 13)} | {dt.date(2025, m, 1): 1 for m in (1, 2)}
    assert {r.month for r in members if r.center_id == 11} == {dt.date(2023, m, 1) for m in range(2, 13)}
    assert max(r.bytes for r in members) <= 2


def test_stored_bitmaps_are_dealt_out_before_they_are_merged(spark):
    members = spark.createDataFrame([], "center_id long, month date, bucket long, users binary, teachers binary, students binary")
    plan = history.users_in_spans(members, [(dt.date(2024, 1, 1), dt.date(2024, 3, 31))])._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "bucket" in line]
    assert len(moved) == 1 and "period_start" not in moved[0]


@pytest.mark.parametrize("seed", [2, 3])
def test_double_registrations_equal_all_pairs(spark, seed):
    stayed = history.stays(changes(spark, random_changes(seed)))
    far = AT(9999, 1, 1)
    want = set()
    for a, b in combinations(sorted(stayed.collect(), key=lambda r: r.center_id), 2):
        low, high = max(a.valid_from, b.valid_from), min(a.valid_to or far, b.valid_to or far)
        if a.user_id == b.user_id and a.center_id != b.center_id and low < high:
            want.add((a.user_id, a.center_id, b.center_id, low, None if high == far else high))
    got = [tuple(r) for r in history.double_registrations(stayed).collect()]
    assert len(got) == len(want) > 50 and set(got) == want


def test_retention_of_a_worked_school(spark):
    def stay(user, first, days):
        begun = AT(2024, 1, first, 8)
        rows = [(user, 10, "LEARNER", 1, begun)]
        return rows if days is None else rows + [(user, 10, "LEARNER", 0, begun + dt.timedelta(days=days, hours=1))]

    # As of 31 January: users 1 to 3 left after 2, 2 and 5 days; 4 has been there 3 days, 5 for 10.
    rows = stay(1, 1, 2) + stay(2, 4, 2) + stay(3, 2, 5) + stay(4, 29, None) + stay(5, 22, 20)
    rows += [(6, 11, "LEARNER", 1, AT(2024, 1, 1)), (7, 12, "LEARNER", 1, AT(2024, 1, 1)), (7, 12, "LEARNER", 0, AT(2024, 1, 1, 5))]
    got = history.user_retention(changes(spark, rows), dt.date(2024, 1, 31)).collect()
    assert sorted((r.center_id, r.days, r.at_risk, r.ended, round(r.share_staying, 9)) for r in got) == [
        (10, 2, 5, 2, 0.6),
        (10, 5, 2, 1, 0.3),
        (12, 0, 1, 1, 0.0),
    ]
