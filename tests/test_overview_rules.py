"""Hand-worked cases for the rules that decide the overview's values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from schoolpulse.functions.dates import parse_day
from schoolpulse.plans import heatmaps, lookups, overview
from schoolpulse.plans.overview import OVERVIEW_COLUMNS
from tests import builders as b

AS_OF = dt.date(2024, 6, 30)
START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 31)


def by_center(df):
    return {r["center_id"]: r.asDict() for r in df.collect()}


def test_student_rows_count_repeats_but_users_are_distinct(spark):
    users = b.users(
        spark,
        {"user_id": 1, "user_role": "LEARNER"},
        {"user_id": 1, "user_role": "LEARNER"},
        {"user_id": 2, "user_role": "INSTRUCTOR"},
        {"user_id": 2, "user_role": "INSTRUCTOR"},
    )
    row = overview.center_roster(users, AS_OF).collect()[0]
    assert (row["regd_users"], row["regd_teachers"], row["regd_students"]) == (2, 1, 2)


def test_status_filters_roster_but_not_users_added(spark):
    t = b.tables(
        spark,
        users_rows=[
            {"user_id": 1, "status": 1, "user_created_on": dt.datetime(2024, 1, 10)},
            {"user_id": 2, "status": 0, "user_created_on": dt.datetime(2024, 1, 11)},
            {"center_id": 20, "user_id": 3, "status": 0},
        ],
        usage_rows=[{"center_id": 20, "actual_seconds": 3600}],
    )
    rows = by_center(overview.center_overview(t, START, END, AS_OF))
    assert set(rows) == {10}
    assert rows[10]["regd_users"] == 1 and rows[10]["users_added"] == 2


def test_excluded_reseller_hidden_unless_named(spark):
    t = b.tables(
        spark,
        users_rows=[{"region_name": "Demo Co"}, {"region_name": "Real Co", "center_id": 11}],
        usage_rows=[{"center_id": 10}],
        daily_usage_rows=[{"region_name": "Demo Co", "usage_hours": Decimal("1.0")}],
    )
    names = {r[0] for r in lookups.reseller_options(t.users, ["Demo Co"]).collect()}
    assert names == {"Real Co"}
    assert 10 not in by_center(overview.center_overview(t, START, END, AS_OF, ["Demo Co"]))
    assert 10 in by_center(overview.center_overview(t, START, END, AS_OF, reseller="Demo Co"))
    hm = {r["reseller_name"] for r in heatmaps.usage_heatmap(t.daily_usage, 2024, 2).collect()}
    assert "Demo Co" in hm


def test_no_activity_is_null_but_missing_role_is_zero(spark):
    t = b.tables(
        spark,
        users_rows=[{"center_id": 1, "user_id": 1}, {"center_id": 2, "user_id": 2}],
        login_rows=[{"center_id": 2, "user_role": "LEARNER"}],
    )
    rows = by_center(overview.center_overview(t, START, END, AS_OF))
    assert [rows[1][c] for c in ("num_logins", "teacher_logins", "student_logins")] == [None, None, None]
    assert [rows[2][c] for c in ("num_logins", "teacher_logins", "student_logins")] == [1, 0, 1]
    assert rows[1]["hours_spent"] is None


@pytest.mark.parametrize(
    "usage_rows, expected",
    [
        ([{"user_role": "INSTRUCTOR", "actual_seconds": 900}, {"user_role": "LEARNER", "actual_seconds": 900}], (0.5, 0.3, 0.3)),
        ([{"user_role": "ADMIN", "actual_seconds": 3600}], (1.0, 0.0, 0.0)),
        ([{"user_role": "LEARNER", "actual_seconds": 1260}], (0.4, 0.0, 0.4)),
        ([{"user_role": "learner", "actual_seconds": 360}], (0.1, 0.0, 0.0)),
    ],
)
def test_hours_round_half_up_each_column_alone(spark, usage_rows, expected):
    t = b.tables(spark, users_rows=[{}], usage_rows=usage_rows)
    row = overview.center_overview(t, START, END, AS_OF).collect()[0]
    assert (row["hours_spent"], row["hours_teachers"], row["hours_students"]) == expected


def test_attributes_come_from_one_row_whatever_the_partitioning(spark):
    users = b.users(spark, {"user_id": 1, "product": "B"}, {"user_id": 2, "product": "A"})
    for parts in (1, 3, 7):
        row = overview.center_roster(users.repartition(parts), AS_OF).collect()[0]
        assert row["product"] == "A"


def test_center_under_two_resellers_shows_activity_twice(spark):
    t = b.tables(
        spark,
        users_rows=[{"region_id": 1, "region_name": "R1"}, {"region_id": 2, "region_name": "R2", "user_id": 5}],
        login_rows=[{}, {}, {}],
    )
    rows = overview.center_overview(t, START, END, AS_OF).collect()
    assert sorted((r["region_id"], r["num_logins"]) for r in rows) == [(1, 3), (2, 3)]


def test_null_center_id_matches_no_activity(spark):
    t = b.tables(spark, users_rows=[{"center_id": None}], usage_rows=[{"center_id": None, "actual_seconds": 3600}])
    row = overview.center_overview(t, START, END, AS_OF).collect()[0]
    assert row["center_id"] is None and row["hours_spent"] is None


def test_days_remaining_signs_and_active_filter(spark):
    as_of = dt.date(2024, 3, 1)
    ends = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2), None]
    users = b.users(spark, *[{"center_id": i, "session_end_date": e} for i, e in enumerate(ends)])
    rows = by_center(overview.center_roster(users, as_of))
    assert [rows[i]["days_remaining"] for i in range(4)] == [-1, 0, 1, None]


def test_padded_roster_has_overview_schema_with_null_ranges(spark):
    padded = overview.pad_to_overview(overview.center_roster(b.users(spark, {}), AS_OF))
    assert padded.columns == OVERVIEW_COLUMNS
    row = padded.collect()[0]
    assert all(row[c] is None for c in ("users_added", "hours_spent", "num_logins", "student_logins"))
    types = dict(padded.dtypes)
    assert types["hours_spent"] == "double" and types["users_added"] == "bigint"


def test_empty_tables_give_no_rows_with_the_schema(spark):
    t = b.tables(spark)
    df = overview.center_overview(t, START, END, AS_OF)
    assert df.columns == OVERVIEW_COLUMNS and df.count() == 0
    assert lookups.last_updated(t.users).collect()[0][0] == "No data available"


def test_reversed_range_gives_null_measures_and_bad_bounds_raise(spark):
    t = b.tables(spark, users_rows=[{}], usage_rows=[{}], login_rows=[{}])
    row = overview.center_overview(t, END, START, AS_OF).collect()[0]
    assert row["hours_spent"] is None and row["num_logins"] is None
    with pytest.raises(ValueError):
        parse_day("2024-02-31")


def test_open_bounds_count_users_without_creation_time(spark):
    t = b.tables(spark, users_rows=[{"user_id": 1, "user_created_on": None}, {"user_id": 2, "user_created_on": dt.datetime(2024, 1, 5)}])
    all_time = overview.center_overview(t, None, None, AS_OF).collect()[0]
    ranged = overview.center_overview(t, START, END, AS_OF).collect()[0]
    assert all_time["users_added"] == 2 and ranged["users_added"] == 1


def test_day_range_compares_split_parts(spark):
    rows = [
        {"year": 2023, "month": 12, "day": 29},
        {"year": 2023, "month": 12, "day": 30},
        {"year": 2024, "month": 1, "day": 2},
        {"year": 2024, "month": 1, "day": 3},
        {"year": 2024, "month": None, "day": 1},
        {"year": 2023, "month": 12, "day": 32},
    ]
    t = b.tables(spark, users_rows=[{}], login_rows=rows)
    row = overview.center_overview(t, dt.date(2023, 12, 30), dt.date(2024, 1, 2), AS_OF).collect()[0]
    # 12-30, 01-02 and the impossible 12-32, which compares like other days.
    assert row["num_logins"] == 3


def test_created_range_includes_whole_end_day(spark):
    t = b.tables(
        spark,
        users_rows=[
            {"user_id": 1, "user_created_on": dt.datetime(2024, 1, 2, 23, 59, 59)},
            {"user_id": 2, "user_created_on": dt.datetime(2024, 1, 3, 0, 0, 0)},
        ],
    )
    row = overview.center_overview(t, dt.date(2023, 12, 30), dt.date(2024, 1, 2), AS_OF).collect()[0]
    assert row["users_added"] == 1


def test_reseller_summary_rounds_once_over_schools(spark):
    t = b.tables(
        spark,
        users_rows=[{"center_id": 1, "user_id": 1}, {"center_id": 2, "user_id": 2}],
        usage_rows=[{"center_id": 1, "actual_seconds": 180}, {"center_id": 2, "actual_seconds": 180}],
    )
    row = overview.reseller_summary(t, START, END, AS_OF).collect()[0]
    # Each school alone is 0.05 h -> 0.1; together 0.1 h exactly.
    assert row["schools"] == 2 and row["hours_spent"] == 0.1


def test_inactive_centers_treat_zero_seconds_as_activity(spark):
    t = b.tables(
        spark,
        users_rows=[{"center_id": 1, "user_id": 1}, {"center_id": 2, "user_id": 2}],
        usage_rows=[{"center_id": 1, "actual_seconds": 0}],
    )
    ids = {r["center_id"] for r in overview.inactive_centers(t, START, END, AS_OF).collect()}
    assert ids == {2}
