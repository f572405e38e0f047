"""Properties of the day-range predicate and the rounding of hours."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolpulse.functions.dates import real_date
from schoolpulse.functions.measures import to_hours
from schoolpulse.functions.predicates import in_day_range

DAYS = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2026, 12, 31))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(DAYS, min_size=1, max_size=40), a=DAYS, b=DAYS)
def test_split_day_range_equals_date_comparison(spark, rows, a, b):
    start, end = min(a, b), max(a, b)
    df = spark.createDataFrame([(d.year, d.month, d.day) for d in rows], "year int, month int, day int")
    got = sorted(tuple(r) for r in df.filter(in_day_range(start, end)).collect())
    want = sorted((d.year, d.month, d.day) for d in rows if start <= d <= end)
    assert got == want


def test_real_date_rejects_impossible_and_null_parts(spark):
    df = spark.createDataFrame(
        [(2024, 2, 29), (2023, 2, 29), (2024, 6, 31), (2024, 13, 1), (None, 1, 1), (0, 1, 1), (20000, 1, 1)],
        "year int, month int, day int",
    )
    got = [r[0] for r in df.select(real_date()).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_hours_round_half_up_exactly(spark):
    seconds = [900, 1260, 179, 180, -900, 0, None, 3600 * 1_000_000 + 180]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = [r[0] for r in df.select(to_hours(F.col("s"))).collect()]
    assert got == [0.3, 0.4, 0.0, 0.1, -0.3, 0.0, None, 1_000_000.1]


def test_counts_read_leniently(spark):
    from schoolpulse.functions.measures import count_or_zero

    # Made-up raw count texts, some of them not numbers.
    df = spark.createDataFrame([("7",), ("2.0",), ("abc",), (None,), ("",), ("9007199254740993",)], "c string")
    assert [r[0] for r in df.select(count_or_zero("c")).collect()] == [7, 2, 0, 0, 0, 9007199254740993]
