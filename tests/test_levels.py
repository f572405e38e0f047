"""Shifts in usage against every possible way to cut the months."""

from __future__ import annotations

import datetime as dt

import numpy as np

from schoolpulse.plans.levels import TIE, best_cuts, usage_shifts
from tests import builders as b


def ways(n, shortest, start=0):
    """All lists of cuts of the values from ``start`` on."""
    if n - start >= shortest:
        yield []
    for cut in range(start + shortest, n - shortest + 1):
        for rest in ways(n, shortest, cut):
            yield [cut, *rest]


def brute_force(row, shortest, cut_cost):
    uncut = float(((row - row.mean()) ** 2).sum())
    costs = []
    for cuts in ways(len(row), shortest):
        parts = np.split(row, cuts)
        costs.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + cut_cost * uncut * len(cuts), len(cuts), cuts))
    least = min(costs)[0]
    return min((n, cuts) for cost, n, cuts in costs if cost <= least + TIE * uncut)[1]


def test_best_cuts_equal_trying_all():
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(40, 24)) + np.repeat(pick.integers(0, 4, size=(40, 4)), 6, axis=1)
    rows[0], rows[1], rows[2] = 7, 0, np.tile([1.0, 5.0], 12)
    rows[3], rows[4] = np.repeat([0.0, 9, 0, 9], 6), np.repeat([3.0, 8.0], 12)
    got = best_cuts(rows, 5, 0.1)
    assert got == [brute_force(row, 5, 0.1) for row in rows]
    assert got[0] == got[1] == [] and got[3] == [6, 12, 18] and got[4] == [12]
    assert best_cuts(rows * 1e7, 5, 0.1) == got


def test_planted_shift_is_found(spark):
    rows = [{"year": 2022 + m // 12, "month": m % 12 + 1, "actual_seconds": 7200 if m < 20 else 36000} for m in range(36)]
    rows += [{"center_id": 11, "month": m, "actual_seconds": None} for m in range(1, 13)] + [{"center_id": None}, {"month": None}, {"month": 13}]
    found = usage_shifts(b.usage(spark, *rows, *rows[:0]), dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    assert [tuple(r) for r in found.collect()] == [(10, dt.date(2023, 9, 1), 2.0, 10.0)]
    assert usage_shifts(b.usage(spark), dt.date(2022, 1, 1), dt.date(2024, 12, 31)).count() == 0
