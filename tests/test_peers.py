"""Peers of a school against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from schoolpulse.plans.peers import school_weeks, similar_schools
from tests import builders as b


def test_weeks_are_shares_of_real_days(spark):
    # 1 January 2024 was a Monday.
    rows = [{"day": 1, "actual_seconds": 30}, {"day": 8, "actual_seconds": 30}, {"day": 7, "actual_seconds": 20}]
    rows += [{"day": 7, "actual_seconds": -5}, {"day": 7, "actual_seconds": None}, {"month": 2, "day": 30}, {"center_id": None}, {"center_id": 11, "actual_seconds": 0}]
    assert [tuple(r) for r in school_weeks(b.usage(spark, *rows)).collect()] == [(10, [0.75, 0, 0, 0, 0, 0, 0.25])]


def distances(points):
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    return apart


@pytest.mark.parametrize("schools,together,recall", [(1, 100, 1), (4, 100, 1), (90, 100, 1), (3000, 400, 0.9)])
def test_peers_are_the_nearest(spark, schools, together, recall):
    pick = np.random.default_rng(2)
    points = pick.dirichlet([9, 9, 9, 9, 9, 2, 1], size=schools)
    weeks = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "center_id long, week array<double>")
    found = similar_schools(weeks, together=together).collect()
    wanted = min(5, schools - 1)
    assert len(found) == len({(r.center_id, r.peer_id) for r in found}) == schools * wanted
    if found:
        apart = distances(points)
        fifth = np.sort(apart, axis=1)[:, wanted - 1]
        assert all(abs(r.distance - apart[r.center_id, r.peer_id]) < 1e-12 for r in found)
        assert np.mean([r.distance <= fifth[r.center_id] + 1e-12 for r in found]) >= recall
        assert {r.peer_rank for r in found} == set(range(1, wanted + 1))


def test_no_schools(spark):
    assert similar_schools(school_weeks(b.usage(spark))).count() == 0
