"""Published sets, each reseller's own list, and schools found by name."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from schoolpulse.jobs import exports, grid
from schoolpulse.plans.overview import reseller_followup
from schoolpulse.plans.publishing import publish, published, write_by_reseller
from schoolpulse.settings import ReportSettings
from tests import builders

DAY = dt.date(2024, 6, 30)


def test_readers_keep_the_old_set_until_the_new_one_is_complete(spark, tmp_path):
    folder = str(tmp_path)
    numbers = spark.range(3).selectExpr("id", "id / 2 as hours_spent")
    first = publish(spark, {"overview": numbers, "names": spark.range(0)}, folder)
    assert sorted(map(tuple, first.collect())) == [("names", 0, None), ("overview", 3, 1.5)]

    broken = spark.range(1).select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made up for the test"):
        publish(spark, {"overview": numbers.limit(1), "names": broken}, folder)
    assert published(spark, folder)["overview"].count() == 3

    publish(spark, {"overview": numbers.limit(1), "names": spark.range(2)}, folder)
    assert {name: rows.count() for name, rows in published(spark, folder).items()} == {"overview": 1, "names": 2}


def test_dashboard_lists_six_datasets(spark, tiny_dir):
    found = {r.dataset: r for r in exports.publish_dashboard(spark, tiny_dir).collect()}
    assert set(found) == {"resellers", "schools", "overview", "usage_heatmap", "login_heatmap", "last_updated"}
    assert found["last_updated"].row_count == 1 and found["schools"].total is None
    assert found["overview"].total > 0 and found["login_heatmap"].total > 0


def test_followup_names_the_reasons(spark, tmp_path):
    ending = {"session_end_date": dt.date(2024, 7, 1)}
    t = builders.tables(
        spark,
        [
            {"center_id": 10},
            {"center_id": 11},
            {"center_id": 12, "region_id": 2, **ending},
            {"center_id": 13, "region_id": None, "student_limit": 0, "trainer_limit": None},
            {"center_id": None, "session_end_date": None},
        ],
        [{"center_id": c, "actual_seconds": None} for c in (10, 12)],
        [{"center_id": 13}],
    )
    rows = reseller_followup(t, dt.date(2024, 1, 1), DAY, DAY)
    written = write_by_reseller(rows, str(tmp_path / "lists"))
    assert {(r.region_id, r.center_id): tuple(r)[5:] for r in written.collect()} == {
        (1, 11): (True, False, False, False),
        (2, 12): (False, True, False, False),
        (None, 13): (False, False, None, True),
        (1, None): (True, False, False, False),
    }
    assert spark.read.parquet(str(tmp_path / "lists" / "region_id=2")).count() == 1


def test_grid_request_returns_the_page_asked_for(spark, tiny_dir):
    settings = ReportSettings(as_of=DAY, sort=(("center_name", True),))
    every = grid.grid_request(spark, tiny_dir, settings).orderBy("position").collect()
    assert [r.position for r in every] == list(range(1, len(every) + 1))
    second = grid.grid_request(spark, tiny_dir, ReportSettings(as_of=DAY, sort=settings.sort, page=2)).orderBy("position").collect()
    assert second == every[10:20] and {r.page for r in second} == {2}
