"""Database reads in slices, checked with a stand-in for the database.

No database runs in the tests: ``DataFrameReader.jdbc`` is replaced by a function that
answers the same queries from a made-up frame, with Spark's own SQL.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameReader

from schoolpulse.sources import jdbc
from schoolpulse.sources.schemas import SCHEMAS
from tests import builders as b

URL = "jdbc:example://db"


@pytest.fixture
def served(spark, monkeypatch):
    """Serve frames as database tables; returns the row counts of all slices read."""
    sizes: list[int] = []

    def jdbc_read(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        assert url == URL and properties == {"user": "u"}
        if predicates is None:
            return spark.sql(f"SELECT * FROM {table}")
        parts = [spark.table(table).where(p) for p in predicates]
        sizes.extend(part.count() for part in parts)
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        return found

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc_read)
    return sizes


def read(spark, frame, name, slices):
    frame.createOrReplaceTempView("rpt_source")
    return jdbc.read_jdbc_table(spark, URL, "rpt_source", {"user": "u"}, name, slices)


def test_ids_are_dealt_out_by_remainder(spark, served):
    users = b.users(spark, *[{"user_id": i} for i in range(-3, 97)], {"user_id": None}, {"user_id": None}, {"user_id": 5})
    found = read(spark, users, "users", 8)
    assert found.schema == SCHEMAS["users"]
    assert Counter(found.collect()) == Counter(users.collect())
    assert len(served) == 9 and served[-1] == 2 and max(served[:-1]) <= 15


def test_days_are_sliced_evenly_whatever_school_or_season(spark, served):
    # One school has almost all rows and May has most of them; some days are impossible or missing.
    rows = [{"month": 5, "day": d, "center_id": 1} for d in range(1, 31) for _ in range(20)]
    rows += [{"year": 2023, "month": m, "day": d} for m in range(1, 13) for d in (1, 31)]
    rows += [{"month": None}, {"day": None}, {"year": None}, {"month": 2, "day": 30, "center_id": None}]
    usage = b.usage(spark, *rows)
    found = read(spark, usage, "usage_events", 10)
    assert Counter(found.collect()) == Counter(usage.collect())
    assert served[-1] == 3 and len(served) == 11 and max(served) <= len(rows) / 10 + 20


def test_rows_that_arrive_after_the_count_are_read(spark):
    late = b.usage(spark, {"year": 2020}, {"year": 2030}, {"month": 1, "day": 2}, {"month": 1, "day": 9})
    conditions = jdbc.day_slices([(20240103, 5), (20240105, 5)], 2)
    assert sorted(late.where(c).count() for c in conditions) == [0, 2, 2]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_empty_tables(spark, served, name):
    found = read(spark, spark.createDataFrame([], SCHEMAS[name]), name, 4)
    assert found.count() == 0 and found.schema == SCHEMAS[name]


def test_reader_maps_table_names(spark, served):
    b.usage(spark, {}).createOrReplaceTempView("rpt_usage")
    assert jdbc.jdbc_reader(spark, URL, {"user": "u"}, {"usage_events": "rpt_usage"}, slices=4)("usage_events").count() == 1
