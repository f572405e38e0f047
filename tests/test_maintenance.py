"""Snapshots and keyed merges: exact copies, idempotent merges, only touched partitions rewritten."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from schoolpulse.plans import maintenance as m
from schoolpulse.plans import overview
from schoolpulse.settings import STANDARD
from schoolpulse.sources.schemas import TABLE_NAMES
from schoolpulse.sources.tables import Tables, read_table
from tests import builders as b
from tests.compare import normalized


def test_snapshot_copies_every_row(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="snapshot-")
    stats = {r["table_name"]: r for r in m.snapshot_tables(spark, lambda n: read_table(spark, odd_dir, n), out).collect()}
    for name in TABLE_NAMES:
        source = read_table(spark, odd_dir, name)
        assert stats[name]["rows_read"] == stats[name]["rows_written"] == source.count()
        copy = m.read_snapshot_table(spark, out, name)
        assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
    assert os.path.isdir(os.path.join(out, "usage_events.parquet", "year=2024"))
    again = m.snapshot_tables(spark, lambda n: read_table(spark, odd_dir, n), out, ["users"]).collect()[0]
    assert again["rows_written"] == stats["users"]["rows_read"]


def test_daily_merge_replaces_keys_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="daily-") + "/t"
    base = b.daily_usage(
        spark,
        {"month": 1, "day": 1, "usage_hours": Decimal("1.0")},
        {"month": 2, "day": 1, "usage_hours": Decimal("2.0")},
        {"month": 2, "day": 2, "usage_hours": Decimal("3.0")},
        {"batch_name": None, "month": None, "day": 1, "usage_hours": Decimal("4.0")},
    )
    inc = b.daily_usage(spark, {"month": 2, "day": 1, "usage_hours": Decimal("5.0")}, {"month": 2, "day": 1, "usage_hours": Decimal("0.5")})
    m.create_daily_table(base, "usage_hours", path)
    jan_files = sorted(os.listdir(f"{path}/year=2024/month=1"))
    m.merge_daily_increment(spark, inc, "usage_hours", path)
    first = normalized(m.read_daily_table(spark, path, "usage_hours").collect())
    m.merge_daily_increment(spark, inc, "usage_hours", path)
    second = normalized(m.read_daily_table(spark, path, "usage_hours").collect())
    assert first == second
    got = {(r[4], r[5]): r[6] for r in first}
    assert got == {(1, 1): 1.0, (2, 1): 5.5, (2, 2): 3.0, (None, 1): 4.0}
    assert sorted(os.listdir(f"{path}/year=2024/month=1")) == jan_files


def test_roster_merge_keeps_latest_row_per_key(spark):
    path = tempfile.mkdtemp(prefix="roster-") + "/t"
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 2)
    base = b.users(spark, {"user_id": 1, "product": "old", "timestamp": t0}, {"user_id": 2, "timestamp": None}, {"user_id": None})
    inc = b.users(spark, {"user_id": 1, "product": "new", "timestamp": t1}, {"user_id": 3, "timestamp": t1}, {"user_id": 2, "product": "p", "timestamp": t0})
    m.create_roster_table(base, path)
    m.merge_roster_increment(spark, inc, path)
    m.merge_roster_increment(spark, inc, path)
    rows = {r["user_id"]: r for r in m.read_roster_table(spark, path).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["product"] == "new" and rows[2]["product"] == "p"
    late = b.users(spark, {"user_id": 1, "product": "older", "timestamp": t0})
    m.merge_roster_increment(spark, late, path)
    assert m.read_roster_table(spark, path).filter(F.col("user_id") == 1).collect()[0]["product"] == "new"


def test_one_reseller_reads_few_row_groups(spark, small_dir, tmp_path):
    out = str(tmp_path)
    spark.conf.set("parquet.block.size", 4096)  # small row groups, so that small tables have several
    try:
        m.snapshot_tables(spark, lambda n: read_table(spark, small_dir, n), out, ["usage_events"])
    finally:
        spark.conf.unset("parquet.block.size")
    tables = Tables(lambda n: m.read_snapshot_table(spark, out, n) if n == "usage_events" else read_table(spark, small_dir, n))
    reseller = STANDARD.reseller
    own = overview.facts_of_reseller(tables, reseller)
    assert "In(center_id" in own.usage_events._jdf.queryExecution().executedPlan().toString()
    ids = [r.center_id for r in tables.users.where(F.col("region_name") == reseller).select("center_id").distinct().collect() if r.center_id]
    footers = [pq.ParquetFile(f).metadata for f in tmp_path.rglob("*.parquet") if f.is_file()]
    groups = [f.row_group(i).column(0).statistics for f in footers for i in range(f.num_row_groups)]
    read = [g for g in groups if g is None or not g.has_min_max or any(g.min <= i <= g.max for i in ids)]
    assert len(groups) > 3 * len(footers) and len(read) < len(groups) / 2
    assert overview.facts_of_reseller(tables, reseller, most=1) is tables
