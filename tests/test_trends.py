"""Reports without a SQL statement, checked against brute force or built cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from schoolpulse.jobs import exports as export_jobs
from schoolpulse.jobs import overview as overview_jobs
from schoolpulse.plans.overview import OVERVIEW_COLUMNS
from schoolpulse.sources.tables import load_tables


def real_day(row):
    try:
        return dt.date(int(row.year), int(row.month), int(row.day))
    except (TypeError, ValueError):
        return None


def usage_frame(spark, folder):
    rows = load_tables(spark, folder).usage_events.toPandas()
    rows = rows[rows.center_id.notna()].copy()
    rows["usage_date"] = [real_day(r) for r in rows.itertuples()]
    return rows[rows.usage_date.notna()]


def test_json_export_job_round_trip(spark, tiny_dir):
    out = export_jobs.overview_json_export(spark, tiny_dir)
    overview = overview_jobs.center_overview(spark, tiny_dir)
    rows = out.collect()
    assert len(rows) == overview.count()
    for r in rows:
        rec = json.loads(r["record"])
        assert list(rec) == OVERVIEW_COLUMNS
        assert (rec["region_id"], rec["center_id"]) == (r["region_id"], r["center_id"])
    back = pd.DataFrame([json.loads(r["record"]) for r in rows]).set_index(["region_id", "center_id"]).sort_index()
    want = overview.toPandas().set_index(["region_id", "center_id"]).sort_index()
    assert (back["regd_users"] == want["regd_users"]).all()
    assert back["hours_spent"].isna().sum() == want["hours_spent"].isna().sum()


def test_csv_export_job_round_trip(spark, tiny_dir):
    out = export_jobs.overview_csv_export(spark, tiny_dir)
    overview = overview_jobs.center_overview(spark, tiny_dir)
    assert out.count() == overview.count()
    assert out.columns[0] == "School"
    names = sorted(r[0] or "" for r in out.select("School").collect())
    assert names == sorted(r[0] or "" for r in overview.select("center_name").collect())
    assert out.filter(F.col("Hours Total").isNull()).count() == overview.filter(F.col("hours_spent").isNull()).count()
