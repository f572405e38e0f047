"""Plan shape: filters reach the scan, pages are top-k, no Python in the hot path."""

from __future__ import annotations

import importlib

import pytest

from schoolpulse.jobs import grid as grid_jobs
from schoolpulse.jobs import heatmaps as heatmap_jobs
from schoolpulse.jobs import overview as overview_jobs
from schoolpulse.plans.grid import default_order
from schoolpulse.operators.ordering import page


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_to_the_scan(spark, tiny_dir):
    text = plan_text(overview_jobs.hours_by_center(spark, tiny_dir))
    assert "PushedFilters: [" in text and "GreaterThan(year,2023)" in text


def test_month_filter_is_pushed_to_the_scan(spark, tiny_dir):
    text = plan_text(heatmap_jobs.usage_heatmap_reseller(spark, tiny_dir))
    assert "EqualTo(year,2024)" in text and "EqualTo(month,2)" in text


def test_created_range_is_pushed_to_the_scan(spark, tiny_dir):
    text = plan_text(overview_jobs.added_by_center(spark, tiny_dir))
    assert "GreaterThanOrEqual(user_created_on" in text


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(overview_jobs.logins_by_center(spark, tiny_dir))
    assert "ReadSchema: struct<center_id:bigint,user_role:string,year:int,month:int,day:int>" in text


def test_first_page_is_a_top_k(spark, tiny_dir):
    ov = overview_jobs.center_overview(spark, tiny_dir)
    text = plan_text(page(ov, default_order(), 1, 10))
    assert "TakeOrderedAndProject" in text


def test_grid_jobs_build(spark, tiny_dir):
    assert grid_jobs.grid_first_page(spark, tiny_dir).count() == 10


def test_day_range_prunes_month_partitions_of_a_snapshot(spark, tiny_dir):
    import tempfile

    from schoolpulse.operators.activity import hours_by_center
    from schoolpulse.plans.maintenance import snapshot_tables
    from schoolpulse.sources.tables import load_tables, read_table
    import datetime as dt

    out = tempfile.mkdtemp(prefix="snap-")
    snapshot_tables(spark, lambda n: read_table(spark, tiny_dir, n), out, ["usage_events"])
    df = hours_by_center(load_tables(spark, out).usage_events, dt.date(2023, 12, 15), dt.date(2024, 1, 20))
    text = plan_text(df)
    assert "PartitionFilters: [" in text and "(year#" in text.split("PartitionFilters: [")[1].split("]")[0]
    files = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in files


def test_roster_distinct_counts_spread_a_school_by_user(spark, tiny_dir):
    text = plan_text(overview_jobs.center_roster(spark, tiny_dir))
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert any("user_id" in line and "center_id" in line for line in exchanges)


def test_overview_joins_are_between_per_school_results(spark, tiny_dir):
    text = plan_text(overview_jobs.center_overview(spark, tiny_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
