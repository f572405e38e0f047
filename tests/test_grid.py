"""Grid paging, ordering, search and exports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolpulse.functions.text import search_terms
from schoolpulse.jobs import overview as overview_jobs
from schoolpulse.plans import grid
from schoolpulse.plans.overview import OVERVIEW_COLUMNS
from schoolpulse.sources import sinks
from tests import builders as b


@pytest.fixture(scope="module")
def tied(spark):
    # 25 made-up schools created on one day, so only the tie-breaks order them.
    users = b.users(spark, *[{"center_id": i, "user_id": i, "center_name": f"School {i % 7}"} for i in range(25)])
    from schoolpulse.plans.overview import center_roster, pad_to_overview

    return pad_to_overview(center_roster(users, dt.date(2024, 6, 30))).cache()


def test_pages_of_tied_rows_never_overlap(tied):
    pages = [grid.grid_page(tied, n, 10).collect() for n in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    ids = [r["center_id"] for p in pages for r in p]
    assert sorted(ids) == list(range(25))
    assert [r["position"] for p in pages for r in p] == list(range(1, 26))


def test_positions_agree_with_pages(tied):
    order = grid.sort_order("center_name", text=True)
    numbered = {r["center_id"]: r["position"] for r in grid.grid_order(tied, order).collect()}
    paged = {r["center_id"]: r["position"] for n in (1, 2, 3) for r in grid.grid_page(tied, n, 10, order).collect()}
    assert numbered == paged
    assert sorted(numbered.values()) == list(range(1, 26))


@settings(max_examples=5, deadline=None)
@given(parts=st.integers(min_value=1, max_value=9))
def test_positions_do_not_depend_on_partitioning(spark, tied, parts):
    got = {r["center_id"]: r["position"] for r in grid.grid_order(tied.repartition(parts)).collect()}
    want = {r["center_id"]: r["position"] for r in grid.grid_order(tied.coalesce(1)).collect()}
    assert got == want


def test_page_size_must_be_offered(tied):
    with pytest.raises(ValueError):
        grid.grid_page(tied, 1, 7)


def test_search_terms_and_matching(spark):
    assert search_terms('riverside "knowledge systems"') == ["riverside", "knowledge systems"]
    assert search_terms("  ") == []
    assert search_terms('north"knowledge systems"x 5"') == ["north", "knowledge systems", "x", '5"']
    users = b.users(spark, {"center_name": "North High", "region_name": "ACME"}, {"center_id": 11, "user_id": 2, "center_name": "South", "region_name": "ACME"})
    from schoolpulse.plans.overview import center_roster, pad_to_overview

    ov = pad_to_overview(center_roster(users, dt.date(2024, 6, 30)))
    assert [r["center_name"] for r in grid.search(ov, "north acme").collect()] == ["North High"]
    assert grid.search(ov, "").count() == 2
    assert grid.search(ov, '"high acme"').count() == 0


def test_column_search_and_active_filter(spark):
    users = b.users(
        spark,
        {"center_id": 1, "license_key": "LK-0A1B-2C3D-4E5F-6A7B", "session_end_date": dt.date(2024, 6, 30)},
        {"center_id": 2, "user_id": 2, "license_key": "lk-0a1b-2c3d-4e5f-6a7b", "session_end_date": None},
        {"center_id": 3, "user_id": 3, "license_key": None, "session_end_date": dt.date(2024, 6, 29)},
    )
    from schoolpulse.plans.overview import center_roster, pad_to_overview

    ov = pad_to_overview(center_roster(users, dt.date(2024, 6, 30)))
    hits = grid.column_search(ov, "license_key", "^LK-[0-9A-F]{4}(-[0-9A-F]{4}){3}$")
    assert [r["center_id"] for r in hits.collect()] == [1]
    assert grid.column_search(ov, "license_key", "").count() == 3
    assert [r["center_id"] for r in grid.active_centers(ov).collect()] == [1]


def test_grid_info_status_line(tied):
    row = grid.grid_info(tied, "school", 2, 10).collect()[0]
    assert (row["total"], row["matching"], row["first_shown"], row["last_shown"]) == (25, 25, 11, 20)
    row = grid.grid_info(tied, '"school 3"', 2, 10).collect()[0]
    assert (row["matching"], row["first_shown"], row["last_shown"]) == (4, 0, 0)


def test_json_export_keeps_nulls_and_text_dates(spark, tiny_dir):
    ov = overview_jobs.center_overview(spark, tiny_dir)
    out = tempfile.mkdtemp(prefix="json-") + "/x"
    sinks.export_json(ov, out)
    records = [json.loads(r["record"]) for r in sinks.read_json_records(spark, out).collect()]
    assert len(records) == ov.count()
    assert all(list(rec) == OVERVIEW_COLUMNS for rec in records)
    assert any(rec["hours_spent"] is None for rec in records)
    dated = [rec["session_start_date"] for rec in records if rec["session_start_date"]]
    assert all(len(d) == 10 and d[4] == "-" for d in dated)


def test_csv_export_quotes_every_field(spark):
    # A made-up school name with a quote and a comma, and a null measure.
    df = spark.createDataFrame([('a "b", c', None)], "name string, hours double")
    out = tempfile.mkdtemp(prefix="csv-") + "/x"
    sinks.export_csv(df, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert [line for line in lines if line != '"name","hours"'] == ['"a ""b"", c",""']
    assert '"name","hours"' in lines
    back = sinks.read_csv_export(spark, out).collect()[0]
    assert back["name"] == 'a "b", c'


def test_compact_layout_renames_session_end(tied):
    c = grid.compact(tied)
    assert "expiry_date" in c.columns and "days_remaining" not in c.columns
    assert c.filter(F.col("expiry_date").isNull()).count() == tied.filter(F.col("session_end_date").isNull()).count()


def test_multi_key_sort_and_dated_export(spark, tied):
    order = grid.multi_sort_order([("center_name", False), ("regd_users", True)])
    first = grid.grid_page(tied, 1, 10, order).collect()
    assert first[0]["center_name"] == "School 6"
    out = grid.export_grid(tied, tempfile.mkdtemp(prefix="export-"), dt.date(2024, 6, 30))
    assert out.endswith("data_export_2024-06-30")
    back = sinks.read_csv_export(spark, out)
    assert back.columns[:2] == ["School", "Reseller Name"] and back.count() == 25


def test_json_records_and_reseller_semi_join(spark):
    from schoolpulse.operators.keys import in_resellers

    df = spark.createDataFrame([("A", None, dt.date(2024, 1, 2))], "region_name string, n long, d date")
    rec = json.loads(sinks.json_records(df).collect()[0]["record"])
    assert rec == {"region_name": "A", "n": None, "d": "2024-01-02"}
    options = spark.createDataFrame([("A",), ("A",)], "name string")
    assert in_resellers(df, options).count() == 1


def test_pages_agree_with_positions(spark, tied):
    numbered = {(r["center_id"], r["position"]) for r in grid.grid_order(tied).collect()}
    page = {(r["center_id"], r["position"]) for r in grid.grid_page(tied, 2, 10).collect()}
    assert page == {(c, p) for c, p in numbered if 11 <= p <= 20}


WORDS = ["North", "south", "ÉCOLE", "école", "Acme", "acme co", 'a "b"', "Riverside", "12", "0.5"]


@settings(max_examples=8, deadline=None)
@given(
    names=st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(WORDS)), min_size=1, max_size=6),
    terms=st.lists(st.sampled_from(["north", "ACME", "école", "co", "2", '"acme co"', "side", "zzz"]), max_size=3),
)
def test_search_matches_brute_force(spark, names, terms):
    # Made-up school and reseller names; each row gets its own school id.
    users = b.users(spark, *[{"center_id": i, "user_id": i, "center_name": c, "region_name": r} for i, (c, r) in enumerate(names)])
    from schoolpulse.plans.overview import center_roster, pad_to_overview

    ov = pad_to_overview(center_roster(users, dt.date(2024, 6, 30)))
    query = " ".join(terms)
    got = {r["center_id"] for r in grid.search(ov, query).collect()}
    rows = {r["center_id"]: r for r in ov.collect()}

    def shown(row, column):
        value = row[column]
        if value is None:
            return ""
        if isinstance(value, dt.date):
            return value.isoformat()
        if isinstance(value, float):
            return f"{value:.1f}"
        return str(value)

    want = {
        cid
        for cid, row in rows.items()
        if all(any(term.lower() in shown(row, c).lower() for c in grid.GRID_COLUMNS) for term in search_terms(query))
    }
    assert got == want
