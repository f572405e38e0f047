"""The command-line runner writes a job's result."""

from __future__ import annotations

import pytest

from schoolpulse.__main__ import main


def test_runner_writes_result(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "last_updated")
    main(["lookups.last_updated", tiny_dir, "--out", out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and len(rows[0]["lastUpdated"]) == 10


def test_runner_rejects_bare_names(tiny_dir):
    with pytest.raises(SystemExit):
        main(["center_overview", tiny_dir])


def test_runner_passes_report_parameters(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "heatmap")
    main(["heatmaps.usage_heatmap_reseller", tiny_dir, "--year", "2024", "--month", "3", "--out", out])
    assert [c for c in spark.read.parquet(out).columns if c.startswith("d")][-1] == "d31"
    hours = str(tmp_path / "hours")
    main(["overview.hours_by_center", tiny_dir, "--start", "open", "--end", "open", "--out", hours])
    assert spark.read.parquet(hours).count() > 0


def test_runner_rejects_impossible_days(tiny_dir):
    with pytest.raises(SystemExit):
        main(["overview.center_overview", tiny_dir, "--end", "2024-02-31"])
