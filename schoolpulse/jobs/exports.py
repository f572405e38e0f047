"""Export and snapshot jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.jobs import overview as overview_jobs
from schoolpulse.jobs import sqltext as q
from schoolpulse.plans import grid, handover, publishing
from schoolpulse.plans import maintenance as plans
from schoolpulse.plans.overview import reseller_followup as reseller_schools
from schoolpulse.settings import STANDARD, ReportSettings
from schoolpulse.sources import sinks
from schoolpulse.sources.schemas import SCHEMAS
from schoolpulse.sources.tables import load_tables, read_table
from schoolpulse.workspace import new_folder


def overview_json_export(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Write the standard overview as JSON Lines and return each written record with its row key."""
    out = new_folder(spark, "overview-json")
    sinks.export_json(overview_jobs.center_overview(spark, path, settings), out)
    records = sinks.read_json_records(spark, out)
    return records.select(
        F.get_json_object("record", "$.region_id").cast("long").alias("region_id"),
        F.get_json_object("record", "$.center_id").cast("long").alias("center_id"),
        "record",
    )


def overview_csv_export(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Export the overview grid as CSV, in the settings' sort order and named for the as-of day, and read it back."""
    out = settings.folder or new_folder(spark, "overview-csv")
    overview = overview_jobs.center_overview(spark, path, settings)
    order = grid.multi_sort_order(list(settings.sort)) if settings.sort else None
    return sinks.read_csv_export(spark, grid.export_grid(overview, out, settings.as_of, order))


# The period that the dashboard opens with.
DASHBOARD = replace(STANDARD, start=date(2023, 1, 1))


def publish_dashboard(spark: SparkSession, path: str, settings: ReportSettings = DASHBOARD) -> DataFrame:
    """Write everything the dashboard shows by default as one set that readers see at once.

    The overview ends on the as-of day and the heatmaps show its month. Run it with the same
    ``folder`` each night: :func:`schoolpulse.plans.publishing.published` reads the newest set.
    """
    tables = load_tables(spark, path, settings.collation)
    datasets = publishing.dashboard_datasets(tables, settings.start, settings.as_of, settings.excluded)
    return publishing.publish(spark, datasets, settings.folder or new_folder(spark, "dashboard"))


def reseller_followup(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Write each reseller a list of its schools that are idle, ending soon or over a seat limit."""
    s = settings
    rows = reseller_schools(load_tables(spark, path, s.collation), s.start, s.end, s.as_of, excluded=s.excluded)
    out = f"{s.folder}/followup-{s.as_of}" if s.folder else new_folder(spark, "followup")
    return publishing.write_by_reseller(rows, out)


RESELLER_FOLLOWUP_SQL = f"""WITH {q.roster_cte(STANDARD.as_of, q.allowed_where(STANDARD.excluded))},
active AS (
  SELECT center_id FROM usage_events WHERE {q.day_range(STANDARD.start, STANDARD.end)}
  UNION SELECT center_id FROM login_events WHERE {q.day_range(STANDARD.start, STANDARD.end)}
),
judged AS (
  SELECT region_id, center_id, region_name, center_name, days_remaining,
    NOT EXISTS (SELECT 1 FROM active a WHERE a.center_id = r.center_id) AS inactive,
    coalesce(days_remaining BETWEEN 0 AND 90, false) AS ending_soon,
    regd_teachers > trainer_limit AS teachers_over, regd_students > student_limit AS students_over
  FROM roster r
)
SELECT * FROM judged WHERE inactive OR ending_soon OR teachers_over OR students_over"""


def reseller_export(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Write every reseller all rows about its own schools as a data set of its own, and count them."""
    return handover.export_by_reseller(load_tables(spark, path), settings.folder or new_folder(spark, "reseller-export"))


def _export_sql(table: str) -> str:
    link = {"users": None, "daily_usage": "region_name", "daily_logins": "region_name"}.get(table, "center_id")
    own = f"SELECT DISTINCT region_id, {link} FROM users" if link else "SELECT DISTINCT region_id FROM users"
    rows = f"{table} t JOIN ({own}) o USING ({link or 'region_id'})"
    region = "o.region_id" if link else "region_id"
    return f"""SELECT r.region_id, '{table}' AS table_name, coalesce(n, 0) AS row_count
FROM (SELECT DISTINCT region_id FROM users WHERE region_id IS NOT NULL) r
LEFT JOIN (SELECT {region} AS region_id, count(*) AS n FROM {rows} GROUP BY 1) c USING (region_id)"""


RESELLER_EXPORT_SQL = "\nUNION ALL ".join(map(_export_sql, SCHEMAS))


def snapshot_from_database(spark: SparkSession, path: str, settings: ReportSettings = STANDARD) -> DataFrame:
    """Copy the five reporting tables into typed Parquet, dated tables partitioned by month.

    The source system here is the table files under ``path``; with a database, pass
    :func:`schoolpulse.sources.jdbc.jdbc_reader` to :func:`plans.snapshot_tables` instead.
    """
    out = new_folder(spark, "snapshot")
    return plans.snapshot_tables(spark, lambda name: read_table(spark, path, name), out)


SNAPSHOT_FROM_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_written FROM {t}"
    for t in ("users", "usage_events", "login_events", "daily_usage", "daily_logins")
)
