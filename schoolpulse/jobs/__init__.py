"""Runnable reports: each job reads the tables under a folder and returns one report.

A job takes ``(spark, path)``, where ``path`` holds one Parquet file per reporting table,
and runs its report with the parameters of :class:`schoolpulse.settings.ReportSettings`
(pass ``settings=`` to change them). Most jobs sit beside a DuckDB statement of the same
result, a top-level ``*_SQL`` constant that tests run against the same files.
"""
