"""Run one report job and write its result.

Usage::

    python -m schoolpulse overview.center_overview /data/reporting \\
        --out /data/reports/center_overview --format parquet

    spark-submit --py-files schoolpulse.zip schoolpulse/__main__.py \\
        overview.center_overview /data/reporting --out /data/reports/center_overview

The first argument names a job as ``<module>.<function>`` of :mod:`schoolpulse.jobs`;
the second is the folder holding the reporting tables. Without ``--out`` the first rows
are printed instead.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib

from pyspark.sql import SparkSession

from schoolpulse.functions.dates import parse_day
from schoolpulse.session import builder_with_settings
from schoolpulse.settings import ReportSettings

FORMATS = ("parquet", "json", "csv")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="schoolpulse", description="Run a schoolpulse report job.")
    parser.add_argument("job", help="job as <module>.<function>, e.g. overview.center_overview")
    parser.add_argument("tables", help="folder holding the reporting tables")
    parser.add_argument("--out", help="folder to write the result to (replaced if present)")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--start", help="first day of the period, YYYY-MM-DD, or 'open'")
    parser.add_argument("--end", help="last day of the period, YYYY-MM-DD, or 'open'")
    parser.add_argument("--as-of", dest="as_of", help="day against which days remaining are counted, YYYY-MM-DD")
    parser.add_argument("--reseller", help="reseller name for drill-downs and the one-reseller overview")
    parser.add_argument("--center", help="school name for batch drill-downs")
    parser.add_argument("--year", type=int, help="year of the heatmap month or of the monthly overview")
    parser.add_argument("--month", type=int, help="heatmap month, 1 to 12")
    parser.add_argument("--exclude", action="append", help="reseller to hide from the overview (repeatable)")
    parser.add_argument("--search", help="grid search: words and double-quoted phrases")
    parser.add_argument("--active-only", dest="active_only", action="store_true", default=None, help="only schools whose session has not ended")
    parser.add_argument("--sort", action="append", help="grid column to sort by, with ':desc' for descending (repeatable)")
    parser.add_argument("--page", type=int, help="grid page to return; all pages unless given")
    parser.add_argument("--page-size", dest="page_size", type=int, help="rows on a grid page")
    parser.add_argument("--collation", help="Spark collation that names and roles match under, e.g. UNICODE_CI_AI")
    parser.add_argument("--folder", help="where jobs that write files themselves put them")
    args = parser.parse_args(argv)
    try:
        settings = report_settings(args)
    except ValueError as err:
        parser.error(str(err))

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"schoolpulse.jobs.{module_name}"), function_name)

    spark = builder_with_settings(SparkSession.builder.appName(f"schoolpulse {args.job}")).getOrCreate()
    result = job(spark, args.tables, settings)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.options(header=True, quoteAll=True, escape='"')
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


def report_settings(args: argparse.Namespace) -> ReportSettings:
    """The default settings with the parameters given on the command line."""
    changes = {}
    for name in ("start", "end"):
        value = getattr(args, name)
        if value is not None:
            changes[name] = None if value == "open" else parse_day(value)
    if args.as_of is not None:
        changes["as_of"] = parse_day(args.as_of)
    for name in ("reseller", "center", "year", "month", "search", "active_only", "page", "page_size", "collation", "folder"):
        if getattr(args, name) is not None:
            changes[name] = getattr(args, name)
    if args.exclude is not None:
        changes["excluded"] = tuple(args.exclude)
    if args.sort is not None:
        keys = [key.partition(":") for key in args.sort]
        changes["sort"] = tuple((column, direction != "desc") for column, _, direction in keys)
    if "month" in changes and not 1 <= changes["month"] <= 12:
        raise ValueError("month must be 1 to 12")
    return dataclasses.replace(ReportSettings(), **changes)


if __name__ == "__main__":
    main()
