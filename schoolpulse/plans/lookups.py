"""Picker lists and data freshness."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.dates import real_date
from schoolpulse.functions.predicates import allowed_reseller, scope
from schoolpulse.settings import NO_DATA_TEXT


def reseller_options(users: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    """Distinct non-null reseller names of the roster (any status), less the excluded ones."""
    return users.filter(allowed_reseller(excluded)).select("region_name").distinct()


def center_options(daily_usage: DataFrame, reseller: str) -> DataFrame:
    """Distinct school names the reseller has in the daily usage table (null is one name)."""
    return daily_usage.filter(scope(reseller=reseller)).select("center_name").distinct()


def batch_options(daily_usage: DataFrame, center: str, reseller: str | None = None) -> DataFrame:
    """Distinct batches of a school name in the daily usage table; with ``reseller`` only that
    reseller's school, otherwise same-named schools of all resellers pool their batches."""
    return daily_usage.filter(scope(reseller=reseller, center=center)).select("batch_name").distinct()


def last_updated(users: DataFrame) -> DataFrame:
    """One row: the earliest roster load day as ``YYYY-MM-DD``, or a no-data text."""
    return users.agg(
        F.coalesce(F.date_format(F.min("timestamp"), "yyyy-MM-dd"), F.lit(NO_DATA_TEXT)).alias("lastUpdated")
    )


def center_options_by_reseller(daily_usage: DataFrame) -> DataFrame:
    """Every reseller's school picker list at once, as an array and as JSON text.

    Names are made distinct before they are gathered, so each reseller's list holds one
    entry per school name, sorted by code point, with a null name last when present.
    """
    pairs = daily_usage.select("region_name", "center_name").distinct()
    lists = pairs.groupBy("region_name").agg(
        F.sort_array(F.collect_list("center_name")).alias("named"),
        F.max(F.col("center_name").isNull()).alias("has_null"),
    )
    centers = F.when(
        F.col("has_null"), F.array_append("named", F.lit(None).cast("string"))
    ).otherwise(F.col("named"))
    return lists.select("region_name", centers.alias("centers")).withColumn(
        "options_json", F.to_json("centers")
    )


def option_hierarchy(daily_usage: DataFrame) -> DataFrame:
    """Every (reseller, school, batch) of the daily usage table with its first and last real day."""
    day = real_date()
    return daily_usage.groupBy("region_name", "center_name", "batch_name").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("row_count"),
    )
