"""Runs of consecutive days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """Per key: distinct active days, the longest run of consecutive days and its first day.

    ``days`` must hold each (key, day) once. Days of a run share ``day - row_number``,
    so runs are found with one window sorted within each key and one aggregation; the
    window's partitions hold one row per active day of a key, which a calendar bounds.
    Among runs of equal length the earliest wins.
    """
    w = Window.partitionBy(key).orderBy(day)
    islands = days.withColumn("__island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = islands.groupBy(key, "__island").agg(
        F.count(F.lit(1)).alias("__length"), F.min(day).alias("__start")
    )
    best = runs.groupBy(key).agg(
        F.sum("__length").alias("active_days"),
        F.max(F.struct(F.col("__length"), F.negative(F.unix_date("__start")).alias("__neg"))).alias("__best"),
    )
    return best.select(
        key,
        F.col("active_days").cast("long").alias("active_days"),
        F.col("__best.__length").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.negative(F.col("__best.__neg"))).alias("streak_start"),
    )
