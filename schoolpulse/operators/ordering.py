"""Sorting with full tie-breaks, positions and pages.

Every grid order ends with the row key, so it is total: pages never overlap and a row's
position does not depend on partitioning. Positions over the whole table are computed
without moving all rows to one task: the table is range-partitioned by the order, each
partition counts its rows, and a row's position is its partition's offset plus its place
in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.workspace import ensure_checkpoint_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in ``order`` (which must be a total order).

    The sorted rows are checkpointed to the shared checkpoint folder once, so that the
    partition counts and the rows they number come from the same materialised sort, even
    if an executor is lost and tasks are re-run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumns(
        {"__part": F.spark_partition_id(), "__id": F.monotonically_increasing_id()}
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    # One row per partition: a window over the partition counts is bounded by the partition number.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).select("__part", "__offset", "__first")
    numbered = sorted_rows.join(F.broadcast(offsets), "__part")
    position = F.col("__offset") + (F.col("__id") - F.col("__first")) + 1
    return numbered.withColumn(name, position).drop("__part", "__id", "__offset", "__first")


def page(df: DataFrame, order: Sequence[Column], number: int, size: int, name: str = "position") -> DataFrame:
    """Rows of page ``number`` (1-based) of ``size`` rows in ``order``, with their positions.

    This is a distributed top-k of ``number * size`` rows (each task keeps only its best
    rows) followed by the skip. To go through a whole table page by page, number it once
    with :func:`with_position` and filter by position instead.
    """
    if number < 1 or size < 1:
        raise ValueError("page number and size must be positive")
    skip = (number - 1) * size
    top = df.orderBy(*order).offset(skip).limit(size) if skip else df.orderBy(*order).limit(size)
    # The page holds at most ``size`` rows, so numbering them in one window is bounded.
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + skip).cast("long"))
