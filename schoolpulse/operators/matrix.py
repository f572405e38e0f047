"""Entity-by-day matrices (heatmaps) built as one conditional aggregation.

A month's matrix is one ``groupBy(entity)`` with a conditional sum per day column, so
Spark computes every cell in a single hash aggregation with map-side partial sums, and
the schema (``d01`` .. ``dNN``) depends only on the month, never on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Heatmap row keys by drill level, and the source column each one is read from.
ENTITY_SOURCE = {"reseller_name": "region_name", "center_name": "center_name", "batch_name": "batch_name"}


def day_column(day: int) -> str:
    return f"d{day:02d}"


def drill_level(reseller: str | None, center: str | None) -> str:
    """The heatmap's row key: resellers when none is named, schools of a named reseller,
    batches of a named school of a named reseller. A school without a reseller is ignored;
    an empty string counts as not given."""
    if not reseller:
        return "reseller_name"
    if not center:
        return "center_name"
    return "batch_name"


def with_entity(df: DataFrame, entity: str) -> DataFrame:
    """Add the drill level's row key as column ``entity`` (a rename of its source column)."""
    source = ENTITY_SOURCE[entity]
    return df if source == entity else df.withColumn(entity, F.col(source))


def to_matrix(rows: DataFrame, entity: str, value: Column, days: Sequence[int], cast: str | None = None, fill=None) -> DataFrame:
    """Pivot rows to one row per entity and one ``dNN`` column per listed day.

    A cell is the sum of ``value`` over the entity's rows of that day; it is null when
    there are none (or only nulls), unless ``fill`` gives a value for empty cells.
    """
    cells = []
    for d in days:
        cell = F.sum(F.when(F.col("day") == d, value))
        if cast:
            cell = cell.cast(cast)
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill).cast(cast) if cast else F.lit(fill))
        cells.append(cell.alias(day_column(d)))
    return rows.groupBy(entity).agg(*cells)


def day_cells(rows: DataFrame, keys: Sequence[str], value: Column, cast: str | None = None, name: str = "value") -> DataFrame:
    """Long-form cells: the sum of ``value`` per key (nulls skipped; null when all are null)."""
    total = F.sum(value)
    if cast:
        total = total.cast(cast)
    return rows.groupBy(*keys).agg(total.alias(name))


def with_intensity(cells: DataFrame, value: str) -> DataFrame:
    """Scale each cell between the least and greatest cell: 0 at the minimum, 1 at the maximum.

    The bounds come from one scalar subquery over the cells, so no row is brought to
    one task; with a single distinct value every cell gets 0.
    """
    bounds = cells.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    span = hi - lo
    return cells.withColumn(
        "intensity", F.when(span == 0, F.lit(0.0)).otherwise((F.col(value) - lo) / span)
    )


def cell_label(value: Column, decimals: int) -> Column:
    """A cell's printed label: a whole number in plain digits for ``decimals=0``, otherwise
    the value rounded half to even on its exact binary value, with that many decimals and
    no grouping separators."""
    if decimals == 0:
        return value.cast("long").cast("string")
    pattern = "0." + "0" * decimals
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))
