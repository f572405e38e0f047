"""Heatmaps: hours or logins per entity and day of one month, from the daily batch tables.

The drill level follows the names given: resellers by default, the schools of a named
reseller, or the batches of a named school of that reseller. Names match exactly, so
variant spellings are separate rows and same-named schools of one reseller merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.dates import days_in_month
from schoolpulse.functions.measures import count_or_zero
from schoolpulse.functions.predicates import in_month, scope
from schoolpulse.operators.matrix import cell_label, day_cells, day_column, drill_level, to_matrix, with_entity, with_intensity

USAGE = ("usage_hours", "double")
LOGINS = ("login_count", "long")


def month_rows(daily: DataFrame, year: int, month: int, reseller: str | None = None, center: str | None = None) -> tuple[DataFrame, str]:
    """Rows of one month in the drill-down's scope, with the drill level's row key."""
    entity = drill_level(reseller, center)
    cond = in_month(year, month)
    if entity == "center_name":
        cond = cond & scope(reseller=reseller)
    elif entity == "batch_name":
        cond = cond & scope(reseller=reseller, center=center)
    return with_entity(daily.filter(cond), entity), entity


def heatmap(daily: DataFrame, measure: tuple[str, str], year: int, month: int, reseller: str | None = None, center: str | None = None) -> DataFrame:
    """The month's matrix: one row per entity (ascending), one ``dNN`` column per day.

    A cell sums the measure over the entity's rows of that day (repeated rows add); it
    is null without rows or with only null values. Days outside the month are ignored.
    """
    column, cast = measure
    n = days_in_month(year, month)
    rows, entity = month_rows(daily, year, month, reseller, center)
    rows = rows.filter(F.col("day").between(1, n))
    return to_matrix(rows, entity, F.col(column), range(1, n + 1), cast).orderBy(F.col(entity).asc_nulls_last())


def usage_heatmap(daily_usage: DataFrame, year: int, month: int, reseller: str | None = None, center: str | None = None) -> DataFrame:
    """Hours per entity and day of one month."""
    return heatmap(daily_usage, USAGE, year, month, reseller, center)


def login_heatmap(daily_logins: DataFrame, year: int, month: int, reseller: str | None = None, center: str | None = None) -> DataFrame:
    """Logins per entity and day of one month."""
    return heatmap(daily_logins, LOGINS, year, month, reseller, center)


def observed_days_heatmap(daily_usage: DataFrame, year: int, month: int, reseller: str | None = None, center: str | None = None) -> DataFrame:
    """The usage matrix with a column only for days of the month that hold data.

    Spark's pivot finds the days with a small distinct query first (at most one value
    per day of the month), so the schema follows the data.
    """
    n = days_in_month(year, month)
    rows, entity = month_rows(daily_usage, year, month, reseller, center)
    rows = rows.filter(F.col("day").between(1, n))
    wide = rows.groupBy(entity).pivot("day").agg(F.sum("usage_hours").cast("double"))
    return wide.select(entity, *[F.col(c).alias(day_column(int(c))) for c in wide.columns if c != entity])


def dense_center_heatmap(daily_usage: DataFrame, year: int, month: int, reseller: str) -> DataFrame:
    """Every school name the reseller has in any month, every day of the month, gaps as 0.

    The school list reads only the two name columns over all months; the month's cells
    come from the month's rows alone (the filter reaches the scan). Both have one row per
    school, so attaching the cells to the list is a small join, and no school is crossed
    with days.
    """
    n = days_in_month(year, month)
    schools = daily_usage.filter(scope(reseller=reseller) & F.col("center_name").isNotNull()).select("center_name").distinct()
    month_rows = daily_usage.filter(in_month(year, month) & scope(reseller=reseller) & F.col("center_name").isNotNull())
    cells = to_matrix(month_rows, "center_name", F.col("usage_hours"), range(1, n + 1), "double")
    days = [day_column(d) for d in range(1, n + 1)]
    dense = schools.join(cells, "center_name", "left")
    return dense.select("center_name", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in days])


def usage_cells(daily_usage: DataFrame, year: int, month: int, reseller: str | None = None, center: str | None = None) -> DataFrame:
    """The usage matrix in long form: (entity, day, hours_spent) for non-null cells."""
    n = days_in_month(year, month)
    rows, entity = month_rows(daily_usage, year, month, reseller, center)
    rows = rows.filter(F.col("day").between(1, n))
    cells = day_cells(rows, [entity, "day"], F.col("usage_hours"), "double", "hours_spent")
    return cells.filter(F.col("hours_spent").isNotNull())


def heatmap_intensity(daily_usage: DataFrame, year: int, month: int) -> DataFrame:
    """The colour scale of the reseller usage heatmap: each non-null cell between 0 and 1."""
    cells = usage_cells(daily_usage, year, month)
    return with_intensity(cells, "hours_spent").select(
        "reseller_name", F.col("day").cast("int").alias("day"), "hours_spent", "intensity"
    )


def heatmap_labels(daily_usage: DataFrame, daily_logins: DataFrame, year: int, month: int, reseller: str) -> DataFrame:
    """Printed cell labels of three matrices, in long form.

    Hours and school logins print with one decimal; reseller logins print as whole
    numbers.
    """
    n = days_in_month(year, month)

    def long_cells(daily, column, cast, reseller_name):
        rows, entity = month_rows(daily, year, month, reseller_name)
        rows = rows.filter(F.col("day").between(1, n))
        cells = day_cells(rows, [entity, "day"], F.col(column), cast, "value")
        return cells.filter(F.col("value").isNotNull()).withColumnRenamed(entity, "entity")

    usage = long_cells(daily_usage, "usage_hours", "double", None)
    logins_reseller = long_cells(daily_logins, "login_count", "long", None)
    logins_center = long_cells(daily_logins, "login_count", "long", reseller)
    parts = [
        usage.select(F.lit("usage_reseller").alias("matrix"), "entity", "day", cell_label(F.col("value"), 1).alias("label")),
        logins_reseller.select(F.lit("logins_reseller").alias("matrix"), "entity", "day", cell_label(F.col("value"), 0).alias("label")),
        logins_center.select(F.lit("logins_center").alias("matrix"), "entity", "day", cell_label(F.col("value"), 1).alias("label")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("matrix", "entity", F.col("day").cast("int").alias("day"), "label")


def lenient_login_cells(daily_logins: DataFrame, year: int, month: int) -> DataFrame:
    """Reseller login cells of a month, days as stored, where missing counts read as 0."""
    rows = with_entity(daily_logins.filter(in_month(year, month)), "reseller_name")
    return rows.groupBy("reseller_name", "day").agg(F.sum(count_or_zero("login_count")).alias("num_logins"))


def all_month_cells(daily_usage: DataFrame) -> DataFrame:
    """Usage cells of every day at all three drill levels.

    Rows are summed per batch and day first, and those sums are rolled up by grouping sets.
    The levels are labelled from the grouping id, because a null name is a value of its
    own and cannot mark a rolled-up level.
    """
    days = ["year", "month", "day"]
    batches = daily_usage.groupBy("region_name", "center_name", "batch_name", *days).agg(F.sum("usage_hours").alias("usage_hours"))
    grouped = batches.groupingSets(
        [
            ["region_name", *days],
            ["region_name", "center_name", *days],
            ["region_name", "center_name", "batch_name", *days],
        ],
        "region_name",
        "center_name",
        "batch_name",
        *days,
    ).agg(
        F.sum("usage_hours").cast("double").alias("hours_spent"),
        F.grouping("center_name").alias("center_rolled"),
        F.grouping("batch_name").alias("batch_rolled"),
    )
    level = (
        F.when(F.col("center_rolled") == 1, "reseller")
        .when(F.col("batch_rolled") == 1, "center")
        .otherwise("batch")
    )
    return grouped.select(
        level.alias("level"), "region_name", "center_name", "batch_name", *days, "hours_spent"
    )


def daily_hours_and_logins(daily_usage: DataFrame, daily_logins: DataFrame) -> DataFrame:
    """Hours and logins side by side per batch and day, over all dates.

    The two tables are stacked and aggregated once by key, which gives the full outer
    match with nulls equal to nulls, in one shuffle and without a join.
    """
    keys = ["region_name", "center_name", "batch_name", "year", "month", "day"]
    usage = daily_usage.select(*keys, F.col("usage_hours").alias("h"), F.lit(None).cast("long").alias("n"))
    logins = daily_logins.select(*keys, F.lit(None).cast("decimal(18,4)").alias("h"), F.col("login_count").alias("n"))
    return usage.unionByName(logins).groupBy(*keys).agg(
        F.sum("h").cast("double").alias("hours_spent"),
        F.sum("n").alias("num_logins"),
    )
