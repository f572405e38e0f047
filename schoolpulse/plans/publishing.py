"""Publishing: datasets that readers see together, and one output for each reseller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolpulse.plans import heatmaps, lookups, overview
from schoolpulse.sources.tables import Tables

RELEASE_SCHEMA = "published_at timestamp, release string, dataset string, row_count long, total double"


def dashboard_datasets(tables: Tables, start: date | None, as_of: date, excluded: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Everything the dashboard shows by default on the day ``as_of``."""
    return {
        "resellers": lookups.reseller_options(tables.users, excluded),
        "schools": lookups.center_options_by_reseller(tables.daily_usage),
        "overview": overview.center_overview(tables, start, as_of, as_of, excluded),
        "usage_heatmap": heatmaps.usage_heatmap(tables.daily_usage, as_of.year, as_of.month),
        "login_heatmap": heatmaps.login_heatmap(tables.daily_logins, as_of.year, as_of.month),
        "last_updated": lookups.last_updated(tables.users),
    }


def measures(name: str, columns: list[str]) -> list[str]:
    """The columns of a dashboard dataset that add up to its total."""
    if name.endswith("_heatmap"):
        return columns[1:]
    return ["hours_spent"] if name == "overview" else []


def publish(spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str, release: str | None = None) -> DataFrame:
    """Write the datasets as one release under ``folder``, then make it the current one.

    A release may be given a name to find it by later; a name can't be used twice.

    Each dataset becomes a table of its own. The release is entered in the list of releases
    as a single small file after all tables are complete, so readers of
    :func:`published` see the old set or the new one, never a mixture, and a run that fails
    half-way changes nothing. Returns the release's entries: one row for each dataset with
    its rows as written and the total of its measures.
    """
    release = release or f"release-{uuid4().hex}"
    entries = []
    for name, frame in datasets.items():
        path = f"{folder}/{release}/{name}.parquet"
        frame.write.parquet(path)
        written = spark.read.schema(frame.schema).parquet(path)
        summed = measures(name, frame.columns)
        # Decimals add up to the same total in any order.
        cells = [F.coalesce(F.col(c).cast("decimal(28,4)"), F.lit(0)) for c in summed]
        total = F.coalesce(F.sum(reduce(lambda a, b: a + b, cells)), F.lit(0)) if cells else F.lit(None)
        entries.append(written.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"), total.cast("double").alias("total")))
    listed = reduce(DataFrame.unionByName, entries).select(
        F.lit(datetime.now(UTC)).alias("published_at"), F.lit(release).alias("release"), "dataset", "row_count", "total"
    )
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/releases")
    return releases(spark, folder).where(F.col("release") == release).select("dataset", "row_count", "total")


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of all releases under ``folder``."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(f"{folder}/releases")


def published(spark: SparkSession, folder: str, release: str | None = None) -> dict[str, DataFrame]:
    """The datasets of a release, by default the current one, by name."""
    if release is None:
        newest = releases(spark, folder).agg(F.max(F.struct("published_at", "release")).alias("newest")).first().newest
        release = newest and newest.release
    names = releases(spark, folder).where(F.col("release") == release).select("dataset").collect()
    return {n.dataset: spark.read.parquet(f"{folder}/{release}/{n.dataset}.parquet") for n in names}


def _shown(column: str, kind: T.DataType) -> Column:
    """A value as text; decimals of hours never turn into powers of ten."""
    return F.col(column).cast("decimal(28,1)" if isinstance(kind, T.DoubleType) else kind).cast("string")


def changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """What differs between two versions of a table: (*keys, change, column_name, old_value, new_value).

    A key in only one version gives one row, ``added`` or ``removed``; one in both gives a row,
    ``changed``, for each column whose values differ. Values are compared as they are shown, as
    text with numbers to one decimal; null equals null, in keys too. Columns in only one version
    compare with null. ``keys`` must tell the rows of each version apart.

    Both versions are stacked and brought together by key once, so nothing is joined.
    """
    kinds = {f.name: f.dataType for f in [*old.schema, *new.schema]}
    columns = [c for c in kinds if c not in (*keys, *ignored)]

    def side(version: DataFrame, own: str, other: str) -> DataFrame:
        values = F.array(*[_shown(c, kinds[c]) if c in version.columns else F.lit(None).cast("string") for c in columns])
        return version.select(*keys, values.alias(own), F.lit(None).cast("array<string>").alias(other))

    both = side(old, "old", "new").unionByName(side(new, "new", "old")).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    values = F.zip_with("old", "new", lambda a, b: F.struct(a.alias("old_value"), b.alias("new_value")))
    named = F.transform(values, lambda v, i: F.struct(F.lit("changed").alias("change"), F.get(F.array(*map(F.lit, columns)), i).alias("column_name"), v.old_value, v.new_value))
    differing = F.filter(named, lambda v: ~v.old_value.eqNullSafe(v.new_value))
    nothing = F.lit(None).cast("string")

    def whole(change: str) -> Column:
        return F.array(F.struct(F.lit(change).alias("change"), nothing.alias("column_name"), nothing.alias("old_value"), nothing.alias("new_value")))

    found = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed")).otherwise(differing)
    return both.select(*keys, F.inline(found))


def overview_changes(spark: SparkSession, folder: str, old: str, new: str) -> DataFrame:
    """What changed in the overview between two named releases under ``folder``.

    Days remaining are left out, because they change every day.
    """
    versions = [published(spark, folder, release)["overview"] for release in (old, new)]
    return changes(*versions, keys=["region_id", "center_id"], ignored=["days_remaining"])


def write_by_reseller(rows: DataFrame, path: str) -> DataFrame:
    """Write each reseller's rows to a folder of its own, ``region_id=<id>``, and read all back."""
    rows.hint("rebalance", "region_id").write.partitionBy("region_id").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
