"""Keeping the reporting tables: snapshots from the source system and keyed merges.

Merged daily tables are plain Parquet folders by (year, month), of which a merge rewrites only
the months it touches: it reads them and the increment, resolves each key, cuts the lineage
with a reliable checkpoint and replaces just those months (dynamic partition overwrite). The
roster is written as a new version instead. Merges are idempotent: applying the same increment
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from schoolpulse.functions.predicates import all_of, any_of
from schoolpulse.operators.keys import join_on_keys, latest_per_key
from schoolpulse.plans.publishing import publish, published
from schoolpulse.sources.schemas import DAILY_LOGINS, DAILY_USAGE, DATED_TABLES, SCHEMAS, TABLE_NAMES, USERS
from schoolpulse.sources.tables import typed
from schoolpulse.workspace import ensure_checkpoint_dir

DAILY_KEYS = ["region_name", "center_name", "batch_name", "year", "month", "day"]
ROSTER_KEYS = ["user_id", "center_id"]


def snapshot_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    out: str,
    names: Sequence[str] = TABLE_NAMES,
) -> DataFrame:
    """Copy tables from a source reader into typed Parquet under ``out``.

    Every row is copied, repeats and nulls included. Dated tables are partitioned by
    year and month so that reports prune them, and facts are sorted by school within a month,
    so that a report on a few schools skips most of a file. A rerun replaces the previous snapshot.
    Rows read are counted by an observation on the write itself (no second read of the
    source); rows written are counted from the written files. Returns one row per table.
    """
    stats = []
    for name in names:
        source = typed(read(name), SCHEMAS[name])
        seen = Observation(f"read_{name}")
        observed = source.observe(seen, F.count(F.lit(1)).alias("rows"))
        if name in DATED_TABLES:  # a few files for each month instead of one from every task
            observed = observed.hint("rebalance", "year", "month")
            observed = observed.sortWithinPartitions("year", "month", *(c for c in ("center_id",) if c in source.columns))
        writer = observed.write.mode("overwrite")
        if name in DATED_TABLES:
            writer = writer.partitionBy("year", "month")
        dest = f"{out.rstrip('/')}/{name}.parquet"
        writer.parquet(dest)
        written = spark.read.parquet(dest).count()
        stats.append((name, int(seen.get["rows"]), int(written)))
    return spark.createDataFrame(stats, "table_name string, rows_read long, rows_written long")


def read_snapshot_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table written by :func:`snapshot_tables`, in declared column order and types."""
    return typed(spark.read.parquet(f"{out.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


def _write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], replace_all: bool) -> None:
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage to the table being rewritten with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _touched(df: DataFrame, parts: Sequence[str]) -> list[tuple]:
    """The distinct partition values of an increment (a short list: one per touched partition)."""
    return [tuple(r) for r in df.select(*parts).distinct().collect()]


def _in_partitions(values: list[tuple], parts: Sequence[str]):
    return any_of(all_of(F.col(p).eqNullSafe(F.lit(v)) for p, v in zip(parts, row)) for row in values)


# Daily tables keyed by batch and day ------------------------------------------------

DAILY_MEASURES = {"daily_usage": "usage_hours", "daily_logins": "login_count"}


def daily_totals(daily: DataFrame, measure: str) -> DataFrame:
    """One row per batch and day with the sum of the measure (null if all null)."""
    return daily.groupBy(*DAILY_KEYS).agg(F.sum(measure).alias(measure))


def create_daily_table(base: DataFrame, measure: str, path: str) -> None:
    """Write the base load as the keyed daily table, partitioned by (year, month)."""
    _write_partitions(daily_totals(base, measure), path, ["year", "month"], replace_all=True)


def merge_daily_increment(spark: SparkSession, increment: DataFrame, measure: str, path: str) -> None:
    """Merge an increment into the keyed daily table: its keys replace stored ones.

    A key of the increment takes the increment's sum for that key; other keys keep their
    stored value. Only the (year, month) partitions the increment touches are rewritten.
    """
    inc = daily_totals(increment, measure)
    parts = ["year", "month"]
    touched = _touched(inc, parts)
    if not touched:
        return
    current = spark.read.parquet(path).filter(_in_partitions(touched, parts))
    current = current.select(*DAILY_KEYS, measure)
    kept = join_on_keys(current, inc.select(*DAILY_KEYS), DAILY_KEYS, "left_anti")
    merged = _materialise(kept.unionByName(inc.select(*DAILY_KEYS, measure)))
    _write_partitions(merged, path, parts, replace_all=False)


def read_daily_table(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """The keyed daily table, in key order then the measure."""
    df = spark.read.parquet(path)
    schema = DAILY_USAGE if measure == "usage_hours" else DAILY_LOGINS
    types = {f.name: f.dataType for f in schema.fields}
    cols = [F.col(k).cast(types[k]).alias(k) for k in DAILY_KEYS]
    return df.select(*cols, F.col(measure))


# Roster keyed by user and school ----------------------------------------------------


def _current(rows: DataFrame) -> DataFrame:
    """One row per (user_id, center_id), the one loaded last; rows without a key are left out."""
    return latest_per_key(typed(rows, USERS).where("user_id is not null and center_id is not null"), ROSTER_KEYS, "timestamp")


def create_roster_table(base: DataFrame, path: str) -> None:
    """Write a roster load as the current roster: one row per (user_id, center_id)."""
    publish(base.sparkSession, {"roster": _current(base)}, path)


def merge_roster_increment(spark: SparkSession, increment: DataFrame, path: str) -> None:
    """Merge a roster load: new keys are inserted, a key's row is replaced by a newer one.

    A load touches users of nearly every school, so the merged roster is written whole, once, as
    a version of its own that then becomes the current one. Readers keep the version they have;
    older versions can be deleted when nobody reads them.
    """
    publish(spark, {"roster": _current(read_roster_table(spark, path).unionByName(typed(increment, USERS)))}, path)


def read_roster_table(spark: SparkSession, path: str) -> DataFrame:
    """The current roster table, in the roster's column order and types."""
    return typed(published(spark, path)["roster"], USERS)
