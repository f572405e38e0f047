"""Handing data over and deleting it on request: each reseller's own data set, and erased users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.sources.schemas import SCHEMAS
from schoolpulse.sources.sinks import open_partition_files
from schoolpulse.sources.tables import Tables, read_table, table_location
from schoolpulse.workspace import file_system, new_folder

#: Tables that name users.
PERSONAL = {"users": "roster_rows", "roster_changes": "history_rows"}


def links_to_resellers(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """(reseller_id, link) for the links ``center_id`` and ``region_name``, stored under ``folder``.

    Stored links have a known size, so Spark broadcasts them where they fit instead of moving
    the rows of large tables to them.
    """
    spark, stored = tables.users.sparkSession, {}
    for link in ("center_id", "region_name"):
        pairs = tables.users.where(f"region_id is not null and {link} is not null").select(F.col("region_id").alias("reseller_id"), link).distinct()
        pairs.write.parquet(f"{folder}/{link}")
        stored[link] = spark.read.schema(pairs.schema).parquet(f"{folder}/{link}")
    return stored


def reseller_rows(tables: Tables, name: str, links: dict[str, DataFrame]) -> DataFrame:
    """Rows of a table with the ``reseller_id`` that they belong to, once for each such reseller.

    The roster's rows belong to their own reseller, other rows to those that list their school,
    or in tables without school ids their reseller name. Null matches nothing. ``links`` are
    those of :func:`links_to_resellers`.
    """
    rows, owned = tables.table(name), tables.users.where("region_id is not null")
    if name == "users":
        return owned.withColumn("reseller_id", F.col("region_id"))
    link = "center_id" if "center_id" in rows.columns else "region_name"
    # The links are distinct, so a school with many users doesn't multiply its rows.
    return rows.join(links[link], link).select(*rows.columns, "reseller_id")


def export_by_reseller(tables: Tables, folder: str) -> DataFrame:
    """Write every reseller's rows of every table to ``<table>.parquet/reseller_id=<id>`` under ``folder``.

    A rerun replaces the earlier data sets. Returns (region_id, table_name, row_count) for each
    reseller and table, counted from the written files, 0 if the reseller has no rows there.
    """
    spark, counts = tables.users.sparkSession, []
    links = links_to_resellers(tables, new_folder(spark, "reseller-links"))
    for name in SCHEMAS:
        path = table_location(folder, name)
        rows = reseller_rows(tables, name, links)
        with open_partition_files(spark):
            rows.hint("rebalance", "reseller_id").write.mode("overwrite").partitionBy("reseller_id").parquet(path)
        written = spark.read.schema(rows.schema).parquet(path).groupBy("reseller_id").count()
        counts.append(written.select("reseller_id", F.lit(name).alias("table_name"), "count"))
    everyone = tables.users.where("region_id is not null").select(F.col("region_id").alias("reseller_id")).distinct()
    every = everyone.withColumn("table_name", F.explode(F.array(*map(F.lit, SCHEMAS))))
    found = every.join(reduce(DataFrame.union, counts), ["reseller_id", "table_name"], "left")
    return found.select(F.col("reseller_id").alias("region_id"), "table_name", F.coalesce("count", F.lit(0).cast("long")).alias("row_count"))


def erase_users(spark: SparkSession, tables: Tables, requests: DataFrame, folder: str) -> DataFrame:
    """Write the roster and its history without the rows of users who asked to be erased.

    ``requests`` has a column ``user_id``; ``folder`` gets the tables ``users`` and
    ``roster_changes``, replacing those of an earlier request, so that no older version of them
    stays. All other rows are kept as they are, those without a user id too.

    Returns one row for each requested user: (user_id, roster_rows, history_rows), with the rows
    erased from either table. Pass the tables of ``folder`` itself to go on from an earlier
    request; asking again then erases 0 rows and changes nothing.
    """
    asked = requests.select(F.col("user_id").cast("long")).where("user_id is not null").distinct()
    erased = []
    for name, column in PERSONAL.items():
        rows = tables.table(name)
        gone = rows.join(asked, "user_id", "left_semi").groupBy("user_id").count()
        erased.append(gone.select("user_id", *[F.col("count") if c == column else F.lit(0).alias(c) for c in PERSONAL.values()]).toDF("user_id", *PERSONAL.values()))
    zero = asked.select("user_id", *[F.lit(0).cast("long").alias(c) for c in PERSONAL.values()])
    confirmed = reduce(DataFrame.union, erased, zero).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in PERSONAL.values()])
    # Both are read before anything is replaced, as the tables may be those of ``folder``. The
    # copies made for that go again, or a later request would leave its users' rows in them.
    record, aside = new_folder(spark, "erased-users"), new_folder(spark, "kept-rows")
    confirmed.write.parquet(record)
    for name in PERSONAL:
        tables.table(name).join(asked, "user_id", "left_anti").select(SCHEMAS[name].names).write.parquet(table_location(aside, name))
    for name in PERSONAL:
        read_table(spark, aside, name).write.mode("overwrite").parquet(table_location(folder, name))
    path, files = file_system(spark, aside)
    files.delete(path, True)
    return spark.read.schema(confirmed.schema).parquet(record)
