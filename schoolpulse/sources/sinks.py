"""Writing reports out: JSON Lines and CSV exports, and reading them back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_dates(df: DataFrame) -> DataFrame:
    """Date columns as ``YYYY-MM-DD`` text (null stays null), other columns unchanged."""
    return df.select(
        [
            F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def json_records(df: DataFrame, name: str = "record") -> DataFrame:
    """Each row as the text of one JSON object (keys in column order, nulls kept, dates as text)."""
    texted = with_text_dates(df)
    return texted.select(F.to_json(F.struct(*texted.columns), {"ignoreNullFields": "false"}).alias(name))


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON Lines), keys in column order, nulls kept as
    ``null``, dates as text. A rerun replaces the previous export."""
    with_text_dates(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """The exported records, one text line per row, in column ``record``."""
    return spark.read.text(path).withColumnRenamed("value", "record")


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, every field quoted, quotes doubled and null as an
    empty field. A rerun replaces the previous export."""
    (
        with_text_dates(df)
        .write.mode("overwrite")
        .options(header=True, quoteAll=True, quote='"', escape='"', nullValue="", emptyValue="")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """An export written by :func:`export_csv`, every field as text."""
    return spark.read.options(header=True, quote='"', escape='"', multiLine=True).csv(path)


@contextmanager
def open_partition_files(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Partitioned writes in this block put each row straight into the open file of its partition.

    Spark otherwise sorts all rows of a task by partition first, and spills those that don't fit
    into memory. A task that meets more than ``most`` partitions sorts only the rows that are left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
