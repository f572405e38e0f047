"""Run Python functions over a DataFrame in small Arrow batches, and keep results as tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolpulse.workspace import new_folder

#: Rows turned into Python objects at a time, so that long texts don't pile up in a worker.
ROWS_AT_ONCE = 128


def map_columns(frame: DataFrame, prepare: Callable[[], Callable[..., Sequence]], schema: str) -> DataFrame:
    """The rows that a function makes of each small batch of ``frame``.

    ``prepare`` runs once in each task (to load a model, say) and returns the function,
    which gets each column as a list and returns the output columns, as lists or arrays.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                made = function(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))
                if len(made) and len(made[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(made, out)], schema=out)

    return frame.mapInArrow(run, schema)


def map_batches(frame: DataFrame, prepare: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As :func:`map_columns`, with a function that returns output rows as tuples."""

    def prepare_columns():
        function = prepare()
        return lambda *columns: list(zip(*function(*columns)))

    return map_columns(frame, prepare_columns, schema)


def flat_map(frame: DataFrame, prepare: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As :func:`map_batches`, with a function that gets the column values of one row."""

    def prepare_batch():
        function = prepare()
        return lambda *columns: (row for values in zip(*columns) for row in function(*values))

    return map_batches(frame, prepare_batch, schema)


def edit_batches(frame: DataFrame, prepare: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """``frame`` with each small batch replaced by what a function makes of it.

    The function may drop rows and change values but keeps the columns, so this works for
    any further columns, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield function(batch.slice(start, ROWS_AT_ONCE))

    return frame.mapInArrow(run, frame.schema)


def text_key(doc_id: Column | str, text: Column | str) -> Column:
    """Tells a document's row from others, also where ids are missing or used twice.

    Rows that are equal in both columns are copies of one another and share it.
    """
    return F.xxhash64(doc_id, text)


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a Parquet table in the shared folder.

    Later steps read the table instead of computing it again, also after the loss of an
    executor, and Spark knows its true size when it plans joins.
    """
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def even_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by a hash of ``key``.

    Used only to fit models; what is then decided covers every row.
    """
    share = min(1.0, rows / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < int(share * 1_000_000) + 1)


def bounded_groups(members: DataFrame, keys: list[str], part: int, spread: str) -> DataFrame:
    """Rows that share ``keys`` brought together, in groups of bounded size.

    Returns one row for each group of two or more, with the other columns as an array of
    structs, ``members``. A group of more than ``part`` rows is cut into parts by a hash of
    the column ``spread``, and every two parts get a row of their own: all pairs of members
    still meet somewhere, and no task has to hold more than about two parts.
    """
    spark = members.sparkSession
    members = written(spark, members, "members")
    # Counted into a table of its own, so that Spark can split the rows of a hot group in the join.
    shared = written(spark, members.groupBy(*keys).count().where("count > 1"), "shared-keys")
    rest = F.collect_list(F.struct(*[c for c in members.columns if c not in keys])).alias("members")
    whole = members.join(shared.where(F.col("count") <= part).select(*keys), keys).groupBy(*keys).agg(rest)
    parts = F.ceil(F.col("count") / part).cast("int")
    pairs = (
        members.join(shared.where(F.col("count") > part), keys)
        .withColumn("own", F.pmod(F.xxhash64(spread), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        # Else the parts of a group would stay in the task that the join brought it to.
        .repartition(*keys, "low", "high")
        .groupBy(*keys, "low", "high")
        .agg(rest)
    )
    return whole.union(pairs.select(*keys, "members"))
