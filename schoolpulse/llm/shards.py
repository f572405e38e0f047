"""Split a corpus into shards that all hold the same mixture of sources.

The rows of each source are shuffled and ranked; a row's rank as a fraction of its source says
how far through the source it stands. Sorted by that fraction the sources interleave in
proportion, so that any stretch of the order holds the whole table's mixture, and cutting the
order into equal stretches gives the shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.keys import join_on_keys
from schoolpulse.operators.ordering import with_position


def interleave(rows: DataFrame, shards: int, source: str, identity: Sequence[str], seed: int = 0) -> DataFrame:
    """``rows`` with the columns ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shards differ by one row at most, and so do, nearly, each source's rows in them. ``identity``
    names columns that tell rows apart: together with ``seed`` they alone decide the shuffle, so
    that a rerun gives the same shards. Rows that are equal in them may swap places.

    A null source is a source of its own. Repeated rows are all kept. Columns of the input named
    ``shard`` or ``slot`` are replaced; other names can't clash. An empty table gives no rows.
    Texts needn't be passed: shard the ids, then join. Every ranking is a range-partitioned sort,
    so a source of any size is spread over all tasks.
    """
    ids = [F.col(f"row.{c}") for c in identity]
    own = rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), *identity).alias("shuffled"))
    ranked = with_position(own, ["source", "shuffled", *ids], "rank")
    sources = ranked.groupBy("source").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
    # The middle of the row's share of its source: between 0 and 1, and never both ends.
    through = (F.col("rank") - F.col("first") + 0.5) / F.col("n")
    placed = join_on_keys(ranked, sources, ["source"]).select("row", "source", "shuffled", through.alias("through"))
    total, cut = F.lit(ranked.count()), F.lit(shards)
    at = F.col("position") - 1
    cuts = with_position(placed, ["through", "source", "shuffled", *ids]).withColumn("shard", F.floor(at * cut / total).cast("int"))
    # The first place of a shard is its share of all rows, rounded up.
    slot = at - F.ceil(F.col("shard").cast("long") * total / cut)
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return cuts.select(*kept, "shard", slot.cast("long").alias("slot"))


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write sharded rows to one folder for each shard, ``shard=<n>``, in files ordered by slot."""
    dealt = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(folder)
