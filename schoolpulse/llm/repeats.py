"""Where a corpus repeats itself: candidate search for exact repeats of a fixed length.

Every window of ``width`` symbols has an anchor, the place in it where a hash of ``core``
symbols is smallest. The choice depends on the window's content alone, so equal windows have
equal anchors at equal offsets, and neighbouring windows mostly share one. A stretch of
windows with one anchor is a block; blocks whose cores stand nowhere else can't repeat, and
blocks that are equal from end to end repeat entirely. Only blocks that share a core but
differ somewhere need a closer look, in groups by core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.rows import bounded_groups, flat_map, map_columns, text_key, written

#: Symbols hashed at a time, and different blocks of one core compared in one task.
SYMBOLS_AT_ONCE, GROUP_PART = 1 << 19, 5_000
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)

Symbols = Callable[[str], np.ndarray]
#: Gets (lead, block, copies) of the blocks of one core, returns for each block the
#: repeated windows as (first, last) offsets from the block's start.
Decide = Callable[[list[tuple[int, bytes, int]]], Iterable[list[tuple[int, int]]]]


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_UP = _powers(_BASE, SYMBOLS_AT_ONCE + 4096)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SYMBOLS_AT_ONCE + 4096)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sums(symbols: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch follows by one subtraction."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _UP[: len(symbols)], out=sums[1:])
    return sums


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from minima within fixed rows."""
    whole = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    whole[: len(values)] = values
    rows = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def blocks(symbols: np.ndarray, width: int, core: int) -> tuple[np.ndarray, ...]:
    """(first, windows, lead, key, whole) of the blocks of a text, as arrays.

    A block's windows start at ``first`` and the next ``windows`` - 1 symbols; its anchor is
    ``lead`` symbols after ``first``. ``key`` is the hash of the core, ``whole`` that of all
    symbols of the block.
    """
    found = []
    for base in range(0, len(symbols) - width + 1, SYMBOLS_AT_ONCE):
        part = symbols[base : base + SYMBOLS_AT_ONCE + width - 1]
        sums = _sums(part)
        cores = _mixed((sums[core:] - sums[:-core]) * _DOWN[: len(part) - core + 1])
        least = _sliding_minimum((cores & ~_PLACE) | np.arange(len(cores), dtype=np.uint64), width - core + 1)
        anchor = (least & _PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        end = np.append(first[1:], len(anchor)) + width - 1
        other = _sums(_mixed(part))
        whole = _mixed((other[end] - other[first]) * _DOWN[first] + (end - first).astype(np.uint64))
        anchor = anchor[first]
        found.append((first + base, end - first - width + 1, anchor - first, cores[anchor].view(np.int64), whole.view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


#: What tells the rows of :func:`keyed_texts` apart. A hash alone would meet another sooner or later.
ROW = ["id", "twin"]


def keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text, id, twin): documents with a key for each row that is never null."""
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return own.withColumns({"id": F.coalesce("doc_id", F.lit(0).cast("long")), "twin": text_key("doc_id", "text")})


def repeated_windows(
    spark: SparkSession,
    texts: DataFrame,
    width: int,
    core: int,
    symbols: Symbols,
    cut: Callable[[str], Callable[[int, int], bytes]],
    decide: Decide,
) -> DataFrame:
    """(id, twin, runs): for each document with repeats, the windows that also start elsewhere.

    ``texts`` comes from :func:`keyed_texts`. ``symbols`` turns a text into an array of
    64-bit symbols, ``cut`` into a function that returns the bytes of a block by its first
    and last symbol, and ``decide`` compares the differing blocks of one core. ``runs`` holds
    (first, last) window starts.
    """

    def prepare():
        def found(ids, twins, values):
            rows = [blocks(symbols(value or ""), width, core) for value in values]
            sizes = [len(row[0]) for row in rows]
            owners = (np.repeat(np.array(keys, np.int64), sizes) for keys in (ids, twins))
            return *owners, *(np.concatenate(column) for column in zip(*rows))

        return found

    schema = "id long, twin long, first int, windows int, lead int, key long, whole long"
    every = written(spark, map_columns(texts.select(*ROW, "text"), prepare, schema), "blocks")
    keys = every.groupBy("key").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).where("n > 1").drop("n")
    # A table of its own lets Spark split the rows of a hot core in the join.
    shared = written(spark, every.join(written(spark, keys, "shared-cores"), "key"), "shared-blocks")

    # One block stands for all its copies.
    differing = shared.where("differ")
    distinct = differing.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*ROW, "first", "windows", "lead")).alias("at"))
    wanted = distinct.groupBy("at.id", "at.twin").agg(F.collect_list(F.struct("key", "whole", "copies", "at.first", "at.windows", "at.lead")).alias("wanted"))

    def prepare_blocks():
        def found(value, rows):
            block = cut(value)
            return [(r["key"], r["whole"], r["copies"], r["lead"], block(r["first"], r["first"] + r["windows"] + width - 1)) for r in rows]

        return found

    cuts = flat_map(
        texts.join(wanted, ROW).select("text", "wanted"),
        prepare_blocks,
        "key long, whole long, copies long, lead int, block binary",
    )

    def prepare_groups():
        def found(key, members):
            runs = decide([(m["lead"], m["block"], m["copies"]) for m in members])
            return [(key, m["whole"], first, last) for m, own in zip(members, runs) for first, last in own]

        return found

    compared = flat_map(bounded_groups(cuts, ["key"], GROUP_PART, spread="whole"), prepare_groups, "key long, whole long, from int, to int")
    partly = differing.join(compared, ["key", "whole"]).select(*ROW, (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    wholly = shared.where("not differ").select(*ROW, "first", (F.col("first") + F.col("windows") - 1).alias("last"))
    return wholly.union(partly).groupBy(*ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def covered(n: int, runs: list, width: int) -> np.ndarray:
    """Which of ``n`` symbols stand in a window that starts in one of ``runs``."""
    edges = np.zeros(n + 1, np.int32)
    if runs:
        first, last = np.array([(r["first"], r["last"]) for r in runs]).T
        np.add.at(edges, first, 1)
        np.add.at(edges, last + width, -1)
    return np.cumsum(edges[:-1]) > 0
