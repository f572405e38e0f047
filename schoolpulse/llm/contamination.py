"""Find benchmark texts in documents by a prefix-filtered set join.

A document can hold a window of a benchmark item only if it holds each of its words, so it
is enough to look for the rarest one. Each hit fixes where the window would have to stand;
bounds of the document drop impossible places, and the words there decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.rows import text_key, written

WINDOW_WORDS = 13
#: Tables of up to this many values are broadcast; larger ones are joined by a shuffle.
BROADCAST_VALUES = 500_000
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of letters, digits and any non-ASCII characters, A-Z lower-cased; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, _NO_WORD), "")


def _small(frame: DataFrame, values: Column) -> DataFrame:
    """Broadcast a stored table if the ``values`` of its rows add up to few."""
    return F.broadcast(frame) if (frame.agg(F.sum(values)).first()[0] or 0) <= BROADCAST_VALUES else frame


def item_windows(items: DataFrame, width: int, item_id: str, text: str) -> DataFrame:
    """(window, items): each distinct window's words, and the ids (as text) of its items.

    An item of fewer words than ``width`` is one window; one without words has none.
    """
    own = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    each = own.select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, width))).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items"))


def benchmark_hits(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for each document.

    ``n_hit`` counts the document's words inside any occurrence of a window of ``width``
    consecutive item words; ``items`` lists the ids (as text, sorted) of the items whose
    windows occur. Documents with null or empty text have no words and no hits, as has
    every document if there are no items. Repeated rows each get the full result, as do rows
    without an id or with another row's id. Other columns of either table are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_key(doc_id, text).alias("key"), words(F.col(text)).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    windows = written(spark, item_windows(items, width, item_id, item_text), "windows")

    vocabulary = written(spark, windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    frequency = texts.select(F.explode("words").alias("word")).join(_small(vocabulary, F.lit(1)), "word").groupBy("word").count()
    frequency = written(spark, frequency, "word-counts")  # a table of its own lets Spark split a common word in the join
    # A window's rarest word; a window with a word that no document has can't occur.
    ranked = windows.select("window", "items", F.explode("window").alias("word")).join(frequency, "word", "left")
    prefix = ranked.groupBy("window", "items").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word")).alias("rarest"))
    tokens = written(
        spark,
        prefix.where("rarest.n > 0").select(
            F.col("rarest.word").alias("word"),
            (F.array_position("window", F.col("rarest.word")) - 1).cast("int").alias("offset"),
            "window",
            "items",
        ),
        "prefix-tokens",
    )

    places = (
        texts.select("key", "n_words", F.posexplode("words").alias("at", "word"))
        .join(_small(tokens, F.size("window") + F.size("items")), "word")
        .withColumn("start", F.col("at") - F.col("offset"))
        .where((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words")))
        .select("key", F.struct("start", "window", "items").alias("place"))
    )
    suspects = written(spark, places.groupBy("key").agg(F.collect_set("place").alias("places")), "suspects")

    found = F.filter("places", lambda p: F.slice("words", p.start + 1, F.size(p.window)) == p.window)
    covered = F.transform("found", lambda p: F.sequence(p.start, p.start + F.size(p.window) - 1))
    checked = (
        texts.join(suspects, "key", "left")
        .select("doc_id", "n_words", F.coalesce(found, F.array()).alias("found"))
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda p: p["items"])))).alias("items"),
        )
    )
    return checked
