"""From raw documents to token ids for training a language model.

``STAGES`` lists the steps in order. Each takes the session, the documents left by the step
before and the folder of tables, and returns a DataFrame; all but the last return documents
with the columns they came with. :func:`run` stores each step's result as Parquet and goes on
from there, so a lost executor or a restart costs one step at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import contamination, language, personal, pieces, simhash
from schoolpulse.llm.reports import contaminated
from schoolpulse.llm.rows import edit_batches, text_key, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify the language of each document; drop those in none of the languages in ``lang``.

    The languages, and how like one another their texts are, are learned from the labelled
    documents; if there are none, only documents without letters go.
    """
    model = language.train(docs)

    def prepare():
        alphabet = language.Alphabet()

        def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
            known = model.familiar([alphabet.grams(text) for text in batch.column("text").to_pylist()])
            return batch.filter(pa.array(known, pa.bool_()))

        return kept

    return edit_batches(docs, prepare)


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text): documents with a key of their own, also where ids are missing or shared."""
    return docs.select(text_key("doc_id", "text").alias("key"), "doc_id", "text")


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` semi- or anti-joined to the one column of ``keys``."""
    return docs.join(keys, text_key(docs["doc_id"], docs["text"]) == keys[keys.columns[0]], how)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so of texts that share an id, or have none, only those
    go that are near duplicates of one that stays. Of equal rows one stays.
    """
    own = _keyed(docs)
    groups = simhash.near_duplicates(spark, own, doc_id="key").select("doc_id", "component_id").distinct()
    ids = own.groupBy("key").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("copies"))
    known = written(spark, groups.join(ids, groups["doc_id"] == ids["key"]).select("key", "own_id", "copies", "component_id"), "near-duplicates")
    first = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "key", "copies")).alias("first")
    kept = written(spark, known.groupBy("component_id").agg(first).select("component_id", "first.key", "first.copies"), "kept-documents")
    others = known.join(kept.select("component_id", F.col("key").alias("kept")), "component_id").where("key != kept").select("key")
    repeated = kept.where("copies > 1").select("key")
    once = _matching(docs, written(spark, others.union(repeated), "dropped-documents"), "left_anti")
    return once.union(_matching(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = contamination.benchmark_hits(spark, _keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="key")
    return _matching(docs, found.where(contaminated()).select("doc_id"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the new text."""
    model = personal.train(docs)

    def prepare():
        def edited(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [personal.masked(text, model) for text in batch.column("text").to_pylist()]
            new = {"text": texts, "n_chars": [None if text is None else len(text) for text in texts]}
            columns = [pa.array(new[f.name], f.type) if f.name in new else column for f, column in zip(batch.schema, batch.columns)]
            return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return edited

    return edit_batches(docs, prepare)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary piece ids of each document: (doc_id, ids, restored)."""
    return pieces.encode(docs, pieces.load())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
