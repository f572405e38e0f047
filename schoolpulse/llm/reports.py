"""Corpus reports: each applies one operator to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm import alignment, contamination, language, licenses, merkle, passages, personal, pieces, quality, shards, simhash, substrings, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group.

    Fingerprints are of 4-word shingles and link at 4 or fewer differing bits.
    """
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, with a quarter of them held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.predict_language(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document, and whether it is fit for training."""
    return quality.quality_rules(_table(spark, folder, "documents")).drop("ratio", "bad_share")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, and spans written as kind:start:end.

    ``base_sha256`` is the hash of the fixed patterns' spans; ``spans`` also has the model's.
    """
    docs = _table(spark, folder, "documents")
    found = personal.personal_data(docs, personal.train(docs))

    def shown(spans):
        kinds = F.array(*map(F.lit, personal.KINDS))
        keyed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s.kind), s.start, s.end, s.kind.alias("kind")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal.KINDS), F.sha2(shown(F.col("base")), 256).alias("base_sha256"), shown(F.concat("base", "more")).alias("spans")
    )


URL_RULES = (
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the address rules or the words in its address."""
    pages = _table(spark, folder, "pages")
    return urls.judge_urls(pages, URL_RULES, urls.train(pages, URL_RULES))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words stand in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that is too much."""
    found = contamination.benchmark_hits(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without byte strings that stand elsewhere too."""
    found = passages.remove_repeated_passages(spark, _table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without word sequences that stand elsewhere too."""
    found = substrings.remove_repeated_words(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's vocabulary piece ids, their number and hash, and the round trip."""
    found = pieces.encode(_table(spark, folder, "documents"), pieces.load())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "restored", "ids")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies stand side by side in each document.

    The files are those of the folder named by TOKENIZER_DIR.
    """
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", pieces.MODEL_FILE))
    found = alignment.align(spark, _table(spark, folder, "documents"), byte_file, piece_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


SHARDS = 24


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; every shard holds the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.interleave(sizes, SHARDS, "source", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof against the corpus's root digest, tried on a copy.

    In the copies of a fifth of the documents the letters A-Z of the text are lower-cased.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf, copy = merkle.row_digest(*fields, "text"), merkle.row_digest(*fields, F.when(changed, lowered).otherwise(F.col("text")))
    rows = _table(spark, folder, "documents").select("source", "doc_id", leaf.alias("leaf"), copy.alias("copy"))
    found = merkle.prove(spark, rows, "source", "doc_id", "leaf", "copy")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
