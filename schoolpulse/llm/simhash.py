"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.components import smallest_reachable
from schoolpulse.llm.rows import bounded_groups, flat_map, written

BITS = 64
#: Fingerprints compared in one task; a larger bucket is dealt out over pairs of its parts.
BUCKET_PART = 20_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased; words are split at ASCII white space. Every shingle, repeats
    included, is hashed with XXH64 (seed 42), and a bit is set if it is set in over half
    of the hashes. A text with fewer words than a shingle is one shingle; a text without
    words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())],
        dtype="<u8",
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, print) for each document; ``print`` holds the 64 bits as a signed long."""
    return flat_map(
        docs.select(doc_id, text),
        lambda: lambda key, value: [(key, _signed(fingerprint(value, shingle)))],
        "doc_id long, print long",
    )


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """Masks of all ``blocks - max_distance`` of ``blocks`` blocks of the 64 bits.

    Two fingerprints that differ in at most ``max_distance`` bits differ in at most as many
    blocks, so they agree on all bits of at least one mask.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ones = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [_signed(sum(kept)) for kept in combinations(ones, blocks - max_distance)]


def _stars(prints: list[int], nodes: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Each node of a bucket with the smallest node it reaches inside the bucket.

    Fingerprints already reached are never compared with each other again, so a bucket of
    near copies takes about one pass over its members instead of one for each pair.
    """
    rest_prints, rest_nodes = np.array(prints, np.int64).view(np.uint64), np.array(nodes, np.int64)
    made = []
    while len(rest_prints) > 1:
        reached, waiting = [int(rest_nodes[0])], [rest_prints[0]]
        rest_prints, rest_nodes = rest_prints[1:], rest_nodes[1:]
        while waiting and len(rest_prints):
            near = np.bitwise_count(rest_prints ^ waiting.pop()) <= max_distance
            if near.any():
                reached += rest_nodes[near].tolist()
                waiting += list(rest_prints[near])
                rest_prints, rest_nodes = rest_prints[~near], rest_nodes[~near]
        first = min(reached)
        made += [(node, first) for node in reached if node != first]
    return made


def near_links(groups: DataFrame, max_distance: int = 4, blocks: int = 6, part: int = BUCKET_PART) -> DataFrame:
    """Links (node, link) that join all fingerprints within ``max_distance`` bits.

    ``groups`` has one row (print, node) for each distinct fingerprint. Fingerprints that
    share a combination of blocks meet in a bucket, where the Hamming distance decides.
    A bucket of more than ``part`` fingerprints is dealt out so that each pair of its
    parts meets in a task of its own: tasks stay bounded and no pair is left out. More
    ``blocks`` give smaller buckets and more rows; a corpus of billions wants 7 or 8.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(block_masks(blocks, max_distance))])
    keyed = groups.select("print", "node", F.explode(masks).alias("mask")).select(
        "print", "node", F.col("mask.i").alias("i"), F.col("print").bitwiseAND(F.col("mask.m")).alias("bits")
    )
    buckets = bounded_groups(keyed, ["i", "bits"], part, spread="print")
    return flat_map(
        buckets.select("members.print", "members.node"),
        lambda: lambda prints, nodes: _stars(prints, nodes, max_distance),
        "node long, link long",
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    blocks: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(doc_id, print, component_id) for each document.

    Documents link if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included. Equal fingerprints collapse to one before any comparison. Documents with
    null or empty text share fingerprint 0 and link like any other; repeated rows stay
    repeated; a row without an id gets the group of the others with its fingerprint, or
    null; other columns are ignored; no rows give no rows.
    """
    prints = written(spark, fingerprints(docs, shingle, doc_id, text), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    found = smallest_reachable(spark, near_links(groups.where("node is not null"), max_distance, blocks))
    labels = groups.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    labels = written(spark, labels, "labels")  # a table of its own lets Spark split a common fingerprint in the join
    return prints.join(labels, "print").select("doc_id", "print", "component_id")
