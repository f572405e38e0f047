"""Remove long repeated word sequences by relative Lempel-Ziv parsing."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from schoolpulse.llm.repeats import ROW, covered, keyed_texts, repeated_windows
from schoolpulse.llm.rows import flat_map

WIDTH, CORE = 35, 8


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def parse_blocks(members: list[tuple[int, bytes, int]], width: int = WIDTH) -> list[list[tuple[int, int]]]:
    """Repeated windows in each of the differing blocks around one core.

    All blocks are the reference, indexed by the words of each window. A block is parsed
    greedily: the longest factor known from the first other place with the same window is
    taken whole. A factor says nothing about windows that reach over its end, so parsing
    goes on from the first of those, and a window found nowhere else is passed over.
    """
    texts = [block.split(b" ") for _, block, _ in members]
    index: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
    for i, words in enumerate(texts):
        for at in range(len(words) - width + 1):
            places = index.setdefault(tuple(words[at : at + width]), [])
            if len(places) < 2:  # one of two places is another one
                places.append((i, at))
    results = []
    for i, (words, (_, _, copies)) in enumerate(zip(texts, members)):
        own: list[tuple[int, int]] = [(0, len(words) - width)] if copies > 1 else []
        at = len(words) if copies > 1 else 0
        while at <= len(words) - width:
            source = next((place for place in index[tuple(words[at : at + width])] if place != (i, at)), None)
            if source is None:
                at += 1
                continue
            other, there = texts[source[0]], source[1]
            size = width
            while at + size < len(words) and there + size < len(other) and words[at + size] == other[there + size]:
                size += 1
            own.append((at, at + size - width))
            at += size - width + 1
        results.append(own)
    return results


def _hashes(text: str) -> np.ndarray:
    words = _words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _cutter(text: str):
    words = _words(text)
    return lambda start, end: b" ".join(words[start:end])


def remove_repeated_words(
    spark: SparkSession, docs: DataFrame, width: int = WIDTH, core: int = CORE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each document.

    Removes every word covered by ``width`` consecutive words that also start anywhere else in
    the corpus, the same document included. Windows are judged on the input and never cross
    documents. Words are split at ASCII white space; ``kept`` holds the others, joined by
    single spaces. Null and empty texts have no words. Every row is a document: repeated
    rows are copies of each other, and rows without an id or with another row's id are treated
    like any other.
    """
    texts = keyed_texts(docs, doc_id, text)
    runs = repeated_windows(spark, texts, width, core, _hashes, _cutter, lambda members: parse_blocks(members, width))

    def prepare():
        def remove(key, value, own):
            words = _words(value)
            gone = covered(len(words), own or [], width)
            left = b" ".join(w for w, out in zip(words, gone.tolist()) if not out) if own else b" ".join(words)
            return [(key, len(words), int(gone.sum()), left.decode("utf-8", "surrogatepass"))]

        return remove

    return flat_map(
        texts.join(runs, ROW, "left").select("doc_id", "text", "runs"), prepare, "doc_id long, n_words long, n_removed long, kept string"
    )
