"""Remove long repeated byte strings, found with suffix arrays."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from schoolpulse.llm.repeats import ROW, covered, keyed_texts, repeated_windows
from schoolpulse.llm.rows import flat_map
from schoolpulse.llm.suffixes import suffix_array

WIDTH, CORE = 400, 100
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two strings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _reach(parts: list[bytes]) -> list[int]:
    """How far each string agrees with the one among the others that it agrees with longest."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    reach = [0] * len(parts)
    for a, b in zip(order, order[1:]):
        common = _common(parts[a], parts[b])
        reach[a], reach[b] = max(reach[a], common), max(reach[b], common)
    return reach


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same windows in as few (first, last) runs as possible."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def compare_blocks(members: list[tuple[int, bytes, int]], width: int = WIDTH, core: int = CORE) -> list[list[tuple[int, int]]]:
    """Repeated windows in each of the differing blocks around one core.

    Ends of a block on which no other block agrees are cut off first. A suffix array over
    what remains, with the core as a single symbol, brings equal windows next to each other.
    """
    results: list[list[tuple[int, int]]] = [[(0, len(block) - width)] if copies > 1 else [] for _, block, copies in members]
    before = _reach([block[:lead][::-1] for lead, block, _ in members])
    after = _reach([block[lead + core :] for lead, block, _ in members])
    owners: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    for i, (lead, block, _) in enumerate(members):
        if before[i] + core + after[i] >= width:
            owners[before[i], block[lead - before[i] : lead + core + after[i]]].append(i)

    text: list[int] = []
    windows: list[tuple[int, tuple[int, bytes], int]] = []  # place in ``text``, piece, offset in it
    for piece, own in owners.items():
        lead, block = piece
        if len(own) > 1:
            for i in own:
                start = members[i][0] - lead
                results[i].append((start, start + len(block) - width))
        if len(owners) > 1:
            windows += [(len(text) + offset, piece, offset) for offset in range(min(lead, len(block) - width) + 1)]
            text += [*(b + 1 for b in block[:lead]), 257, *(b + 1 for b in block[lead + core :]), 258]
    if windows and any(len(own) == 1 and members[own[0]][2] == 1 for own in owners.values()):
        at = {place: (piece, offset) for place, piece, offset in windows}
        sorted_windows = [at[place] for place in suffix_array(text) if place in at]
        for a, b in zip(sorted_windows, sorted_windows[1:]):
            if a[0][1][a[1] : a[1] + width] == b[0][1][b[1] : b[1] + width]:
                for (lead, block), offset in (a, b):
                    for i in owners[lead, block]:
                        start = members[i][0] - lead + offset
                        if not results[i] or results[i][-1] != (start, start):
                            results[i].append((start, start))
    return [_merged(own) for own in results]


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, width: int = WIDTH, core: int = CORE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each document.

    Removes every byte covered by a ``width``-byte string that also starts anywhere else in
    the corpus, the same document included. Strings are judged on the input and never cross
    documents. ``spans`` are the maximal removed runs as (start, end) bytes, ``kept`` is what
    remains, which may cut a character in two. Null and empty texts have no bytes. Every row is
    a document: repeated rows are copies of each other, and rows without an id or with
    another row's id are treated like any other.
    """
    texts = keyed_texts(docs, doc_id, text)
    runs = repeated_windows(
        spark,
        texts,
        width,
        core,
        symbols=lambda value: _BYTES[np.frombuffer(value.encode("utf-8", "surrogatepass"), np.uint8)],
        cut=lambda value: (lambda raw: lambda start, end: raw[start:end])(value.encode("utf-8", "surrogatepass")),
        decide=lambda members: compare_blocks(members, width, core),
    )

    def prepare():
        def remove(key, value, own):
            raw = (value or "").encode("utf-8", "surrogatepass")
            if not own:
                return [(key, len(raw), [], raw)]
            gone = covered(len(raw), own, width)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
            return [(key, len(raw), [tuple(e) for e in edges], np.frombuffer(raw, np.uint8)[~gone].tobytes())]

        return remove

    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return flat_map(texts.join(runs, ROW, "left").select("doc_id", "text", "runs"), prepare, schema)
