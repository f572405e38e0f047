"""Repeats and near duplicates against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from schoolpulse.llm import passages, simhash, substrings
from schoolpulse.llm.components import smallest_reachable
from schoolpulse.llm.rows import bounded_groups
from schoolpulse.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, print string, whole int"


def made_up_texts(seed: int = 3) -> list[str | None]:
    pick = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    shared = [" ".join(pick.choices(words, k=60)) for _ in range(3)]
    texts: list[str | None] = [None, "", " \n", "one", "Ha " * 300]
    for i in range(40):
        own = " ".join(pick.choices(words, k=pick.randrange(5, 90)))
        cut = shared[i % 3][pick.randrange(0, 60) :]
        texts.append(f"{own} {cut} {own}" if i % 4 == 0 else f"{own} {cut}" if i % 2 else own)
    return [*texts, texts[5], texts[5], texts[6]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(made_up_texts())], DOCS)


def covered_by_repeats(rows: list, width: int) -> list[np.ndarray]:
    counts = Counter(tuple(row[i : i + width]) for row in rows for i in range(len(row) - width + 1))
    out = []
    for row in rows:
        gone = np.zeros(len(row), bool)
        for i in range(len(row) - width + 1):
            if counts[tuple(row[i : i + width])] > 1:
                gone[i : i + width] = True
        out.append(gone)
    return out


def test_suffix_array_equals_sorting():
    for seed in range(400):
        pick = random.Random(seed)
        text = [pick.randint(1, pick.choice((1, 2, 9))) for _ in range(pick.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("part", [5_000, 3])
def test_repeated_bytes_are_removed(spark, docs, monkeypatch, part):
    monkeypatch.setattr("schoolpulse.llm.repeats.GROUP_PART", part)
    raw = [(t or "").encode() for t in made_up_texts()]
    want = covered_by_repeats(raw, 80)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark, docs, width=80, core=20).collect()}
    assert len(got) == len(raw)
    for i, (text, gone) in enumerate(zip(raw, want)):
        assert got[i].n_bytes == len(text)
        assert bytes(got[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(e - s for s, e in got[i].spans) == gone.sum()


def test_repeated_words_are_removed(spark, docs):
    words = [(t or "").encode().split() for t in made_up_texts()]
    want = covered_by_repeats(words, 12)
    got = {r.doc_id: r for r in substrings.remove_repeated_words(spark, docs, width=12, core=4).collect()}
    for i, (own, gone) in enumerate(zip(words, want)):
        assert (got[i].n_words, got[i].n_removed) == (len(own), gone.sum())
        assert got[i].kept.encode() == b" ".join(w for w, out in zip(own, gone) if not out)


def slow_fingerprint(text: str | None, shingle: int = 4) -> int:
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("part", [20_000, 2])
def test_near_duplicates_equal_all_pairs(spark, part, monkeypatch):
    texts = made_up_texts()
    texts += [f"{t} more" for t in texts[5:] if t and len(t) > 300]
    rows = spark.createDataFrame([(i + 1, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    prints = {i + 1: slow_fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 8:
                component[a] = component[b] = min(component[a], component[b])
    monkeypatch.setattr(simhash.near_links, "__defaults__", (4, 6, part))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, rows, max_distance=8, blocks=10).collect()}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == component


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    got = dict(smallest_reachable(spark, spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}, 9: 8}


def test_a_hot_group_is_spread_over_tasks(spark):
    rows = spark.range(6_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id AS value")
    # Without these, Spark may spare so small a table the shuffle, or read it in one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        groups = bounded_groups(rows, ["key"], 300, "value").select(F.size("members").alias("size"), F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(groups) == 55 and max(g.size for g in groups) < 800 and len({g.task for g in groups}) > 3


def test_rows_without_an_id(spark):
    text = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(None, text, "", 1), (None, text, "", 1), (3, text, "", 1), (3, text, "", 1), (4, "x", "", 1), (None, "y", "", 1)], DOCS)
    removed = {(r.doc_id, r.n_words): r.n_removed for r in substrings.remove_repeated_words(spark, rows).collect()}
    assert removed == {(None, 100): 100, (3, 100): 100, (4, 1): 0, (None, 1): 0}
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(spark, rows).collect())
    assert found == [(0, 0), (0, 3), (0, 3), (3, 3), (3, 3), (4, 4)]


def test_missing_and_shared_ids_equal_brute_force(spark):
    texts = made_up_texts(8)
    rows = spark.createDataFrame([((None, 0, 1, i)[i % 4], t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    raw, words = [(t or "").encode() for t in texts], [(t or "").encode().split() for t in texts]
    want = Counter(np.frombuffer(t, np.uint8)[~gone].tobytes() for t, gone in zip(raw, covered_by_repeats(raw, 80)))
    assert Counter(bytes(r.kept) for r in passages.remove_repeated_passages(spark, rows, width=80, core=20).collect()) == want
    want = Counter(b" ".join(w for w, out in zip(own, gone) if not out) for own, gone in zip(words, covered_by_repeats(words, 12)))
    assert Counter(r.kept.encode() for r in substrings.remove_repeated_words(spark, rows, width=12, core=4).collect()) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(spark, none).count() == 0
    assert passages.remove_repeated_passages(spark, none).count() == 0
    assert substrings.remove_repeated_words(spark, none).count() == 0
