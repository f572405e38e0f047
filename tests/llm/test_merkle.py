"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from schoolpulse.llm.merkle import prove, row_digest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root over ``nodes`` and each node's siblings from the bottom up."""
    above, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 16], own[i : i + 16]) for i in range(0, len(nodes), 16)]
        for run, members in runs:
            for at, leaves in enumerate(members):
                for leaf in leaves:
                    above[leaf].append((run[:at], run[at + 1 :]))
        nodes, own = [digest(*run) for run, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0], above


def brute_force(rows):
    """rows: (source, id, leaf, copy)."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[1:] for r in rows if r[0] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for s in sources}
    climbed = {s: climb([leaf for _, leaf, _ in own]) for s, own in trees.items()}
    root, tops = climb([climbed[s][0] for s in sources])
    for s, top in zip(sources, tops):
        for (key, leaf, copy), way in zip(trees[s], climbed[s][1]):
            folded = copy
            for left, right in way + top:
                folded = digest(*left, folded, *right)
            yield key, leaf, climbed[s][0], root, "".join(h for left, right in way + top for h in left + right), folded, folded == root


CASES = {
    "more than one lane": [("a", i) for i in range(5000)] + [("b", 1)],
    "several levels": [("b", i) for i in range(300)] + [("é", i) for i in range(17)] + [("z", 1), (None, 4), (None, None), ("b", 5), ("", 2)],
    "many sources of one row": [(f"s{i}", i) for i in range(40)],
    "one source": [(None, i) for i in range(20)],
    "one row": [("a", 1)],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_equals_a_tree_built_in_python(spark, case):
    rows = [(s, i, digest(str(s), str(i)), digest(str(s), str(i), "changed" if (i or 0) % 5 == 0 else "")) for s, i in CASES[case]]
    frame = spark.createDataFrame(rows, "source string, id long, leaf string, copy string").repartition(4)
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    got = [tuple(r) for r in prove(spark, frame, "source", "id", "leaf", "copy").collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows) if rows else [], key=str)
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == before


def test_row_digest(spark):
    rows = [(1, "", None), (None, "Größe", "2:x"), (-20, "a", "b")]
    frame = spark.createDataFrame(rows, "n long, a string, b string")
    assert [r[0] for r in frame.coalesce(1).select(row_digest("n", "a", "b")).collect()] == [digest(*map(field, r)) for r in rows]
