"""Typed names and the names within two edits, against comparing all pairs."""

from __future__ import annotations

import random

from schoolpulse.plans.names import similar_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(4)
    starts = ["River", "Aé", "", "x", "abab", "aaaaaaaa", "學校", "St. Mary's & Co", "Ab", "abc"]
    names = [s + e for s in starts for e in ("", " ", " School", " Public School", "b", "ababab", " School 12", " School 13")]

    def wrong(name):
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "a", "é", "Z"]) + name[at + pick.randrange(2) :]
        return name

    listed = [(pick.choice(["one", "two"]), n) for n in names + names[:9]] + [(None, "x"), ("one", None)]
    typed = [(pick.choice(["one", "two", "ONE"]), wrong(n)) for n in names * 3] + [(None, "x"), ("two", None)]
    frames = [spark.createDataFrame(rows, "owner string, name string") for rows in (typed, listed)]
    want = {
        (owner, t, n, edits(t.rstrip(" ").lower(), n.rstrip(" ").lower()))
        for owner, t in typed
        for other, n in listed
        if owner and owner == other and t is not None and n is not None
    }
    want = {row for row in want if row[3] <= 2}
    got = [tuple(r) for r in similar_names(*frames, "owner", "name").collect()]
    assert len(want) > 200 and set(got) == want and len(got) == len(want)
