"""Sharding: equal counts, gapless slots and the same mixture in every shard."""

from __future__ import annotations

from collections import Counter

from schoolpulse.llm.shards import interleave, write_shards


def made(spark, rows):
    return spark.createDataFrame(rows, "id long, origin string, slot string, `a.b` string")


def test_every_shard_has_the_mixture(spark):
    # One source has half of all rows, one a single row, one is null; some rows repeat.
    sizes = {"big": 500, "mid": 299, None: 150, "small": 50, "one": 1}
    rows = [(i, source, "own", "x") for source, n in sizes.items() for i in range(n)]
    found = interleave(made(spark, rows).repartition(5), 7, "origin", ["id"], seed=3)
    assert found.columns == ["id", "origin", "a.b", "shard", "slot"]
    got = found.collect()
    assert Counter((r.id, r.origin) for r in got) == Counter((i, s) for i, s, *_ in rows)
    by_shard = Counter(r.shard for r in got)
    assert sorted(by_shard) == list(range(7)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in by_shard.items() for k in range(n)}
    for (_, source), n in Counter((r.shard, r.origin) for r in got).items():
        assert abs(n - sizes[source] / 7) <= 2
    # The order within a source is shuffled, and decided by the seed alone.
    assert [r.id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.origin == "big"] != list(range(500))
    again = interleave(made(spark, rows[::-1]).repartition(3), 7, "origin", ["id"], seed=3)
    assert set(again.collect()) == set(got)
    assert set(interleave(made(spark, rows), 7, "origin", ["id"], seed=4).collect()) != set(got)


def test_few_rows_repeated_rows_and_none(spark):
    rows = [(None, None, None, None)] * 3 + [(1, "a", None, None)] * 2
    got = interleave(made(spark, rows), 24, "origin", ["id"]).collect()
    assert len(got) == 5 and {r.slot for r in got} == {0} and len({r.shard for r in got}) == 5
    assert interleave(made(spark, []), 24, "origin", ["id"]).count() == 0


def test_written_shards_keep_their_order(spark, tmp_path):
    found = interleave(made(spark, [(i, f"s{i % 3}", None, None) for i in range(100)]), 4, "origin", ["id"])
    write_shards(found, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out" / "shard=2"))
    assert [r.slot for r in back.coalesce(1).collect()] == list(range(25))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100
