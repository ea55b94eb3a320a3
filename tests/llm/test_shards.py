"""Sharding by virtual slots."""

import random
from collections import Counter

from tablesmith.llm import shards
from tests.llm.test_operators import odd_docs

assert odd_docs


def sizes(rows):
    total = Counter()
    for r in rows:
        total[r.shard] += len((r.text or "").encode()) + 1
    return total


def test_a_new_shard_takes_slots_only_into_itself():
    rng = random.Random(4)
    loads = {s: int(rng.lognormvariate(6, 1)) for s in range(4000)}
    eight = shards.edited_map(loads, 8)
    nine = shards.edited_map(loads, 9, eight)
    assert set(eight) == set(nine) == set(range(shards.SLOTS))
    moved = {s for s in eight if eight[s] != nine[s]}
    for place, n in ((eight, 8), (nine, 9)):
        total = Counter()
        for s, shard in place.items():
            total[shard] += loads.get(s, 0)
        assert len(total) == n and max(total.values()) - min(total.values()) <= 0.001 * sum(loads.values()) / n
    assert sum(loads.get(s, 0) for s in moved) <= 1.05 * sum(loads.values()) / 9
    assert not {s for s, shard in shards.edited_map(loads, 5, eight).items() if eight[s] < 5 and shard >= 5}


def test_every_record_is_written_to_one_place(spark, odd_docs, scratch):
    docs = odd_docs.withColumnRenamed("group", "shard")
    shards.write_shards(docs, scratch, 3)
    got = shards.read_shards(spark, scratch)
    assert got.select("doc_id", "text", "lang").exceptAll(odd_docs.select("doc_id", "text", "lang")).isEmpty()
    rows = got.collect()
    assert len(rows) == odd_docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.place for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_shards_grow_by_a_new_version_of_the_map(spark, scratch):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "x" * rng.randint(0, 400)) for i in range(3000)], "doc_id long, text string")
    shards.write_shards(docs, scratch, 4)
    total = sizes(shards.read_shards(spark, scratch).collect())
    assert max(total.values()) - min(total.values()) <= 20
    first = {r.slot: r.shard for r in shards.read_map(spark, f"{scratch}/map").collect()}
    second = shards.rebalance(docs, f"{scratch}/map", 5).collect()
    assert {r.version for r in second} == {2}
    assert sum(first[r.slot] != r.shard for r in second) < 0.4 * len(first)


def test_an_empty_table_has_no_records(spark, scratch):
    shards.write_shards(spark.createDataFrame([], "doc_id long, text string, n int"), scratch, 2)
    assert shards.read_map(spark, f"{scratch}/map").count() == shards.SLOTS
