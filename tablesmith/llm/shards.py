"""Shards of nearly equal size, by a fixed number of virtual slots.

Every record hashes to one of a few thousand slots. A stored map says which shard holds each slot, and every change of the map is a new
version. To rebalance, or to add a shard, slots are moved in the map, so only their records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import shared_dir

SLOTS = 4096


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from its key and text: records that share a key are spread, equal records are not."""
    return F.pmod(F.xxhash64(key, text), F.lit(slots)).cast("int")


def bytes_of(text: Column) -> Column:
    """What a record counts for: the bytes of its text, none for null, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def edited_map(loads: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """The shard of every slot so that shards 0 to ``shards`` - 1 get nearly equal parts of ``loads``, the bytes of each slot.

    Slots stay where ``current`` has them as far as possible: those without a shard go to the emptiest one, largest first, and then slots
    move from the fullest shard to the emptiest while that brings the two closer.
    """
    place = {s: c for s, c in (current or {}).items() if c < shards}
    held, total = [[] for _ in range(shards)], [0] * shards
    for slot, shard in place.items():
        held[shard].append(slot)
        total[shard] += loads.get(slot, 0)
    queue = [(n, i) for i, n in enumerate(total)]
    heapq.heapify(queue)
    for slot in sorted(set(range(slots)) - set(place), key=lambda s: (-loads.get(s, 0), s)):
        n, shard = heapq.heappop(queue)
        held[shard].append(slot)
        total[shard] = n + loads.get(slot, 0)
        heapq.heappush(queue, (total[shard], shard))
    while True:
        low, high = min(range(shards), key=total.__getitem__), max(range(shards), key=total.__getitem__)
        gap = total[high] - total[low]
        fitting = [s for s in held[high] if 0 < loads.get(s, 0) < gap]
        if not fitting:
            return {slot: shard for shard, own in enumerate(held) for slot in own}
        slot = min(fitting, key=lambda s: (abs(2 * loads[s] - gap), s))
        held[high].remove(slot)
        held[low].append(slot)
        total[high] -= loads[slot]
        total[low] += loads[slot]


def read_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the map at ``path``: rows (slot, shard, version); None if there is none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        return None
    rows = spark.read.parquet(path)
    return rows.filter(F.col("version") == rows.agg(F.max("version")).first()[0])


def rebalance(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fit the slot map at ``path`` to the records of ``docs`` and to ``shards`` shards, as a new version of it, which is returned."""
    spark = docs.sparkSession
    last = read_map(spark, path)
    rows = last.collect() if last is not None else []
    loads = docs.groupBy(slot_of(F.col(key), F.col(text)).alias("slot")).agg(F.sum(bytes_of(F.col(text))).alias("bytes"))
    place = edited_map({r.slot: r.bytes for r in loads.collect()}, shards, {r.slot: r.shard for r in rows})
    version = rows[0].version + 1 if rows else 1
    found = spark.createDataFrame(sorted(place.items()), "slot int, shard int").withColumn("version", F.lit(version))
    found.coalesce(1).write.mode("append").parquet(path)
    return read_map(spark, path)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the records of ``docs`` to new folders ``path``/records/shard=0, 1, ... by the slot map at ``path``/map, made or edited first.

    Shards get nearly equal numbers of bytes, as far as single slots allow. All columns are kept, but for those named like the ones added:
    slot, part, place and shard. Null keys and texts hash like any value. A shard is written by several tasks, and none gets all copies of a record.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("slot", "part", "place", "shard")
    found = rebalance(docs, f"{path}/map", shards, key, text).select("slot", "shard")
    rows = docs.withColumn("slot", slot_of(F.col(key), F.col(text))).join(F.broadcast(found), "slot")
    rows = rows.withColumn("part", F.xxhash64(F.monotonically_increasing_id()))
    rows = rows.repartitionByRange("shard", "part").sortWithinPartitions("shard", "part")
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").partitionBy("shard").parquet(f"{path}/records")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The records of ``write_shards`` with ``shard`` and ``place``, which counts the records of each shard from 0 without gaps."""
    rows = spark.read.parquet(f"{path}/records")
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("shard", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(parts), ["shard", "part"]).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift", "slot")
