"""Token ids of a corpus in ORC files that can be read in parallel and searched by document.

ORC packs integers by run-length encoding, keeps statistics per stripe and row group, and here a Bloom filter
on the document id, so a lookup reads only the stripes and row groups that may hold the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.tokens import encoded


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every text, with ``end_id`` after each, to new ORC files at ``path`` in ascending key order.

    ``tokenizer`` is the JSON definition for the ``tokenizers`` library. Null keys come first; rows with equal keys stand
    together in the order of their texts' hashes; a null text has only the end id. Each row holds key, part (the number of
    its file in key order), place (ids before it in that file) and ids.
    """
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, part int, place long, ids array<int>"

    def rows_of(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        place, part = 0, TaskContext.get().partitionId()
        for rows, ids, ends in encoded(batches, tokenizer, end_id):
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
            places = pa.array(place + ends[:-1], pa.int64())
            yield pa.record_batch([rows.column(0), pa.array(np.full(len(rows), part, np.int32)), places, lists], [key, "part", "place", "ids"])
            place += int(ends[-1])

    order = [F.col(key), F.xxhash64(text)]
    rows = docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(rows_of, schema)
    options = {"orc.bloom.filter.columns": key, "orc.create.index": "true", "orc.row.index.stride": "1000", "compression": "zstd"}
    rows.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files`` with ``start``, the number of ids of all documents before each."""
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("place")).drop("part", "place", "before")


def checksums(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """``rows`` with ``n_tokens`` and ``crc32`` (of the ids as little-endian unsigned 32-bit integers) in place of the ids."""
    kept = [f for f in rows.schema if f.name != ids]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_tokens long, crc32 long"

    def summed(batches):
        from zlib import crc32

        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column(len(kept))
            values, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch(
                [*batch.columns[: len(kept)], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                [*(f.name for f in kept), "n_tokens", "crc32"],
            )

    return rows.select(*[f"`{f.name}`" for f in kept], ids).mapInArrow(summed, schema)
