"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.tokens import encoded
from tablesmith.session import job_dir, shared_dir

#: Pieces that one task packs together in the first round.
GROUP = 20_000
#: Groups whose open sequences meet in the next round.
FAN = 16


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (row, key, piece, start, length, ids): every text's ids and ``end_id``, cut only where longer than ``size``.

    Pieces have ``size`` ids, but for the first, which takes the rest. ``start`` counts the document's ids before the
    piece, ``ids`` are little-endian unsigned 32-bit integers, ``row`` is a number of its own for every piece. A null text
    counts as empty. The pieces are written once, to the shared folder, so no text is tokenized twice.
    """
    schema = f"row long, `{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length int, ids binary"

    def cut(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for rows, ids, ends in encoded(batches, tokenizer, end_id):
            n = np.diff(ends)
            pieces, first = -(-n // size), (n - 1) % size + 1
            of = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.where(piece > 0, first[of] + (piece - 1) * size, 0)
            cuts = np.append(ends[of] + start, ends[-1]).astype(np.int32) * 4
            parts = pa.BinaryArray.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
            numbers = pa.array(row + np.arange(len(of)), pa.int64())
            row += len(of)
            yield pa.record_batch(
                [numbers, rows.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(np.diff(cuts) // 4, pa.int32()), parts],
                ["row", key, "piece", "start", "length", "ids"],
            )

    path = f"{job_dir(docs.sparkSession, 'pieces')}/table"
    docs.select(key, text).mapInArrow(cut, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def best_fit(lengths, size: int):
    """For items in order of falling length: the index of each one's bin, its offset there and the bins' final fill.

    An item goes to the fullest bin that still takes it, else to a new one.
    """
    rooms: list[list[int]] = [[] for _ in range(size + 1)]
    some, fill, bins, offsets = 0, [], [], []
    for x in lengths:
        if at := some >> x:
            room = x + (at & -at).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            b, room = len(fill), size
            fill.append(0)
        bins.append(b)
        offsets.append(fill[b])
        fill[b] += x
        if left := room - x:
            rooms[left].append(b)
            some |= 1 << left
    return bins, offsets, fill


def pack(items: DataFrame, size: int) -> DataFrame:
    """Rows (row, sequence_id, offset) that place ``items`` (row, length) in few sequences of at most ``size`` without gaps.

    Groups of items are packed apart. Sequences that could still take one of another group, or go into one, meet those of
    other groups as items of the next round, until one group is left. In a packed group no two sequences fit together, so at most one is
    half empty; the next round therefore needs no more than ``FAN`` sequences of each fill from a group, and gets
    no others. Every round is checkpointed.
    """
    shared_dir(items.sparkSession)

    def fit(key, rows):
        import pandas as pd

        rows = rows.sort_values(["length", "row"], ascending=[False, True])
        bins, offsets, fill = best_fit(rows.length.tolist(), size)
        names: list[int] = []
        for b, row in zip(bins, rows.row.tolist()):
            if b == len(names):
                names.append(row)
        same, opened = [0] * (size + 1), []
        for n in fill:
            same[n] += 1
            opened.append(n < size and same[n] <= FAN)
        return pd.DataFrame(
            {"row": rows.row, "bin": [names[b] for b in bins], "offset": offsets, "fill": [fill[b] for b in bins], "open": [opened[b] for b in bins], "bucket": key[0]}
        )

    schema = "row long, bin long, offset int, fill int, open boolean, bucket long"
    short = items.filter(F.col("length") < size).select("row", "length")
    groups = max(1, -(-short.count() // GROUP))
    packed = short.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("bucket")).applyInPandas(fit, schema).checkpoint()
    placed = packed.select("row", F.col("bin").alias("sequence_id"), "offset")
    while groups > 1:
        groups = -(-groups // FAN)
        again = packed.filter("open AND offset = 0").select(F.col("bin").alias("row"), F.col("fill").alias("length"), F.floor(F.col("bucket") / FAN).alias("bucket"))
        packed = again.groupBy("bucket").applyInPandas(fit, schema).checkpoint()
        moved = packed.filter("offset > 0").select(F.col("row").alias("sequence_id"), F.col("bin").alias("to"), F.col("offset").alias("by"))
        placed = placed.join(moved, "sequence_id", "left").select(
            "row", F.coalesce("to", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset")
        )
    full = items.filter(F.col("length") >= size).select("row", F.col("row").alias("sequence_id"), F.lit(0).alias("offset"))
    return placed.union(full)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of ``tokenized_pieces`` with ``sequence_id`` and ``offset``: a sequence is its pieces' ids by offset.

    Rows that repeat are packed each for itself; an empty table gives no pieces.
    """
    pieces = tokenized_pieces(docs, tokenizer, end_id, size, key, text)
    return pieces.join(pack(pieces, size), "row").drop("row")
