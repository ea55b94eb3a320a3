"""Usable embedding vectors as bytes, for numpy in tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str, *more: str) -> DataFrame:
    """Rows (key, vector, size, ...): vectors as little-endian doubles, without null, zero or empty ones, those with null or
    non-finite components, and rows whose key is null."""
    whole = F.col(vector).cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(key).alias("key"), whole.alias("vector"), *more)
    rows = rows.filter(F.col("key").isNotNull() & F.col("vector").isNotNull()).filter(~bad & F.exists(whole, lambda x: x != 0))
    schema = ", ".join(["key long", "vector binary", "size int", *(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in more)])

    def packed(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy().astype("<f8") + 0.0, lists.offsets.to_numpy()
            out = pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            sizes = pa.array(np.diff(ends).astype(np.int32))
            yield pa.record_batch([batch.column(0).cast(pa.int64()), out, sizes, *batch.columns[2:]], ["key", "vector", "size", *more])

    return rows.mapInArrow(packed, schema)


def matrix(vectors):
    """Vectors of one size as the rows of a matrix of doubles."""
    import numpy as np

    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def units(vectors):
    """The same, scaled to length 1; very large and small ones without overflow."""
    import numpy as np

    rows = matrix(vectors)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
