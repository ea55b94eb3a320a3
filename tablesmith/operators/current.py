"""Current state per key: keep the latest record of each key.

``latest`` aggregates ``max(struct(order..., values...))`` per key. The
aggregate runs partially on every executor before the shuffle, so a key that
holds a large share of all rows still sends one row per task, not all its
rows, to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    values: list[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Order columns must be non-null for a deterministic pick. ``count_as``
    adds the number of rows of the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in (values or df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    aggs = [F.max(packed).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_w")[f"o{i}"].alias(c) for i, c in enumerate(order)],
            *[F.col("_w")[c].alias(c) for c in values]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
