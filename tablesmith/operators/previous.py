"""The row before each row of its key, also where one key holds a large share of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str], span: Column, out: str = "previous") -> DataFrame:
    """``df`` with ``out``: a struct of ``order`` and ``values`` of the row before it with the same ``keys``, null for the first one.

    ``span`` must not fall as the first order column rises, such as its hour. Rows are compared within a span by a window, and the last
    row of each span is handed to the next span of its key. So a key with very many rows is shared out by span. Nulls in keys are equal.
    """
    packed = F.struct(*order, *values)
    rows = df.withColumn("_span", span)
    inside = Window.partitionBy(*keys, "_span").orderBy(*order)
    ends = rows.groupBy(*keys, "_span").agg(F.max(packed).alias("_last"))
    ends = ends.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_span"))).drop("_last")
    ends = ends.where("_carried IS NOT NULL").toDF(*[f"_k{i}" for i in range(len(keys))], "_at", "_carried")
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)), F.col("_span") == F.col("_at"))
    rows = rows.withColumn("_inside", F.lag(packed).over(inside)).join(ends, same, "left")
    return rows.select(*df.columns, F.coalesce("_inside", "_carried").alias(out))
