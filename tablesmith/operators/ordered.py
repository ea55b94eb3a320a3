"""Scans in a global order without a single-partition window.

``prior_max`` gives, for every row, the largest value over all rows strictly
earlier in a total order. Rows are split into range buckets of the leading
order column (bounds from an approximate quantile pass), scanned with a
window inside each bucket, and completed with the running maximum of the
bucket maxima, a table with one row per bucket that is broadcast back.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def prior_max(
    df: DataFrame,
    value: str,
    order: list[str],
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` = max(``value``) over rows strictly before each row in ``order``.

    ``order[0]`` must be a timestamp or a number and the full order must be
    total; the first row gets null.
    """
    lead = order[0]
    lead_num = F.col(lead).cast("timestamp")
    numeric = (
        F.unix_micros(lead_num).cast("double")
        if dict(df.dtypes)[lead].startswith("timestamp")
        else F.col(lead).cast("double")
    )
    staged = df.withColumn("_lead", numeric)
    n = buckets or _bucket_count(df)
    probs = [i / n for i in range(1, n)]
    bounds: list[float] = []
    if probs:
        row = staged.agg(F.percentile_approx("_lead", probs, 10000).alias("q")).collect()[0]
        bounds = sorted({float(b) for b in (row["q"] or []) if b is not None})
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket").transform(staged)
    else:
        bucketed = staged.withColumn("_bucket", F.lit(0.0))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_local", F.max(value).over(inside))
    maxima = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    joined = bucketed.join(F.broadcast(carried), "_bucket", "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_lead", "_bucket", "_local", "_carry"
    )


def numbered(df: DataFrame, key: str, order: list[str], span: Column, out: str) -> DataFrame:
    """Add ``out``: the row's place in its ``key`` by ``order``, from 0 without gaps.

    ``span`` must not fall as the first order column rises, such as its hour. Each task sorts the rows of one span, so a key with very
    many rows is shared out; the counts of earlier spans are added afterwards.
    """
    rows = df.withColumn("_span", span)
    sizes = rows.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, "_span", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_span").orderBy(*order)) - 1
    placed = rows.withColumn("_inside", inside).join(sizes, [key, "_span"])
    return placed.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(out))
