"""Detectability of injected anomalies.

``robust_scores`` scores each value by the modified z-score of its logarithm
within its group: 0.6745 * (ln v - median) / MAD, where MAD is the median
absolute deviation from the median (Iglewicz and Hoaglin). Multiplicative
anomalies shift ln v by a constant, so the log scale suits them. Medians come
from ``percentile_approx`` aggregates per group, attached to the rows as one row
per group: a group holding a large share of all rows is partially aggregated on
every executor and never gathered into one task, as a window over the group
would be.

``detection_report`` compares the flags of a threshold with the true hits:
hits, flags, true flags, precision and recall, for all hits and for each
direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .attach import attach

MEDIAN_ACCURACY = 10000
CONSISTENCY = 0.6745
THRESHOLD = 3.5
REPORT_SCHEMA = (
    "kind string, rows long, scored long, hits long, flagged long, true_flags long, "
    "precision double, recall double"
)


def robust_scores(df: DataFrame, value: str, group: str, out: str = "score") -> DataFrame:
    """Add ``out``: the modified z-score of ln(value) within ``group``.

    Values that are null or not positive get a null score; so do all values
    of a group whose MAD is zero or unknown.
    """
    staged = df.withColumn("_y", F.when(F.col(value) > 0, F.log(F.col(value))))
    med = staged.groupBy(group).agg(F.percentile_approx("_y", 0.5, MEDIAN_ACCURACY).alias("_med"))
    with_med = attach(staged, med, group)
    with_med = with_med.withColumn("_dev", F.abs(F.col("_y") - F.col("_med")))
    mad = with_med.groupBy(group).agg(F.percentile_approx("_dev", 0.5, MEDIAN_ACCURACY).alias("_mad"))
    scored = attach(with_med, mad, group)
    score = F.when(
        F.col("_mad") > 0, F.lit(CONSISTENCY) * (F.col("_y") - F.col("_med")) / F.col("_mad")
    )
    return scored.withColumn(out, score).drop("_y", "_med", "_dev", "_mad")


def detection_report(
    df: DataFrame, hit: Column, up: Column, score: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Rows ``all``, ``spike`` and ``dip`` of :data:`REPORT_SCHEMA`.

    ``hit`` marks true anomalies and ``up`` their direction (value raised);
    a row is flagged when ``|score| > threshold``, as a spike when the score
    is above it and as a dip when below its negative.
    """
    t = F.lit(float(threshold))
    hit = F.coalesce(hit, F.lit(False))
    up = F.coalesce(up, F.lit(False))
    kinds = {
        "all": (hit, F.coalesce(F.abs(score) > t, F.lit(False))),
        "spike": (hit & up, F.coalesce(score > t, F.lit(False))),
        "dip": (hit & ~up, F.coalesce(score < -t, F.lit(False))),
    }
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(score).alias("scored")]
    for k, (truth, flag) in kinds.items():
        aggs += [
            F.count_if(truth).alias(f"{k}_hits"),
            F.count_if(flag).alias(f"{k}_flagged"),
            F.count_if(truth & flag).alias(f"{k}_true"),
        ]
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(k).alias("kind"),
            F.col("rows").cast("long").alias("rows"),
            F.col("scored").cast("long").alias("scored"),
            F.col(f"{k}_hits").cast("long").alias("hits"),
            F.col(f"{k}_flagged").cast("long").alias("flagged"),
            F.col(f"{k}_true").cast("long").alias("true_flags"),
            F.try_divide(F.col(f"{k}_true").cast("double"), F.col(f"{k}_flagged")).alias("precision"),
            F.try_divide(F.col(f"{k}_true").cast("double"), F.col(f"{k}_hits")).alias("recall"),
        )
        for k in kinds
    ]
    return totals.select(F.inline(F.array(*rows)))
