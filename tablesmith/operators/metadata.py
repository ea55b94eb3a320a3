"""Metadata of real tables and synthetic tables generated from it.

``fit`` summarizes a table: moments and bounds of each numeric column and the
weight of each label of each categorical column. ``synthesize`` generates
rows from that summary: numeric columns from a fitted family (optionally
correlated through a Gaussian copula), categorical columns by label weights.

Label weights stay a DataFrame. A label is drawn by a range join: each label
owns an interval of [0, 1) of width equal to its weight, intervals are cut
into fixed buckets, and a row's uniform draw is matched to the interval
holding it with an equi-join on the bucket. No label list passes through the
driver, however many labels a column has.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import Draws
from . import profile

META_SCHEMA = (
    "column string, kind string, label string, count long, nulls long, mean double, "
    "stddev double, min double, max double, weight double"
)
LABEL_BUCKETS = 4096
# With up to this many buckets, so at most half as many labels, intervals are sent to all tasks and rows stay where they are.
SENT_BUCKETS = 16384
# Labels are laid out on [0, 1) in (hash group, label) order. The number of
# groups is fixed, not taken from the cluster, so that the same seed draws
# the same labels anywhere.
LABEL_GROUPS = 64


def fit(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per numeric column and one per (categorical column, label)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    for j, c in enumerate(categorical):
        aggs.append(F.count(F.col(c)).alias(f"k{j}"))
    totals = df.agg(*aggs)
    num_rows = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"), F.lit("numeric").alias("kind"),
                        F.lit(None).cast("string").alias("label"),
                        F.col(f"n{i}").cast("long").alias("count"),
                        (F.col("_rows") - F.col(f"n{i}")).cast("long").alias("nulls"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                        F.lit(None).cast("double").alias("weight"),
                    )
                    for i, c in enumerate(numeric)
                ]
            )
        )
    )
    if not categorical:
        return num_rows
    per_column = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"k{j}").alias("present"),
                             (F.col("_rows") - F.col(f"k{j}")).alias("nulls"))
                    for j, c in enumerate(categorical)
                ]
            )
        )
    )
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in categorical]))
    ).where(F.col("label").isNotNull())
    counts = stacked.groupBy("column", "label").agg(F.count(F.lit(1)).alias("count"))
    cat_rows = counts.join(F.broadcast(per_column), "column").select(
        "column", F.lit("categorical").alias("kind"), "label",
        F.col("count").cast("long").alias("count"), F.col("nulls").cast("long").alias("nulls"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "stddev", "min", "max")],
        (F.col("count") / F.col("present")).alias("weight"),
    )
    return num_rows.unionByName(cat_rows)


def complete_correlations(df: DataFrame, numeric: list[str]) -> np.ndarray:
    """Pearson correlation matrix over rows complete in every numeric column."""
    complete = df
    for c in numeric:
        complete = complete.where(F.col(c).isNotNull())
    k = len(numeric)
    aggs = []
    for i in range(k):
        for j in range(i + 1, k):
            aggs.append(profile.pearson(F.col(numeric[i]).cast("double"), F.col(numeric[j]).cast("double")).alias(f"r{i}_{j}"))
    mat = np.eye(k)
    if aggs:
        row = complete.agg(*aggs).collect()[0]
        for i in range(k):
            for j in range(i + 1, k):
                v = row[f"r{i}_{j}"]
                mat[i, j] = mat[j, i] = 0.0 if v is None else float(v)
    return mat


def nearest_correlation(mat: np.ndarray, floor: float = 1e-6) -> np.ndarray:
    """Clip negative eigenvalues and rescale to a unit diagonal."""
    vals, vecs = np.linalg.eigh((mat + mat.T) / 2.0)
    fixed = vecs @ np.diag(np.maximum(vals, floor)) @ vecs.T
    d = np.sqrt(np.diag(fixed))
    return fixed / np.outer(d, d)


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function (Abramowitz and Stegun 26.2.17, error < 7.5e-8)."""
    p, b1, b2, b3, b4, b5 = 0.2316419, 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
    az = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * az)
    poly = t * (F.lit(b1) + t * (F.lit(b2) + t * (F.lit(b3) + t * (F.lit(b4) + t * F.lit(b5)))))
    upper = F.lit(1.0 / math.sqrt(2.0 * math.pi)) * F.exp(-az * az / 2.0) * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


@dataclass(frozen=True)
class Marginal:
    """A fitted numeric family: normal (mean, sd), lognormal (log mean, log sd) or uniform (min, max)."""

    family: str
    p1: float
    p2: float

    def column(self, z: Column) -> Column:
        if self.family == "normal":
            return F.lit(self.p1) + F.lit(self.p2) * z
        if self.family == "lognormal":
            return F.exp(F.lit(self.p1) + F.lit(self.p2) * z)
        if self.family == "uniform":
            return F.lit(self.p1) + F.lit(self.p2 - self.p1) * normal_cdf(z)
        raise ValueError(f"unknown family {self.family!r}")

    def transform(self, z: np.ndarray) -> np.ndarray:
        if self.family == "normal":
            return self.p1 + self.p2 * z
        if self.family == "lognormal":
            return np.exp(self.p1 + self.p2 * z)
        erf = np.vectorize(math.erf)
        return self.p1 + (self.p2 - self.p1) * 0.5 * (1.0 + erf(z / math.sqrt(2.0)))


_NODES, _WEIGHTS = np.polynomial.hermite_e.hermegauss(48)
_WEIGHTS = _WEIGHTS / _WEIGHTS.sum()


def output_correlation(a: Marginal, b: Marginal, rho: float) -> float:
    """Pearson correlation of a(X), b(Y) for standard normals X, Y with correlation rho."""
    x = _NODES[:, None]
    y = rho * _NODES[:, None] + math.sqrt(max(0.0, 1.0 - rho * rho)) * _NODES[None, :]
    w = _WEIGHTS[:, None] * _WEIGHTS[None, :]
    fa = a.transform(np.broadcast_to(x, y.shape))
    fb = b.transform(y)
    ma, mb = (w * fa).sum(), (w * fb).sum()
    cov = (w * (fa - ma) * (fb - mb)).sum()
    va, vb = (w * (fa - ma) ** 2).sum(), (w * (fb - mb) ** 2).sum()
    return float(cov / math.sqrt(va * vb)) if va > 0 and vb > 0 else 0.0


def latent_correlation(a: Marginal, b: Marginal, target: float) -> tuple[float, float]:
    """The latent normal correlation giving ``target`` between the two marginals, and the
    correlation it reaches (the nearest reachable value when the target is out of range)."""
    lo_val, hi_val = output_correlation(a, b, -1.0 + 1e-9), output_correlation(a, b, 1.0 - 1e-9)
    if target >= hi_val:
        return 1.0 - 1e-9, hi_val
    if target <= lo_val:
        return -1.0 + 1e-9, lo_val
    lo, hi = -1.0 + 1e-9, 1.0 - 1e-9
    for _ in range(80):
        mid = (lo + hi) / 2.0
        if output_correlation(a, b, mid) < target:
            lo = mid
        else:
            hi = mid
    rho = (lo + hi) / 2.0
    return rho, output_correlation(a, b, rho)


def step_correlation(
    counts: np.ndarray, upto: np.ndarray, means: np.ndarray, sizes: np.ndarray, mean: float, spread: float
) -> float:
    """The correlation of two normal draws, one turned into ``counts`` by their cumulative shares ``upto``, the other into a normal
    column, at which count and column are correlated as in the real table.

    ``means`` are the column's means over the ``sizes`` rows of each count, ``mean`` and ``spread`` those of all its rows.
    """
    share = np.diff(upto, prepend=0.0)
    deviation = math.sqrt(max(0.0, (share * counts**2).sum() - (share * counts).sum() ** 2))
    if not deviation or not spread:
        return 0.0
    kept = sizes > 0
    weight = sizes[kept] / sizes[kept].sum()
    real = (weight * (counts[kept] - (weight * counts[kept]).sum()) * (means[kept] - mean)).sum() / (deviation * spread)
    height = np.array([0.0, *[NormalDist().pdf(NormalDist().inv_cdf(p)) if 0 < p < 1 else 0.0 for p in upto]])
    reach = (counts * (height[:-1] - height[1:])).sum() / deviation
    return float(np.clip(real / reach, -1, 1))


def label_intervals(labels: DataFrame, groups: int = LABEL_GROUPS) -> DataFrame:
    """``label``, ``lo``, ``hi``: consecutive intervals of [0, 1), each as wide as
    the label's share of the total positive weight.

    The running sum is computed per hash group of labels, in parallel, and
    offset by the totals of the earlier groups (one row per group). A label's
    lower bound is the same double as its predecessor's upper bound, the first
    is 0 and the last is exactly 1, so every draw falls in exactly one interval.
    """
    staged = labels.select("label", F.col("weight").cast("double").alias("w")).withColumn(
        "_g", F.pmod(F.xxhash64("label"), F.lit(groups))
    )
    inside = Window.partitionBy("_g").orderBy("label")
    running = staged.withColumn(
        "_run", F.sum("w").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = running.groupBy("_g").agg(F.max("_run").alias("_gt"))
    by_group = Window.orderBy("_g")
    carry = totals.select(
        "_g", "_gt",
        F.coalesce(F.sum("_gt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_c"),
        F.sum("_gt").over(Window.partitionBy()).alias("_t"),
        F.max("_g").over(Window.partitionBy()).alias("_last"),
    ).withColumn("_prev_end", F.lag(F.col("_c") + F.col("_gt")).over(by_group))
    joined = running.join(F.broadcast(carry), "_g")
    hi = F.when((F.col("_g") == F.col("_last")) & (F.col("_run") == F.col("_gt")), F.lit(1.0)).otherwise(
        (F.col("_c") + F.col("_run")) / F.col("_t")
    )
    with_hi = joined.withColumn("hi", hi)
    lo = F.coalesce(
        F.lag("hi").over(inside),
        F.coalesce(F.col("_prev_end") / F.col("_t"), F.lit(0.0)),
    )
    return with_hi.select("label", lo.alias("lo"), "hi")


def grid_buckets(labels: int) -> int:
    """Buckets of the label join grid: at least twice the number of labels."""
    return max(LABEL_BUCKETS, 1 << max(0, 2 * labels - 1).bit_length())


def sample_labels(
    rows: DataFrame, u: Column, labels: DataFrame, out: str, buckets: int | None = None
) -> DataFrame:
    """Add ``out``: a label drawn with probability proportional to its weight.

    ``labels`` has columns ``label`` and ``weight``. Each row matches exactly
    one interval of :func:`label_intervals`. The join grid has at least twice
    as many buckets as labels, so a bucket holds about two intervals however
    many labels there are; the grid changes the cost of the join, not the
    label drawn.
    """
    positive = labels.where(F.col("weight") > 0)
    if buckets is None:
        buckets = grid_buckets(positive.count())
    cum = label_intervals(positive)
    b = F.lit(float(buckets))
    spans = cum.select(
        "label", "lo", "hi",
        F.explode(
            F.sequence(
                F.floor(F.col("lo") * b).cast("int"),
                F.least(F.floor(F.col("hi") * b).cast("int"), F.lit(buckets - 1)),
            )
        ).alias("_bucket"),
    )
    if buckets <= SENT_BUCKETS:
        spans = F.broadcast(spans)
    staged = rows.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * b).cast("int"))
    joined = staged.join(
        spans.withColumnRenamed("label", out),
        (staged["_bucket"] == spans["_bucket"]) & (staged["_u"] >= spans["lo"]) & (staged["_u"] < spans["hi"]),
        "inner",
    )
    return joined.drop("_u", "_bucket", "lo", "hi")


def synthesize(
    spark: SparkSession,
    meta: DataFrame,
    rows: int,
    numeric: list[str],
    categorical: list[str],
    draws: Draws,
    marginals: dict[str, Marginal] | None = None,
    latent: np.ndarray | None = None,
    table_tag: str = "synthetic",
    column_order: list[str] | None = None,
) -> DataFrame:
    """Rows 1..``rows`` with numeric columns from their marginals (normal by the
    fitted moments unless given) and categorical columns by fitted label weights.

    ``latent`` is the correlation matrix of the Gaussian copula over ``numeric``
    (identity when None: independent columns).
    """
    num_meta = {
        r["column"]: r
        for r in meta.where(F.col("kind") == "numeric").select("column", "mean", "stddev").collect()
    }
    margins = dict(marginals or {})
    for c in numeric:
        if c not in margins:
            m = num_meta[c]
            margins[c] = Marginal("normal", float(m["mean"] or 0.0), float(m["stddev"] or 0.0))
    k = len(numeric)
    chol = np.linalg.cholesky(latent) if latent is not None and k else np.eye(k)
    ids = spark.range(1, rows + 1) if rows > 0 else spark.range(0)
    gauss = [draws.gaussian("id", f"{table_tag}/{c}/latent") for c in numeric]
    cols = []
    for i, c in enumerate(numeric):
        z = sum((F.lit(float(chol[i, j])) * gauss[j] for j in range(i + 1) if chol[i, j] != 0.0), F.lit(0.0))
        cols.append(margins[c].column(z).alias(c))
    out = ids.select("id", *cols)
    positive = meta.where((F.col("kind") == "categorical") & (F.col("weight") > 0))
    label_counts = (
        {r["column"]: r["count"] for r in positive.groupBy("column").count().collect()} if categorical else {}
    )
    for c in categorical:
        weights = meta.where((F.col("kind") == "categorical") & (F.col("column") == c)).select("label", "weight")
        buckets = grid_buckets(label_counts.get(c, 0))
        out = sample_labels(out, draws.unit("id", f"{table_tag}/{c}/label"), weights, c, buckets=buckets)
    order = column_order or [*numeric, *categorical]
    return out.select("id", *order)
