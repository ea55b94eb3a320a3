"""Profiles: numeric moments, per-group profiles, quantiles, completeness,
pairwise correlations and fitted trends and families.

Each profile is one aggregate over the table (partial aggregation on the
executors, a small final merge) and is reshaped to one row per field with
``inline``, so the table is scanned once however many fields are profiled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_SCHEMA = "field string, count long, mean double, stddev double, min double, max double, distinct long"


def _distinct(c: Column, exact: bool) -> Column:
    return F.count_distinct(c) if exact else F.approx_count_distinct(c)


def profile_aggregates(fields: list[str]) -> list[Column]:
    """The aggregates of :func:`profile` (approximate distinct), for ``DataFrame.observe``:
    collected while another action, such as a write, runs over the rows."""
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.approx_count_distinct(c).alias(f"d{i}"),
        ]
    return aggs


def profile_rows(values: dict, fields: list[str]) -> list[tuple]:
    """Rows of :data:`PROFILE_SCHEMA` from observed aggregate values."""
    return [
        (f, int(values[f"c{i}"]), values[f"m{i}"], values[f"s{i}"], values[f"lo{i}"], values[f"hi{i}"],
         int(values[f"d{i}"]))
        for i, f in enumerate(fields)
    ]


def profile(df: DataFrame, fields: list[str], exact: bool = False) -> DataFrame:
    """Per field: non-null count, mean, sample deviation, min, max and distinct count.

    ``exact=False`` counts distinct values with HyperLogLog++ (5% relative
    standard deviation), which needs no shuffle of the values themselves.
    """
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            _distinct(c, exact).alias(f"d{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"c{i}").cast("long").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"d{i}").cast("long").alias("distinct"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def profile_by_group(df: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """Per (group value, field): rows, count, mean, sample deviation, min, max, exact distinct.

    The group is taken as stored; null is a group of its own.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f).cast("double")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"c{i}").cast("long").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"d{i}").cast("long").alias("distinct"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.groupBy(group)
        .agg(*aggs)
        .select(F.col(group), F.col("rows").cast("long").alias("rows"), F.inline(rows))
        .select(group, "field", "rows", "count", "mean", "stddev", "min", "max", "distinct")
    )


def quantiles(
    df: DataFrame, fields: list[str], probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles (rank error at most 1/accuracy of the count) per field."""
    aggs = [
        F.percentile_approx(F.col(f).cast("double"), [float(p) for p in probs], accuracy).alias(f"q{i}")
        for i, f in enumerate(fields)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.lit(float(p)).alias("p"),
                F.element_at(F.col(f"q{i}"), j + 1).alias("value"),
            )
            for i, f in enumerate(fields)
            for j, p in enumerate(probs)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def completeness(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blank texts (empty or white space only) and exact distinct values."""
    text_types = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.columns):
        c = F.col(f)
        blanks = (
            F.count_if(F.regexp_like(c, F.lit(r"^\s*$"))) if f in text_types else F.lit(0)
        )
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            blanks.alias(f"b{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("column"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                F.col(f"b{i}").cast("long").alias("blanks"),
                F.col(f"d{i}").cast("long").alias("distinct"),
            )
            for i, f in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both are present; null when
    fewer than two such rows or either side is constant there."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.covar_samp(xs, ys) / denom)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per unordered pair (col_a listed before col_b): n and Pearson corr."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{k}"),
            pearson(x, y).alias(f"r{k}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(f"n{k}").cast("long").alias("n"),
                F.col(f"r{k}").alias("corr"),
            )
            for k, (a, b) in enumerate(pairs)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def trend_fit(df: DataFrame, fields: list[str], time: str, anchor: int) -> DataFrame:
    """Least-squares ``value = base + slope * (anchor - time)`` per field.

    Rows where the field or the time is null are left out. If t is constant the
    slope and r2 are null and base is the mean.
    """
    aggs = []
    for i, f in enumerate(fields):
        both = F.col(f).isNotNull() & F.col(time).isNotNull()
        t = F.when(both, F.lit(anchor) - F.col(time).cast("double"))
        v = F.when(both, F.col(f).cast("double"))
        aggs += [
            F.count(t).alias(f"n{i}"),
            F.avg(t).alias(f"mt{i}"),
            F.avg(v).alias(f"mv{i}"),
            F.var_pop(t).alias(f"vt{i}"),
            F.var_pop(v).alias(f"vv{i}"),
            F.covar_pop(t, v).alias(f"c{i}"),
        ]
    rows = []
    for i, f in enumerate(fields):
        vt, vv, cov = F.col(f"vt{i}"), F.col(f"vv{i}"), F.col(f"c{i}")
        slope = F.when(vt > 0, cov / vt)
        base = F.when(vt > 0, F.col(f"mv{i}") - slope * F.col(f"mt{i}")).otherwise(F.col(f"mv{i}"))
        r2 = F.when((vt > 0) & (vv > 0), cov * cov / (vt * vv))
        rows.append(
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"n{i}").cast("long").alias("n"),
                base.alias("base_value"),
                slope.alias("yearly_increase"),
                r2.alias("r2"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def family_fit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Best of normal, lognormal and uniform per column by maximum likelihood.

    normal: mean and population deviation; lognormal: the same of ln(value),
    only if every value is positive; uniform on [min, max], only if max > min.
    Ties go to normal, then lognormal, then uniform. A constant column gives a
    null family.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        lx = F.when(x > 0, F.ln(x))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.var_pop(x).alias(f"v{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.avg(lx).alias(f"lm{i}"),
            F.var_pop(lx).alias(f"lv{i}"),
            F.sum(lx).alias(f"ls{i}"),
        ]
    stats = ["n", "m", "v", "lo", "hi", "lm", "lv", "ls"]
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column"), *[F.col(f"{s}{i}").alias(s) for s in stats])
            for i, c in enumerate(columns)
        ]
    )
    two_pi_e = math.log(2.0 * math.pi) + 1.0
    n = F.col("n").cast("double")
    v, lv, lo, hi = F.col("v"), F.col("lv"), F.col("lo"), F.col("hi")
    fits = (
        df.agg(*aggs)
        .select(F.inline(per_column))
        .withColumn("ll_normal", F.when(v > 0, -n / 2.0 * (F.ln(v) + F.lit(two_pi_e))))
        .withColumn(
            "ll_log", F.when((lo > 0) & (lv > 0), -n / 2.0 * (F.ln(lv) + F.lit(two_pi_e)) - F.col("ls"))
        )
        .withColumn("ll_unif", F.when(hi > lo, -n * F.ln(hi - lo)))
        .withColumn("loglik", F.greatest("ll_normal", "ll_log", "ll_unif"))
    )
    best = F.col("loglik")
    family = (
        F.when(F.col("ll_normal") == best, "normal")
        .when(F.col("ll_log") == best, "lognormal")
        .when(F.col("ll_unif") == best, "uniform")
    )
    fits = fits.withColumn("family", family)
    fam = F.col("family")
    p1 = F.when(fam == "normal", F.col("m")).when(fam == "lognormal", F.col("lm")).when(fam == "uniform", lo)
    p2 = F.when(fam == "normal", F.sqrt(v)).when(fam == "lognormal", F.sqrt(lv)).when(fam == "uniform", hi)
    return fits.select("column", "family", p1.alias("p1"), p2.alias("p2"), "loglik")
