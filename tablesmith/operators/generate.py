"""Column generators: ids, uniform, normal, log-normal and weighted categorical
columns, and whole tables from a spec.

Generation is a narrow projection over ``spark.range``: no shuffle, one fused
codegen stage, and every value a pure function of (seed, tag, id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import Draws
from ..specs import Categorical, Distribution, LogNormal, Normal, SpecError, TableSpec, Uniform


def ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Rows with ``id`` = 1..n (64-bit); no rows when n <= 0."""
    if n <= 0:
        return spark.range(0).select(F.col("id"))
    if partitions:
        return spark.range(1, n + 1, numPartitions=partitions)
    return spark.range(1, n + 1)


def alias_table(weights: list[float]) -> tuple[list[float], list[int]]:
    """Walker/Vose alias table: O(1) weighted sampling from two uniforms.

    Labels of weight 0 must be removed by the caller; they would otherwise be
    exposed to rounding in the final fill.
    """
    k = len(weights)
    total = float(sum(weights))
    scaled = [w * k / total for w in weights]
    prob = [1.0] * k
    alias = list(range(k))
    small = [i for i, p in enumerate(scaled) if p < 1.0]
    large = [i for i, p in enumerate(scaled) if p >= 1.0]
    while small and large:
        s, g = small.pop(), large.pop()
        prob[s] = scaled[s]
        alias[s] = g
        scaled[g] = scaled[g] + scaled[s] - 1.0
        (small if scaled[g] < 1.0 else large).append(g)
    for i in small + large:
        prob[i] = 1.0
    return prob, alias


def categorical_column(dist: Categorical, u1: Column, u2: Column) -> Column:
    """Pick a label with probability weight / sum of weights (alias method)."""
    kept = [(label, w) for label, w in dist.labels if w > 0]
    if not kept:
        raise SpecError("categorical", ["zero_weight_sum"])
    labels = [label for label, _ in kept]
    if len(kept) == 1:
        return _label_literal(labels[0])
    prob, alias = alias_table([w for _, w in kept])
    k = len(kept)
    slot = F.floor(u1 * F.lit(float(k))).cast("int")
    pick = F.when(
        u2 < F.element_at(F.array(*[F.lit(p) for p in prob]), slot + 1), slot
    ).otherwise(F.element_at(F.array(*[F.lit(a) for a in alias]), slot + 1))
    return F.element_at(F.array(*[_label_literal(v) for v in labels]), pick + 1)


def _label_literal(value) -> Column:
    """A label as a literal in its own type: integers as 64-bit, numbers as double."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return F.lit(value)
    return F.lit(value).cast("bigint" if isinstance(value, int) else "double")


def draw_column(dist: Distribution, key: Column | str, tag: str, draws: Draws) -> Column:
    """One column drawn from ``dist`` for each row key."""
    if isinstance(dist, Uniform):
        return F.lit(dist.low) + F.lit(dist.high - dist.low) * draws.unit(key, tag)
    if isinstance(dist, Normal):
        return F.lit(dist.mean) + F.lit(dist.sd) * draws.gaussian(key, tag)
    if isinstance(dist, LogNormal):
        return F.exp(F.lit(dist.mean) + F.lit(dist.sd) * draws.gaussian(key, tag))
    if isinstance(dist, Categorical):
        return categorical_column(dist, draws.unit(key, tag, 0), draws.unit(key, tag, 1))
    raise TypeError(f"unsupported distribution {dist!r}")


def field_tag(table: str, field: str) -> str:
    return f"{table}/{field}"


def check_names(spec: TableSpec) -> None:
    names = spec.field_names
    problems = []
    if "id" in names:
        problems.append("reserved_name")
    if len(set(names)) != len(names):
        problems.append("repeated_field")
    if problems:
        raise SpecError(spec.name, problems)


def generate(
    spark: SparkSession,
    spec: TableSpec,
    n: int,
    draws: Draws | None = None,
    partitions: int | None = None,
    table_tag: str | None = None,
) -> DataFrame:
    """Table with ``id`` 1..n and one independent column per field, in declared order."""
    check_names(spec)
    draws = draws or Draws()
    tag = table_tag or spec.name
    cols = [
        draw_column(f.dist, "id", field_tag(tag, f.name), draws).alias(f.name) for f in spec.fields
    ]
    return ids(spark, n, partitions).select("id", *cols)


def generate_long(
    spark: SparkSession,
    fields: list[tuple[str, str, Distribution]],
    n: int,
    draws: Draws | None = None,
) -> DataFrame:
    """Rows (spec_name, field, id, value) for each (spec, field, distribution), ids 1..n.

    Each field is its own ``range`` branch of a union, so every branch is
    generated in parallel without a shuffle.
    """
    draws = draws or Draws()
    parts = []
    for spec_name, field_name, dist in fields:
        parts.append(
            ids(spark, n).select(
                F.lit(spec_name).alias("spec_name"),
                F.lit(field_name).alias("field"),
                F.col("id"),
                draw_column(dist, "id", field_tag(spec_name, field_name), draws).alias("value"),
            )
        )
    if not parts:
        raise ValueError("no fields to generate")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
