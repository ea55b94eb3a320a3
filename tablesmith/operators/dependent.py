"""Metadata that keeps how columns depend on each other, and synthetic tables generated from it.

Every column is cut into classes: each label, each tenth of its numbers, and null. The model is a tree that joins the columns that tell most
about each other, by the mutual information of their classes, with the joint counts of the classes of joined columns. A row is drawn from
the root of the tree to its leaves. Numbers are then drawn from the stored quantiles of their class.

The model is a small table set: ``edges`` (parent, child), ``joints`` (child, above, class, n) and ``numbers`` (column, class, points, grain).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import Draws

CLASSES = 10
#: Quantiles kept within each class of numbers.
POINTS = 20
#: Rows up to which quantiles are exact; beyond, ranks are off by one in so many rows.
ACCURACY = 1_000_000
#: Steps that numbers are rounded to where all real ones are multiples of it.
GRAINS = [1.0, 0.5, 0.1, 0.05, 0.01, 0.001]
#: Parts of the unit interval by which draws find their class.
GRID = 64


def number_class(value: Column, cuts: list[float]) -> Column:
    """Which tenth a number is in: how many of the tenths' upper ends it exceeds; null for null."""
    x = value.cast("double")
    return F.when(x.isNotNull(), F.concat(F.lit("#"), sum(((x > c).cast("int") for c in cuts), F.lit(0)).cast("string")))


def classes(df: DataFrame, numeric: list[str], labels: list[str], cuts: dict[str, list[float]]) -> dict[str, Column]:
    """The class of every column as text: ``=`` and the label, ``#`` and the tenth, or ``null``."""
    found = {c: number_class(F.col(c), cuts[c]) for c in numeric} | {c: F.concat(F.lit("="), F.col(c).cast("string")) for c in labels}
    return {c: F.coalesce(v, F.lit("null")) for c, v in found.items()}


def strongest_tree(weights: dict[tuple[str, str], float], columns: list[str]) -> list[tuple[str, str]]:
    """Edges (parent, child) of the tree over ``columns`` with the largest sum of weights, parents first, from the first column."""
    joined, edges = columns[:1], []
    while len(joined) < len(columns):
        a, b = max(((a, b) for a in joined for b in columns if b not in joined), key=lambda e: (weights.get(e, weights.get(e[::-1], 0.0)), e))
        joined.append(b)
        edges.append((a, b))
    return edges


def fit(df: DataFrame, numeric: list[str], labels: list[str], path: str) -> None:
    """Write the model of ``df`` to new folders under ``path``."""
    spark, columns = df.sparkSession, [*numeric, *labels]
    probs = [i / CLASSES for i in range(1, CLASSES)]
    ends = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, ACCURACY).alias(c) for c in numeric]).first() if numeric else {}
    cuts = {c: sorted(set(ends[c] or [])) for c in numeric}
    coded = df.select(*[v.alias(c) for c, v in classes(df, numeric, labels, cuts).items()], *[F.col(c).cast("double").alias(f"x_{c}") for c in numeric])

    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("class_a"), F.col(b).alias("class_b")) for a, b in combinations(columns, 2)]
    coded.select(F.inline(F.array(*pairs))).groupBy("a", "b", "class_a", "class_b").agg(F.count("*").alias("n")).write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    edges = strongest_tree(_information(counts), columns)
    spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(edges)], "step int, parent string, child string").coalesce(1).write.parquet(f"{path}/edges")

    one = columns[0]
    root = counts.where((F.col("a") == one) & (F.col("b") == columns[1])).groupBy("class_a").agg(F.sum("n").alias("n"))
    joints = root.select(F.lit(one).alias("child"), F.lit("").alias("above"), F.col("class_a").alias("class"), "n")
    for parent, child in edges:
        ahead = columns.index(parent) < columns.index(child)
        a, b = ("a", "b") if ahead else ("b", "a")
        own = counts.where((F.col(a) == parent) & (F.col(b) == child))
        joints = joints.union(own.select(F.lit(child), F.col(f"class_{a}"), F.col(f"class_{b}"), "n"))
    joints.write.partitionBy("child").parquet(f"{path}/joints")

    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("class"), F.col(f"x_{c}").alias("x")) for c in numeric])
    x = F.col("x")
    even = [F.every(F.abs(F.round(x / g) * g - x) <= 1e-4 * g) for g in GRAINS]
    grain = F.coalesce(*[F.when(e, F.lit(g)) for g, e in zip(GRAINS, even)], F.lit(0.0))
    points = F.percentile_approx("x", [i / POINTS for i in range(POINTS + 1)], ACCURACY)
    numbers = coded.select(F.inline(values)).where("x IS NOT NULL").groupBy("column", "class").agg(points.alias("points"), grain.alias("grain"))
    numbers.coalesce(1).write.parquet(f"{path}/numbers")


def _information(counts: DataFrame) -> dict[tuple[str, str], float]:
    """The mutual information of each pair of columns, less what chance alone would give."""
    first = counts.groupBy("a", "b", "class_a").agg(F.sum("n").alias("n_a"))
    second = counts.groupBy("a", "b", "class_b").agg(F.sum("n").alias("n_b"))
    sizes = first.groupBy("a", "b").agg(F.sum("n_a").alias("all"), F.count("*").alias("k_a"))
    others = second.groupBy("a", "b").agg(F.count("*").alias("k_b"))
    joined = counts.join(first, ["a", "b", "class_a"]).join(second, ["a", "b", "class_b"]).join(F.broadcast(sizes), ["a", "b"]).join(F.broadcast(others), ["a", "b"])
    n = F.col("n").cast("double")
    told = F.sum(n / F.col("all") * F.log(n * F.col("all") / (F.col("n_a").cast("double") * F.col("n_b"))))
    chance = F.first((F.col("k_a") - 1) * (F.col("k_b") - 1) / (2 * F.col("all")))
    return {(r.a, r.b): r.weight for r in joined.groupBy("a", "b").agg((told - chance).alias("weight")).collect()}


def _draw(rows: DataFrame, joints: DataFrame, above: str | None, child: str, u: Column) -> DataFrame:
    """``rows`` with the class ``child``, drawn by its counts under the class ``above`` of each row.

    Classes own intervals of the unit interval, as wide as their shares. Draws and intervals meet on a grid, so a row is compared with
    the few classes that share its part of the grid, however many labels a column has.
    """
    order = Window.partitionBy("above").orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy("above"))
    spans = joints.withColumn("hi", F.sum("n").over(order) / total).withColumn("lo", (F.sum("n").over(order) - F.col("n")) / total)
    cells = F.explode(F.sequence(F.floor(F.col("lo") * GRID), F.least(F.floor(F.col("hi") * GRID), F.lit(GRID - 1))))
    spans = spans.select(F.col("above").alias("_above"), F.col("class").alias(child), "lo", "hi", cells.alias("_cell"))
    rows = rows.withColumn("_u", u)
    same = (F.floor(F.col("_u") * GRID) == F.col("_cell")) & (F.col("_u") >= F.col("lo")) & (F.col("_u") < F.col("hi"))
    under = F.col(above) if above else F.lit("")
    return rows.join(spans, (under == F.col("_above")) & same).drop("_above", "_cell", "_u", "lo", "hi")


def generate(spark: SparkSession, path: str, rows: int, draws: Draws) -> DataFrame:
    """Rows ``id`` 1 to ``rows`` with all columns of the model at ``path``, without the real table. Labels are text, numbers doubles."""
    edges = [(r.parent, r.child) for r in spark.read.parquet(f"{path}/edges").orderBy("step").collect()]
    joints = spark.read.parquet(f"{path}/joints")
    numbers = {}
    for r in spark.read.parquet(f"{path}/numbers").collect():
        numbers.setdefault(r["column"], []).append(r)
    root = edges[0][0]
    out = spark.range(1, rows + 1)
    for above, child in [(None, root), *edges]:
        out = _draw(out, joints.where(F.col("child") == child).drop("child"), above, child, draws.unit("id", f"dependent/{child}"))
    columns = []
    for c in [root, *[b for _, b in edges]]:
        if c not in numbers:
            columns.append(F.when(F.col(c) != "null", F.substring(c, 2, 1 << 30)).alias(c))
            continue
        points = F.create_map(*[v for r in numbers[c] for v in (F.lit(r["class"]), F.array(*map(F.lit, r.points)))])[F.col(c)]
        at = draws.unit("id", f"dependent/{c}/value") * POINTS
        low, high = F.element_at(points, F.floor(at).cast("int") + 1), F.element_at(points, F.floor(at).cast("int") + 2)
        value = low + (high - low) * (at - F.floor(at))
        grain = min(r.grain for r in numbers[c])
        columns.append((F.round(F.round(value / grain) * grain, 6) if grain else value).alias(c))
    return out.select("id", *columns)
