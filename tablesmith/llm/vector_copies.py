"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector, seen from the centre of its label, to the signs of random projections, orders the vectors of a label by these bits, and compares each with
its next neighbours. Pairs that are near enough are linked, and the links of all passes are joined to groups. Within a group, every
vector's links are then counted exactly, block against block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.graph import components, local_roots
from tablesmith.llm.vectors import matrix, units, usable_vectors
from tablesmith.session import shared_dir

#: Neighbours that a pass compares each vector with.
WINDOW = 32
#: Chance that all passes miss a pair that is only just near enough.
MISS = 1e-4
#: Vectors of a group that are compared as one block.
BLOCK = 1000
#: Vectors of a label, about, that show its centre and how crowded it is.
SAMPLE = 2000
#: Most labels whose centres are sent to all tasks; more are joined by a shuffle.
CENTRES_SENT = 5000


def passes_needed(unit, rows: int, least: float) -> int:
    """How many passes find a pair of cosine ``least`` among ``rows`` vectors of a label but for a chance of ``MISS``.

    ``unit`` is a sample of them, at length 1. Two vectors at an angle, seen from the centre, share a random bit with chance
    1 - angle/pi. A pair meets in a window once it shares so many leading bits that no more than a window of other vectors
    share them too; the sample tells how many do. Near vectors do not count as others, since a link to any of them joins the same
    group; a vector with many of them meets one in most windows.
    """
    import numpy as np

    apart = unit - unit.mean(0)
    radius = np.maximum(np.linalg.norm(apart, axis=1), 1e-12)
    apart /= radius[:, None]
    some = slice(0, SAMPLE // 2)
    near = unit[some] @ unit.T >= least
    share = np.where(near, 0, 1 - np.arccos(np.clip(apart[some] @ apart.T, -1, 1)) / np.pi)
    bits, crowd = np.full(len(share), 64), np.ones_like(share)
    for n in range(64):
        bits[(bits == 64) & (crowd.sum(1) * rows / len(unit) <= WINDOW)] = n
        crowd *= share
    bit = 1 - np.arccos(np.clip(1 - (1 - least) / radius[some] ** 2, 0, 1)) / np.pi
    meet = np.maximum(bit ** (bits + 1), 1 - (1 - (near.sum(1) - 1).clip(0) / len(unit)) ** WINDOW)
    miss = np.log1p(-np.minimum(meet, 1 - 1e-9))
    low, high = 0, math.ceil(math.log(MISS) / miss.max())
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if np.exp(miss * middle).mean() <= MISS else (middle, high)
    return high


def _centres(points: DataFrame, least: float) -> DataFrame:
    """Rows (label, size, centre, passes) for the labels and sizes with more vectors than a window holds."""

    def measure(rows):
        import pandas as pd

        unit = units(rows.vector.tolist())
        passes = passes_needed(unit, int(rows.total.iloc[0]), least)
        return pd.DataFrame({"label": rows.label.iloc[:1], "size": rows["size"].iloc[:1], "centre": [unit.mean(0).tobytes()], "passes": passes})

    totals = points.groupBy("label", "size").agg(F.count("*").alias("total")).filter(F.col("total") > WINDOW + 1).checkpoint()
    totals = F.broadcast(totals) if totals.count() <= 20 * CENTRES_SENT else totals
    some = points.join(totals, ["label", "size"]).filter(F.pmod(F.xxhash64("key"), F.col("total")) < SAMPLE)
    kind = points.schema["label"].dataType.simpleString()
    some = some.select("label", "size", "total", "vector").groupBy("label", "size")
    return some.applyInPandas(measure, f"label {kind}, size int, centre binary, passes int").checkpoint()


def _links(points: DataFrame, least: float, seed: int) -> DataFrame:
    """Links (a, b) between near vectors that some pass puts side by side, a spanning forest for each stretch of rows."""

    def hashed(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for size, rows in batch.groupby("size"):
                unit = units(rows.vector.tolist()) - matrix(rows.centre.tolist())
                for k in range(rows.passes.max()):
                    own = rows.passes.to_numpy() > k
                    planes = np.random.default_rng([seed, k, size]).normal(size=(size, 64))
                    code = np.packbits(unit[own] @ planes > 0, axis=1).view(">i8")[:, 0].astype(np.int64)
                    yield rows[own].assign(turn=k, code=code)[["turn", "label", "size", "code", "key", "vector"]]

    def compared(batches):
        import numpy as np
        import pandas as pd

        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(WINDOW)
            for _, own in rows.groupby(["turn", "label", "size"], sort=False):
                unit, key, found = units(own.vector.tolist()), own.key.to_numpy(), []
                for step in range(1, min(WINDOW, len(own) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", unit[step:], unit[:-step]) >= least)
                    found.append(np.stack([near, near + step]))
                if found:
                    root = local_roots(len(own), *np.concatenate(found, axis=1))
                    to = np.flatnonzero(root != np.arange(len(own)))
                    yield pd.DataFrame({"a": key[to], "b": key[root[to]]})

    kind = points.schema["label"].dataType.simpleString()
    order = ["turn", "label", "size", "code", "key"]
    centres = _centres(points, least)
    centres = F.broadcast(centres) if centres.count() <= CENTRES_SENT else centres
    # Fewer vectors than a window holds all meet in one pass, in any order.
    centre, passes = F.coalesce("centre", "vector").alias("centre"), F.coalesce("passes", F.lit(1)).alias("passes")
    rows = points.join(centres, ["label", "size"], "left").select("key", "vector", "size", "label", centre, passes)
    rows = rows.mapInPandas(hashed, f"turn int, label {kind}, size int, code long, key long, vector binary")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compared, "a long, b long")


def _counts(points: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Rows (key, n): for every point of a group, how many vectors of other points in it are near.

    A group is divided into blocks, and every pair of blocks is compared by one task; only counts leave it.
    """

    def count(key, rows):
        import numpy as np
        import pandas as pd

        out = []
        for (_, low, high), own in rows.groupby(["component", "low", "high"], sort=False):
            for _, like in own.groupby(["label", "size"], sort=False):
                unit, copies, block = units(like.vector.tolist()), like.copies.to_numpy(), like.block.to_numpy()
                a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
                near = unit[a] @ unit[b].T >= least
                if low == high:
                    np.fill_diagonal(near, False)
                else:
                    out.append((like.key.to_numpy()[b], near.T @ copies[a]))
                out.append((like.key.to_numpy()[a], near @ copies[b]))
        return pd.DataFrame({"key": np.concatenate([k for k, _ in out]), "n": np.concatenate([n for _, n in out])})

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = points.join(groups, "key").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    small = F.pmod(F.xxhash64("component"), F.lit(max(1, groups.count() // BLOCK)))
    task = F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("component", "low", "high"))
    return rows.groupBy(task.alias("task")).applyInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def group_near_vectors(
    df: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding", label: str = "label", seed: int = 7
) -> DataFrame:
    """Rows (key, n_links, component) for every row of ``df``: its near vectors' number, and the smallest key reachable over them.

    Vectors are near if their labels and sizes are equal and their cosine is at least ``least``. A row without a usable vector or label links
    with nothing and is its own component. Equal vectors are compared once but count each; a key that repeats with different vectors is one node.
    """
    shared_dir(df.sparkSession)
    rows = usable_vectors(df.filter(F.col(label).isNotNull()).withColumn("label", F.col(label)), key, vector, "label")
    rows = rows.withColumn("digest", F.sha2(F.concat(F.col("label").cast("string").cast("binary"), F.lit(b"|"), "vector"), 256)).checkpoint()
    points = rows.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("vector", "size", "label")]
    ).checkpoint()
    groups = components(_links(points, least, seed)).select(F.col("node").alias("key"), "component")
    near = points.drop("digest").join(_counts(points, groups, least), "key", "left").join(groups, "key", "left")
    near = near.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    near = near.groupBy("key").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    member = rows.select(F.col("key").alias("__key"), "digest").join(points.select("digest", "key"), "digest").join(near, "key")
    member = member.groupBy("__key").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    out = df.select(F.col(key).alias("__own")).join(member, F.col("__own") == F.col("__key"), "left")
    return out.select(F.col("__own").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "__own").alias("component"))
