"""Nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again by random planes. A query descends all trees at once from one priority queue: the branch whose
planes it violates least comes first, whichever tree it is in. All vectors in the leaves it reaches are then compared exactly.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.vectors import matrix, units, usable_vectors
from tablesmith.session import shared_dir

#: Vectors on which the planes are fitted, those with the smallest hashes of their keys. Every vector is indexed.
SAMPLE = 20_000
#: Vectors in a leaf, about, and the most that one task compares at once.
LEAF, CHUNK = 1000, 4000


def fit_tree(sample, depth: int, seed: int):
    """Planes (nodes x size) and thresholds of a tree: node i has the children 2i+1 and 2i+2, each with half of its sample."""
    import numpy as np

    rng = np.random.default_rng(seed)
    planes = rng.normal(size=((1 << depth) - 1, sample.shape[1]))
    planes /= np.linalg.norm(planes, axis=1, keepdims=True)
    cuts, node = np.zeros(len(planes)), np.zeros(len(sample), np.int64)
    for _ in range(depth):
        side = np.einsum("ij,ij->i", sample, planes[node])
        for i in np.unique(node):
            cuts[i] = np.median(side[node == i])
        node = 2 * node + 1 + (side >= cuts[node])
    return planes, cuts


def leaves_of(unit, planes, cuts, depth: int):
    """The leaf of each vector, numbered from 0."""
    import numpy as np

    node = np.zeros(len(unit), np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (np.einsum("ij,ij->i", unit, planes[node]) >= cuts[node])
    return node - len(cuts)


def search(margins, sizes, enough: int) -> list[tuple[int, int]]:
    """The leaves (tree, leaf) to read for a query, best first, until they hold ``enough`` vectors.

    ``margins[tree][node]`` is the query's signed distance from a node's plane, ``sizes[tree][leaf]`` the vectors in a leaf.
    """
    queue, found, n = [(-math.inf, t, 0) for t in range(len(margins))], [], 0
    while queue and n < enough:
        worst, tree, node = heapq.heappop(queue)
        if node >= len(margins[tree]):
            leaf = node - len(margins[tree])
            if sizes[tree][leaf]:
                found.append((tree, leaf))
                n += sizes[tree][leaf]
            continue
        margin = margins[tree][node]
        heapq.heappush(queue, (max(worst, margin), tree, 2 * node + 1))
        heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 2))
    return found


def nearest(
    df: DataFrame, queries: Column, k: int = 5, effort: float = 1.5, trees: int = 3, key: str = "vec_id", vector: str = "embedding", seed: int = 11
) -> DataFrame:
    """Rows (query_id, rank, key, score): for each row of ``df`` that meets ``queries``, the ``k`` other rows nearest by cosine.

    A query reads leaves until they hold ``effort`` times the number of all vectors, trees counted apart. Embeddings with clusters need a few
    hundredths; vectors without structure, where neighbours are hardly nearer than others, need over 1 to find nine in ten. Ties go to the smaller key. Rows without
    a usable vector take no part. Vectors are compared with those of their own size; every size has a forest. Rows that repeat a key are one candidate.
    """
    import numpy as np

    spark = df.sparkSession
    shared_dir(spark)
    rows = usable_vectors(df.withColumn("query", F.coalesce(queries, F.lit(False))), key, vector, "query").checkpoint()
    totals = dict(rows.groupBy("size").count().collect())
    result = f"query_id long, rank int, `{key}` long, score double"
    if not totals:
        return spark.createDataFrame([], result)
    samples = {}
    for r in rows.orderBy(F.xxhash64("key"), "vector").limit(SAMPLE).select("size", "vector").collect():
        samples.setdefault(r.size, []).append(bytes(r.vector))
    grown, depths = {}, {}
    for size, total in totals.items():
        sample = samples.get(size, [])
        depths[size] = max(0, min(math.ceil(math.log2(total / LEAF)), int(math.log2(max(1, len(sample) / 8)))))
        grown[size] = [fit_tree(units(sample) if depths[size] else np.zeros((0, size)), depths[size], seed + t) for t in range(trees)]
    forests = spark.sparkContext.broadcast(grown)

    def place(batches):
        for batch in batches:
            for size, own in batch.groupby("size"):
                unit = units(own.vector.tolist())
                for t, (planes, cuts) in enumerate(forests.value[size]):
                    yield own[["size", "key", "vector"]].assign(tree=t, leaf=leaves_of(unit, planes, cuts, depths[size]))

    placed = rows.mapInPandas(place, "size int, key long, vector binary, tree int, leaf long").checkpoint()
    held = {size: np.zeros((trees, 1 << depth), np.int64) for size, depth in depths.items()}
    for size, tree, leaf, n in placed.groupBy("size", "tree", "leaf").count().collect():
        held[size][tree, leaf] = n
    sizes = {size: own.tolist() for size, own in held.items()}

    def descend(batches):
        import pandas as pd

        for batch in batches:
            for size, own in batch.groupby("size"):
                enough = math.ceil(effort * totals[size])
                for at in range(0, len(own), 200):
                    some = own.iloc[at : at + 200]
                    unit = units(some.vector.tolist())
                    margins = [(unit @ planes.T - cuts).tolist() for planes, cuts in forests.value[size]]
                    out = [(size, q, v, t, leaf) for i, (q, v) in enumerate(zip(some.key, some.vector)) for t, leaf in search([m[i] for m in margins], sizes[size], enough)]
                    yield pd.DataFrame(out, columns=["size", "key", "vector", "tree", "leaf"])

    def compare(place, asked, held):
        import pandas as pd

        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "key": [], "score": []})
        a, b = units(asked.vector.tolist()), units(held.vector.tolist())
        names, own = held.key.to_numpy(), asked.key.to_numpy()
        near = a @ b.T
        near[own[:, None] == names[None]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
        i, j = np.nonzero(near >= np.maximum(least, -2.0)[:, None] - 1e-12)
        x, y = matrix(asked.vector.tolist())[i], matrix(held.vector.tolist())[j]
        x, y = x / np.abs(x).max(1, keepdims=True), y / np.abs(y).max(1, keepdims=True)
        dot, xx, yy = (np.einsum("ij,ij->i", *p) for p in ((x, y), (x, x), (y, y)))
        out = pd.DataFrame({"query_id": own[i], "key": names[j], "score": dot / np.sqrt(xx * yy)})
        return out.sort_values(["query_id", "score", "key"], ascending=[True, False, True]).groupby("query_id").head(k)

    asked = rows.filter("query").select("size", "key", "vector").mapInPandas(descend, "size int, key long, vector binary, tree int, leaf long").checkpoint()
    # A leaf is compared part by part with its queries, block by block, so neither side of a group grows with the table.
    leaf, chunks = ["size", "tree", "leaf"], F.ceil(F.count("*") / CHUNK).cast("int")
    grid = placed.groupBy(*leaf).agg(chunks.alias("parts")).join(asked.groupBy(*leaf).agg(chunks.alias("blocks")), leaf).checkpoint()
    own = {n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int") for n in ("parts", "blocks")}
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("parts", "blocks")}
    split = placed.join(grid, leaf).select(*leaf, "key", "vector", own["parts"].alias("part"), every["blocks"].alias("block"))
    asked = asked.join(grid, leaf).select(*leaf, "key", "vector", every["parts"].alias("part"), own["blocks"].alias("block"))
    where = [*leaf, "part", "block"]
    found = asked.groupBy(*where).cogroup(split.groupBy(*where)).applyInPandas(compare, "query_id long, key long, score double")
    found = found.groupBy("query_id", "key").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
