"""Near-duplicate texts by 64-bit SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.llm.graph import components, local_roots
from tablesmith.session import shared_dir

BITS = 64
#: Fingerprints that one trie may hold; larger groups are divided by further bits.
TRIE_LEAVES = 20_000
#: Node pairs followed at once in a task.
FRONTIER = 1_000_000


def fingerprint(text: str | Column, words: int = 3, seed: int = 42) -> Column:
    """The SimHash of a text as a long: bit i is set if it is set in over half of the shingle hashes.

    ASCII letters are lower-cased; words are separated by ASCII white space. Shingles of ``words`` words are hashed
    by XXH64, repeats included. A shorter text is one shingle. Null, empty and blank texts give 0.
    """

    @F.pandas_udf(T.LongType())
    def simhash(texts):
        import numpy as np
        import pandas as pd
        from xxhash import xxh64_intdigest

        def one(text: bytes | None) -> int:
            parts = text.lower().split() if text else []
            if not parts:
                return 0
            line, ends, at = b" ".join(parts), [], -1
            for p in parts:
                at += len(p) + 1
                ends.append(at)
            starts = [0, *[e + 1 for e in ends]]
            n, total = max(1, len(parts) - words + 1), np.zeros(BITS, np.int64)
            last = ends[words - 1 :] or ends[-1:]
            for k in range(0, n, 1 << 16):
                hashes = [xxh64_intdigest(line[s:e], seed) for s, e in zip(starts[k : k + (1 << 16)], last[k : k + (1 << 16)])]
                octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
                total += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
            return int(np.packbits(total * 2 > n).view(">i8")[0])

        return pd.Series([one(t) for t in texts], dtype="int64")

    return simhash(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def trie_pairs(values, starts, ends, distance: int):
    """Yield index pairs of ``values`` (uint64, ascending in each group) that differ in at most ``distance`` bits.

    Each group ``values[start:end]`` is a binary trie whose nodes are ranges. Pairs of nodes descend together from
    (root, root); a pair is dropped once its paths differ in more bits than allowed.
    """
    import numpy as np

    ones = np.zeros(len(values) + 1, np.int64)
    known: dict[int, np.ndarray] = {}

    def split(bit, lo, hi):
        if bit not in known:
            known[bit] = ones.copy()
            np.cumsum((values >> np.uint64(bit)) & np.uint64(1), out=known[bit][1:])
        return hi - (known[bit][hi] - known[bit][lo])

    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= distance)
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if bit < 0 or not len(a):
            continue
        own, am, bm = a == b, split(bit, a, a_end), split(bit, b, b_end)
        down = np.concatenate(
            [
                np.stack([a, am, b, bm, differ]),
                np.stack([am, a_end, bm, b_end, differ]),
                np.stack([a, am, bm, b_end, differ + 1]),
                np.stack([am, a_end, b, bm, differ + 1])[:, ~own],
            ],
            axis=1,
        )
        stack.append((bit - 1, down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance)]))


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` shares of the bits it lacks."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    shares = [free[k * len(free) // parts : (k + 1) * len(free) // parts] for k in range(parts)]
    return sorted({mask | sum(1 << i for i in s) for s in shares})


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_pairs(prints: DataFrame, distance: int = 2, leaves: int = TRIE_LEAVES) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits of each other.

    Two such values agree in all bits of one of ``distance + 1`` blocks, so tries are joined per block value.
    A block value shared by more than ``leaves`` fingerprints is divided by blocks of its remaining bits, and so on:
    no task gets an unbounded trie and no pair is lost. Every trie gives a spanning forest of its links, not all pairs.
    """
    prints = prints.select("fp").distinct().checkpoint()
    buckets = max(1, prints.count() * (distance + 1) // 50_000)
    rest, masks, found = prints.withColumn("mask", F.lit(0).cast("long")), [0], None

    def forest(key, rows):
        import numpy as np
        import pandas as pd

        rows = rows.assign(fp=rows.fp.to_numpy().view(np.uint64)).drop_duplicates(["mask", "fp"])
        rows = rows.sort_values(["mask", "part", "fp"])
        values, mask, part = (rows[c].to_numpy() for c in ("fp", "mask", "part"))
        cut = np.flatnonzero((mask[1:] != mask[:-1]) | (part[1:] != part[:-1])) + 1
        starts, ends = np.r_[0, cut], np.r_[cut, len(values)]
        many = ends - starts > 1
        root = np.arange(len(values))
        for x, y in trie_pairs(values, starts[many], ends[many], distance):
            root = local_roots(len(root), np.r_[np.arange(len(root)), x], np.r_[root, y])
        to = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": values[to].view(np.int64), "b": values[root[to]].view(np.int64)})

    while True:
        below = {m: _blocks(m, distance + 1) for m in masks}
        choice = F.create_map(
            *[c for m, xs in below.items() for c in (F.lit(_signed(m)), F.array(*[F.lit(_signed(x)).cast("long") for x in xs]))]
        )
        parts = rest.select("fp", F.explode(choice[F.col("mask")]).alias("mask"))
        parts = parts.withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
        large = parts.groupBy("mask", "part").count().filter(F.col("count") > leaves).select("mask", "part").checkpoint()
        small = parts.join(large, ["mask", "part"], "left_anti")
        bucket = F.pmod(F.xxhash64("mask", "part"), F.lit(buckets)).alias("bucket")
        links = small.groupBy(bucket).applyInPandas(forest, "a long, b long")
        found = links if found is None else found.union(links)
        masks = sorted({x for xs in below.values() for x in xs} - {(1 << BITS) - 1})
        if large.isEmpty():
            return found
        rest = parts.join(large, ["mask", "part"], "left_semi").select("fp", "mask").checkpoint()


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """Rows (key, fp, group, kept) for every document: its fingerprint, the smallest key reachable over fingerprints
    that differ in at most ``distance`` bits, and whether the document is the one to keep of its group.

    Documents without words share the fingerprint 0. A null key names a group only if all keys of the group are null.
    Rows that repeat the kept key and fingerprint are all marked as kept.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), fingerprint(text, words).alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("key").alias("first"))
    near = components(near_pairs(prints, distance)).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    member = first.join(near, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lead = F.min(F.struct(F.isnull("first").alias("none"), F.col("first").alias("group"), F.col("fp").alias("lead")))
    group = member.groupBy("root").agg(lead.alias("g")).select("root", "g.group", "g.lead")
    rows = prints.join(member.join(group, "root").select("fp", "group", "lead"), "fp")
    kept = (F.col("fp") == F.col("lead")) & F.col("key").eqNullSafe(F.col("group"))
    return rows.select(F.col("key").alias(key), "fp", "group", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest key, once if its row repeats."""
    keep = group_near_copies(docs, key, text, words, distance).filter("kept")
    keep = keep.select(F.col(key).alias("__key"), F.col("fp").alias("__kept")).distinct()
    rows = docs.withColumn("__fp", fingerprint(text, words))
    same = F.col("__fp").eqNullSafe(F.col("__kept")) & F.col(key).eqNullSafe(F.col("__key"))
    return rows.join(keep, same, "left_semi").dropDuplicates(["__fp", key]).drop("__fp")
