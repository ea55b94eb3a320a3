"""Mixing the sources of a corpus to target weights by Poisson replication, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest mean of one draw; larger means are sums of several independent draws.
MEAN = 16.0
#: Counts a draw can reach: beyond it lies less than the resolution of the uniform number.
COUNTS = 90


def uniform(seed: int, *values: Column | str) -> Column:
    """A number in [0, 1) with 53 random bits, fixed by ``seed`` and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * F.lit(2.0**-53)


def smoothed_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.7) -> DataFrame:
    """Rows (source, weight): each source's characters to the ``power``; below 1, small sources gain and large ones lose."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(F.coalesce(F.length(text), F.lit(0))), F.lit(power)).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, seed: int, source: str = "source", text: str = "text", size: float = 1.0
) -> DataFrame:
    """``docs`` repeated so that each source's share of the characters meets its weight, in random order.

    ``weights`` has a row (source, weight) per source; sources without one, or with a weight of 0, are left out, and
    null is a source like any other. The result has about ``size`` times the characters of ``docs``. Every document
    gets a Poisson number of copies with the mean its source needs, by inverting the distribution at a number hashed
    from ``seed`` and the document's columns; rows that repeat in full get the same number. The order is that of
    random keys, over all partitions and within them.
    """
    own = F.coalesce(F.length(text), F.lit(0))
    have = docs.groupBy(F.col(source).alias("__source")).agg(F.sum(own).alias("chars"))
    rates = have.join(weights.select("source", "weight"), F.col("__source").eqNullSafe(F.col("source")))
    rates = rates.filter("chars > 0 AND weight > 0").select("__source", "chars", "weight")
    totals = rates.agg(F.sum("weight"), F.sum("chars")).first()
    rate = F.col("weight") / F.lit(float(totals[0] or 1)) * F.lit(float(totals[1] or 1) * size) / F.col("chars")
    rates = rates.select("__source", rate.alias("rate")).withColumn("draws", F.greatest(F.ceil(F.col("rate") / MEAN), F.lit(1)))
    mean = F.col("rate") / F.col("draws")
    chance = F.aggregate(
        F.sequence(F.lit(1), F.lit(COUNTS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto")),
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"), F.concat(s["upto"], F.array(F.element_at(s["upto"], -1) + s["p"] * mean / k)).alias("upto")),
        lambda s: s["upto"],
    )
    rates = rates.select("__source", F.col("draws").alias("__draws"), chance.alias("__upto"))
    row = [F.col(c) for c in docs.columns]
    out = docs.withColumn("__row", F.xxhash64(*row)).join(F.broadcast(rates) if rates.count() <= 100_000 else rates, F.col(source).eqNullSafe(F.col("__source")))
    out = out.withColumn("__draw", F.explode(F.sequence(F.lit(1).cast("long"), "__draws")))
    out = out.withColumn("__u", uniform(seed, "__row", "__draw"))
    out = out.withColumn("__n", F.size(F.filter("__upto", lambda p: p <= F.col("__u"))))
    out = out.filter("__n > 0").withColumn("__k", F.explode(F.sequence(F.lit(1), "__n")))
    key = F.xxhash64(F.lit(seed + 1), "__row", "__draw", "__k")
    return out.select(*row, key.alias("__key")).repartition("__key").sortWithinPartitions("__key").drop("__key")
