"""Look up facts per key for every row of a large table whose keys may be skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

#: Text size up to which the facts are sent to every task.
SENT_BYTES = 64 << 20
#: Tasks that share the rows of one key when the facts are too large to send.
SALTS = 64


def attach(df: DataFrame, facts: DataFrame, key: str, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """``df`` with the other columns of ``facts`` (one row per ``key``), null where its key is not among them.

    Null keys match each other. Small facts are broadcast, so ``df`` is not shuffled. Larger ones are repeated
    ``SALTS`` times and joined on the key and a salt, so that the rows of a frequent key are spread over many tasks.
    """
    shared_dir(df.sparkSession)
    facts = facts.withColumnRenamed(key, "_key").checkpoint()
    text = F.concat_ws("", *[F.col(c).cast("string") for c in facts.columns])
    size = facts.agg(F.sum(F.octet_length(text) + 8 * len(facts.columns))).first()[0] or 0
    same = F.col(key).eqNullSafe(F.col("_key"))
    if size <= sent_bytes:
        return df.join(F.broadcast(facts), same, "left").drop("_key")
    facts = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    df = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int"))
    return df.join(facts, same & (F.col("_salt") == F.col("_part")), "left").drop("_key", "_salt", "_part")
