"""Keyed random draws.

A draw is a pure function of ``(seed, tag, key)``: the text
``"<seed>|<tag>|<key>"`` is hashed and 52 bits of the digest become a double
strictly inside (0, 1). Rows sharing a key share a draw, whatever the
partitioning, the number of executors or the rerun. ``rand(seed)`` does not
have that property: it depends on the partition a row lands in.

One MD5 digest holds two independent 52-bit slots (hex characters 1-13 and
14-26), so an operator that needs two uniforms (a Gaussian, or an anomaly hit
and its side) pays for one hash. The MD5 form can be repeated in any SQL
engine that has ``md5``; ``method="xxhash64"`` is several times faster and
stays inside Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0

# Draw method for generating tables at scale: several times faster than MD5 and
# identical on any cluster, though not reproducible outside Spark.
FAST = "xxhash64"


def _key_text(key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


@dataclass(frozen=True)
class Draws:
    """Source of keyed uniform and Gaussian draws for one seed."""

    seed: int = 42
    method: str = "md5"

    def __post_init__(self) -> None:
        if self.method not in ("md5", "xxhash64"):
            raise ValueError(f"unknown draw method {self.method!r}")

    def unit(self, key: Column | str, tag: str | Column, slot: int = 0) -> Column:
        """A uniform double in (0, 1) keyed on ``key`` under ``tag``.

        ``slot`` 0 and 1 give two independent draws for the same key and tag.
        """
        if slot not in (0, 1):
            raise ValueError("slot must be 0 or 1")
        tag_col = F.lit(tag) if isinstance(tag, str) else tag
        if self.method == "md5":
            digest = F.md5(F.concat(F.lit(f"{self.seed}|"), tag_col, F.lit("|"), _key_text(key)))
            bits = F.conv(F.substring(digest, 1 + 13 * slot, 13), 16, 10).cast("bigint")
        else:
            digest = F.xxhash64(F.lit(self.seed), tag_col, F.lit(slot), _key_text(key))
            bits = F.shiftrightunsigned(digest, 12)
        return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)

    def gaussian(self, key: Column | str, tag: str | Column) -> Column:
        """A standard normal draw (Box-Muller over the two slots of one digest)."""
        u1 = self.unit(key, tag, 0)
        u2 = self.unit(key, tag, 1)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

