"""Anomaly injection: each row is hit independently with a given probability.

Rules:
- ``spike_dip``: a hit multiplies by 3 or 0.3 on a fair coin.
- ``threshold``: a hit multiplies by 0.7 above the cut and by 1.5 otherwise.
- ``default``: a hit multiplies by 2 or 0.5 on a fair coin.

Null stays null. No column marks the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import Draws

RULES = ("spike_dip", "threshold", "default")


def anomaly_column(
    value: Column, fraction: float, rule: str, hit: Column, side: Column, cut: float = 3.5
) -> Column:
    if rule == "spike_dip":
        factor = F.when(side < F.lit(0.5), F.lit(3.0)).otherwise(F.lit(0.3))
    elif rule == "default":
        factor = F.when(side < F.lit(0.5), F.lit(2.0)).otherwise(F.lit(0.5))
    elif rule == "threshold":
        factor = F.when(value > F.lit(float(cut)), F.lit(0.7)).otherwise(F.lit(1.5))
    else:
        raise ValueError(f"unknown anomaly rule {rule!r}")
    return F.when(hit < F.lit(float(fraction)), value * factor).otherwise(value)


def inject(
    df: DataFrame,
    field: str,
    fraction: float,
    rule: str,
    key: str,
    draws: Draws,
    cut: float = 3.5,
    salt: str = "",
) -> DataFrame:
    """Hit each row of ``field`` with probability ``fraction`` under ``rule``."""
    tag = f"anomaly:{field}{salt}"
    hit = draws.unit(key, tag, 0)
    side = draws.unit(key, tag, 1)
    return df.withColumn(field, anomaly_column(F.col(field), fraction, rule, hit, side, cut))
