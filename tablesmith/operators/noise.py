"""Noise: multiplicative jitter and zero-mean noise scaled by a source column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import Draws


def jitter_column(value: Column, level: float, u: Column) -> Column:
    """``value * (1 + (u - 0.5) * level)``: level 0.1 moves a value by at most 5% either way."""
    return value * (F.lit(1.0) + (u - F.lit(0.5)) * F.lit(float(level)))


def jitter(
    df: DataFrame, field: str, level: float, key: str, draws: Draws, salt: str = ""
) -> DataFrame:
    """Uniform multiplicative noise on ``field``; zero and null are unchanged."""
    u = draws.unit(key, f"noise:{field}{salt}")
    return df.withColumn(field, jitter_column(F.col(field), level, u))


def source_scaled_noise(
    df: DataFrame,
    source: str,
    target: str,
    level: float,
    key: str,
    draws: Draws,
    salt: str = "",
) -> DataFrame:
    """``target + (source - mean(source)) * level * (u - 0.5)``.

    The noise has zero mean for every source value, so it widens the spread
    of ``target`` without adding correlation. The mean runs over all non-null
    sources of the whole input as a scalar subquery, evaluated once per query.
    A null source or target gives null.
    """
    if df.isStreaming:
        raise ValueError("source-scaled noise needs a whole-table mean and cannot run on a stream")
    mean = df.select(F.avg(F.col(source).cast("double"))).scalar()
    u = draws.unit(key, f"scaled:{target}{salt}")
    noise = (F.col(source) - mean) * F.lit(float(level)) * (u - F.lit(0.5))
    return df.withColumn(target, F.col(target) + noise)
