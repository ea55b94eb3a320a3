"""Trends over a time column: a linear replacement, a seasonal factor and the
trend curve as a new value.

Time runs backwards from an anchor year: ``t = anchor - time``, so with a
positive slope earlier years get larger values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import Draws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def years_before(time: Column | str, anchor: int) -> Column:
    return F.lit(anchor) - _col(time)


def seasonal_factor(t: Column, amplitude: float, period: float = 10.0) -> Column:
    """``1 + amplitude * sin(2 pi t / period)``."""
    return F.lit(1.0) + F.lit(amplitude) * F.sin(F.lit(2.0 * math.pi) * t / F.lit(period))


def linear_trend(
    df: DataFrame,
    field: str,
    base_value: float,
    yearly_increase: float,
    time: str = "graduation_year",
    anchor: int = 2023,
) -> DataFrame:
    """Replace ``field`` by ``base + slope * t`` where the time is known; keep it elsewhere."""
    t = years_before(time, anchor)
    value = F.lit(float(base_value)) + F.lit(float(yearly_increase)) * t
    return df.withColumn(field, F.when(F.col(time).isNotNull(), value).otherwise(F.col(field)))


def seasonality(
    df: DataFrame,
    field: str,
    amplitude: float,
    time: str = "graduation_year",
    anchor: int = 2023,
    period: float = 10.0,
) -> DataFrame:
    """Multiply ``field`` by the seasonal factor; a null time or value gives null."""
    t = years_before(time, anchor)
    return df.withColumn(field, F.col(field) * seasonal_factor(t, amplitude, period))


def trend_curve(
    time: Column | str,
    base_value: float,
    yearly_increase: float,
    anchor: int = 2023,
    seasonal_amplitude: float | None = None,
    period: float = 10.0,
) -> Column:
    """``base + slope * t``, times the seasonal factor when an amplitude is set; null time gives null."""
    t = years_before(time, anchor)
    value = F.lit(float(base_value)) + F.lit(float(yearly_increase)) * t
    if seasonal_amplitude is not None:
        value = value * seasonal_factor(t, seasonal_amplitude, period)
    return value


def noisy_trend_curve(
    time: Column | str,
    base_value: float,
    yearly_increase: float,
    noise_amplitude: float,
    key: Column | str,
    draws: Draws,
    tag: str,
    anchor: int = 2023,
    seasonal_amplitude: float | None = None,
    period: float = 10.0,
) -> Column:
    """The trend curve times a keyed factor uniform on [1 - a/2, 1 + a/2]."""
    curve = trend_curve(time, base_value, yearly_increase, anchor, seasonal_amplitude, period)
    u = draws.unit(key, tag)
    return curve * (F.lit(1.0) + (u - F.lit(0.5)) * F.lit(float(noise_amplitude)))
