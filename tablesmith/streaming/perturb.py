"""Perturbation of streams: trends, noise and anomalies are narrow projections
with keyed draws, so a stream gives the same rows as the batch, whatever the
micro-batch sizes and restarts. Operators that need whole-table moments
(source-scaled noise, relationships) refuse streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.draws import Draws
from ..operators import anomalies, noise


def perturb_values(
    df: DataFrame,
    field: str,
    key: str,
    draws: Draws,
    noise_level: float,
    anomaly_fraction: float,
    rule: str = "default",
) -> DataFrame:
    """Multiplicative noise, then independent anomalies, on ``field`` of a batch or stream."""
    out = noise.jitter(df, field, noise_level, key, draws)
    return anomalies.inject(out, field, anomaly_fraction, rule, key, draws)
