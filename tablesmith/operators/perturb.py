"""Apply the perturbation steps of a spec, in step order, to any DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.draws import Draws
from ..specs import PerturbStep, TrendSpec
from . import anomalies, noise, trend


def step_salt(step: PerturbStep) -> str:
    """Draws of a step depend on its number, so one field can be perturbed twice."""
    return f"#{step.step}"


def apply_step(
    df: DataFrame,
    step: PerturbStep,
    key: str,
    draws: Draws,
    trends: dict[str, TrendSpec] | None = None,
    cut: float = 3.5,
) -> DataFrame:
    salt = step_salt(step)
    if step.operation == "noise":
        return noise.jitter(df, step.field, step.level, key, draws, salt)
    if step.operation == "scaled_noise":
        if not step.source_field:
            raise ValueError(f"step {step.step}: scaled_noise needs a source field")
        return noise.source_scaled_noise(df, step.source_field, step.field, step.level, key, draws, salt)
    if step.operation == "anomaly":
        return anomalies.inject(df, step.field, step.level, step.rule or "default", key, draws, cut, salt)
    if step.operation == "seasonality":
        spec = (trends or {}).get(step.field)
        if spec is None:
            return trend.seasonality(df, step.field, step.level)
        return trend.seasonality(
            df, step.field, step.level, spec.time_field, spec.anchor_year, spec.period
        )
    raise ValueError(f"step {step.step}: unknown operation {step.operation!r}")


def apply_steps(
    df: DataFrame,
    steps: list[PerturbStep] | tuple[PerturbStep, ...],
    key: str,
    draws: Draws,
    trends: dict[str, TrendSpec] | None = None,
) -> DataFrame:
    for step in sorted(steps, key=lambda s: s.step):
        df = apply_step(df, step, key, draws, trends)
    return df
