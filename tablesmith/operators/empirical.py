"""Distribution functions kept as quantiles, and values drawn from them.

Unlike a fitted family, quantiles follow any shape: several peaks, long tails and values that many rows share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from .metadata import normal_cdf

#: Equal steps of the distribution function between stored quantiles.
STEPS = 1000


def _constant(numbers: Iterable[float]) -> Column:
    """An array of constants that is one small expression until Spark folds it, instead of one expression per number."""
    return F.split(F.lit(",".join(map(repr, map(float, numbers)))), ",").cast("array<double>")


def quantiles(value: Column) -> Column:
    """Aggregate: the ``STEPS`` + 1 quantiles of ``value`` from minimum to maximum, null without values."""
    return F.percentile_approx(value, _constant(i / STEPS for i in range(STEPS + 1)), F.lit(20 * STEPS))


@dataclass(frozen=True)
class Empirical:
    """A distribution given by evenly spaced quantiles; values between two of them are interpolated.

    ``digits`` rounds to the precision of the real values; without quantiles every value is null.
    """

    points: tuple[float, ...]
    digits: int | None = None

    def at(self, u: Column) -> Column:
        """The value below which a share ``u`` of all values lies; ``u`` is inside (0, 1)."""
        if not self.points:
            return F.lit(None).cast("double")
        steps = len(self.points) - 1
        points = _constant(self.points)
        step = F.least(F.floor(u * steps), F.lit(steps - 1)).cast("int")
        low = F.get(points, step)
        value = low + (u * steps - step) * (F.get(points, step + 1) - low)
        return value if self.digits is None else F.round(value, self.digits)

    def column(self, z: Column) -> Column:
        """Values for standard normal draws."""
        return self.at(F.greatest(F.lit(0.0), F.least(F.lit(1.0), normal_cdf(z))))

    def transform(self, z: np.ndarray) -> np.ndarray:
        u = 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
        return np.interp(u, np.linspace(0.0, 1.0, len(self.points)), self.points)
