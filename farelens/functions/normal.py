"""The standard normal distribution as column expressions, accurate far into the tails.

Spark has no `erf` function. The Mills ratio Q(z) / phi(z) is smooth on [0, inf), and after the
change of variable t = (z - 5) / (z + 5) a short Chebyshev series approximates it to about 14 digits
(Shepherd and Laframboise 1981).
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, least, lit

from farelens.names import quote

LOG_SQRT_TWO_PI = 0.5 * math.log(2 * math.pi)

_SERIES_SHIFT = 5.0
_SERIES_DEGREE = 21


def mills_ratio(name: str) -> Column:
    """Return the Mills ratio (upper tail probability / density) at the column's absolute value."""
    shifted = f"(abs({quote(name)}) + {_SERIES_SHIFT}D)"
    t = f"(1 - {2 * _SERIES_SHIFT}D / {shifted})"
    *lower_coefficients, series = (
        f"{coefficient!r}D" for coefficient in _series_coefficients()
    )
    for coefficient in reversed(lower_coefficients):
        series = f"({series} * {t} + {coefficient})"
    return expr(f"{series} / {shifted}")


def density(name: str) -> Column:
    """Return the standard normal PDF of the named column."""
    return expr(f"exp(-0.5D * {quote(name)} * {quote(name)} - {LOG_SQRT_TWO_PI!r}D)")


def two_sided_p(name: str) -> Column:
    """Return the two-sided p-value for the z-score in the named column."""
    capped_ratio = least(mills_ratio(name), lit(math.sqrt(math.pi / 2)))
    return 2 * density(name) * capped_ratio


def cdf(name: str) -> Column:
    """Return the standard normal CDF of the named column."""
    is_positive = (col(quote(name)) > 0).cast("double")
    return is_positive + (0.5 - is_positive) * two_sided_p(name)


@cache
def _series_coefficients() -> list[float]:
    """Return polynomial coefficients in t for (z + 5) times the Mills ratio, lowest degree first."""

    def scaled_ratio(t: float) -> float:
        z = _SERIES_SHIFT * (1 + t) / (1 - t)
        return (z + _SERIES_SHIFT) * _exact_mills_ratio(z)

    chebyshev_coefficients = chebyshev.chebinterpolate(
        np.vectorize(scaled_ratio), _SERIES_DEGREE
    )
    return chebyshev.cheb2poly(chebyshev_coefficients).tolist()


def _exact_mills_ratio(z: float) -> float:
    if z < 3:
        return 0.5 * math.erfc(z / math.sqrt(2)) * math.exp(z * z / 2 + LOG_SQRT_TWO_PI)
    # Use Laplace's continued fraction to avoid overflow and underflow.
    denominator = z
    for depth in range(200, 0, -1):
        denominator = z + depth / denominator
    return 1 / denominator
