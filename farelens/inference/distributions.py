"""Scalar tail probabilities and critical values for a fitted model's test statistics."""

from __future__ import annotations

import math
from statistics import NormalDist


def two_sided_p(statistic: float, degrees: float = math.inf) -> float:
    """Return the two-sided p-value under Student's t, or the normal if `degrees` is infinite."""
    if math.isinf(degrees):
        return math.erfc(abs(statistic) / math.sqrt(2))
    return f_upper_tail(statistic * statistic, 1, degrees)


def critical_value(confidence: float, degrees: float = math.inf) -> float:
    """Return the half-width of a two-sided confidence interval, in standard errors."""
    low = NormalDist().inv_cdf(0.5 + confidence / 2)
    if math.isinf(degrees):
        return low
    if not degrees > 0:
        return math.nan
    high = 2 * low
    while two_sided_p(high, degrees) > 1 - confidence:
        low, high = high, 2 * high
    while (middle := (low + high) / 2) not in (low, high):
        if two_sided_p(middle, degrees) > 1 - confidence:
            low = middle
        else:
            high = middle
    return middle


def f_upper_tail(
    statistic: float, numerator_degrees: float, denominator_degrees: float
) -> float:
    """Return the upper-tail probability (survival function) of the F distribution."""
    if not (statistic >= 0 and numerator_degrees > 0 and denominator_degrees > 0):
        return math.nan
    a = denominator_degrees / 2
    b = numerator_degrees / 2
    odds = statistic * b / a
    if odds == 0 or math.isinf(odds):
        return float(odds == 0)
    if odds > (b + 1) / (a + 1):
        return _incomplete_beta(a, b, odds)
    return 1 - _incomplete_beta(b, a, 1 / odds)


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta function at 1 / (1 + odds), by DLMF 8.17.22."""
    x, one_minus_x = 1 / (1 + odds), odds / (1 + odds)
    fraction = 1.0
    for m in range(200 + int(4 * math.sqrt(min(a, b))), -1, -1):
        even_term = (
            (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / fraction
        )
        numer = (a + m) * (a + b + m)
        denom = (a + 2 * m) * (a + 2 * m + 1)
        # Avoid catastrophic cancellation in `denom - numer * x` near x = 1, which occurs with
        # very many degrees of freedom.
        exact_diff = a * (2 * m + 1 - b) + m * (3 * m + 2 - b)
        diff = exact_diff + numer * one_minus_x if x > 0.5 else denom - numer * x
        fraction = (even_term + diff / denom) / (1 + even_term)
    log_prefactor = -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    return math.exp(log_prefactor) / (a * fraction)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e3:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for the two large terms, whose difference would lose precision.
    total = large + small
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(total) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * total)
