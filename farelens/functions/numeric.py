"""Arithmetic helpers that return null instead of raising when the result is undefined."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nanvl,
    rint,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

from farelens.names import ColumnOrName, as_column


def finite_literal(value: float) -> Column:
    """Create a double literal, or null if the value is NaN or infinite."""
    return lit(value if math.isfinite(value) else None).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0 or the result is NaN."""
    return nanvl(try_divide(as_column(numerator), as_column(denominator)), lit(None))


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round half to even as NumPy does: scale, round to an integer, and scale back.

    Spark's `round` and `bround` use the decimal representation instead, so they round 1.015 to
    1.02. Its binary value is just below the midpoint, so this function returns 1.01.
    """
    scale = 10.0 ** abs(decimals)
    if decimals < 0:
        return rint(as_column(value) / scale) * scale
    return rint(as_column(value) * scale) / scale


def clip_lower(value: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < lower_bound, lower_bound).otherwise(value)


def floor_mod(value: ColumnOrName, divisor: Column | int) -> Column:
    """Return the remainder with the divisor's sign, like Python's `%`; null if the divisor is 0."""
    divisor = lit(divisor)
    remainder = try_mod(as_column(value), divisor)
    signs_differ = (remainder != 0) & ((remainder < 0) != (divisor < 0))
    return when(signs_differ, remainder + divisor).otherwise(remainder)


def exact_square(value: ColumnOrName) -> Column:
    """Square an integer without converting to floating point; return null on overflow."""
    return try_multiply(as_column(value), as_column(value))
