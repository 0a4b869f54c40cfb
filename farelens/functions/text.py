"""Locale-independent number formatting with round-half-to-even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace

from farelens.names import ColumnOrName, as_column


def format_thousands(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. 1370 as `1,370`."""
    return format_number(as_column(value), decimals)


def fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format a number in fixed-point notation, e.g. 1370.25 with one decimal as `1370.2`."""
    return replace(format_thousands(value, decimals), lit(","), lit(""))


def percent(fraction: ColumnOrName, decimals: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 0.625 as `62.5%`."""
    return concat(fixed(as_column(fraction) * 100, decimals), lit("%"))
