"""Null-safe boolean logic: a predicate on a null value is false, so its negation is true.

In SQL such a predicate is null, which silently excludes the row from a filter or a denominator.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from farelens.names import ColumnOrName, as_column

Condition = Column | str


def as_condition(condition: Condition) -> Column:
    """Convert a condition given as a Column or a Spark SQL string to a Column."""
    return expr(condition) if isinstance(condition, str) else condition


def holds(condition: Condition) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(as_condition(condition), lit(False))


def negate(condition: Condition) -> Column:
    """True wherever the condition does not hold, missing values included."""
    return ~holds(condition)


def not_in(value: ColumnOrName, values: Iterable[Any]) -> Column:
    """Return true where the value is null or not in `values`."""
    return negate(as_column(value).isin(*values))


def indicator(condition: Condition) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return holds(condition).cast("int")


def if_else(condition: Condition, then: Any, otherwise: Any) -> Column:
    """Return `then` where the condition is true, else `otherwise`; each is a Column or literal."""
    return when(as_condition(condition), then).otherwise(otherwise)


def first_match(cases: Sequence[tuple[Condition, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true, or `default` if none match."""
    result = lit(default)
    for condition, value in reversed(cases):
        result = if_else(condition, value, result)
    return result
