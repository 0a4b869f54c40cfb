"""Python list and set semantics for array columns. A null array always yields null."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    greatest,
    lit,
    sequence,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from farelens.names import ColumnOrName, as_column


def array_literal_sql(numbers: Iterable[float], element_type: str) -> str:
    """Build SQL for a numeric array literal. Unlike `lit`, it scales to thousands of elements."""
    return f"try_cast(split('{','.join(map(str, numbers))}', ',') AS ARRAY<{element_type}>)"


def get_item(values: ColumnOrName, index: int) -> Column:
    """Return `values[index]` (zero-based, from the end if negative), or null if out of range."""
    return try_element_at(as_column(values), lit(index + 1 if index >= 0 else index))


def slice_list(
    values: ColumnOrName, start: int | None = None, stop: int | None = None
) -> Column:
    """Return `values[start:stop]`: half-open, zero-based, and clamped to the array bounds."""
    values = as_column(values)
    length = array_size(values)

    def resolve_index(bound: int) -> Column:
        return lit(bound) if bound >= 0 else greatest(length + bound, lit(0))

    start_index = resolve_index(start or 0)
    stop_index = length if stop is None else resolve_index(stop)
    return F.slice(values, start_index + 1, greatest(stop_index - start_index, lit(0)))


def integer_range(start: Column | int, stop: Column | int) -> Column:
    """Return `range(start, stop)`. Unlike `sequence`, it excludes `stop` and never descends."""
    start, stop = lit(start), lit(stop)
    return when(start < stop, sequence(start, stop - 1)).when(start >= stop, array())


def comprehension(
    values: ColumnOrName,
    function: Callable[[Column], Column] | None = None,
    where: Callable[[Column], Column] | None = None,
) -> Column:
    """Return `[function(x) for x in values if where(x)]`, skipping null elements."""
    filtered = array_compact(as_column(values))
    if where is not None:
        filtered = F.filter(filtered, where)
    return filtered if function is None else transform(filtered, function)


def list_mean(values: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    non_null = array_compact(as_column(values))
    total = aggregate(non_null, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, array_size(non_null))


def sorted_set(values: ColumnOrName) -> Column:
    """Return `sorted(set(values))`, excluding null elements."""
    return sort_array(array_compact(array_distinct(as_column(values))))


def set_add(values: ColumnOrName, value: Any) -> Column:
    """Add `value` to the array and return the sorted, distinct, non-null elements."""
    return sorted_set(array_append(as_column(values), value))


def contains(values: ColumnOrName, value: Any) -> Column:
    """Return `value in values`. Unlike `array_contains`, a miss is false even with null elements."""
    return array_position(as_column(values), value) > 0
