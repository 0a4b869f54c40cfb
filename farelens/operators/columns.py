"""Select, rename and derive columns. Referencing an unknown column always raises an error."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from farelens.functions.conditions import Condition, if_else
from farelens.functions.numeric import round_half_even
from farelens.names import Names, as_column, as_list, quote_all, require_columns
from farelens.operators.missing import float_columns, nan_to_null


def select_columns(
    df: DataFrame,
    names: Names = (),
    *,
    like: str | None = None,
    positions: slice | None = None,
) -> DataFrame:
    """Select columns by name, by the substring `like`, or by `positions`.

    With only `names`, columns are returned in the order given. With `like` or `positions`, they
    are deduplicated and returned in schema order.
    """
    selected = as_list(names)
    require_columns(df, selected)
    if like is None and positions is None:
        return df.select(quote_all(selected))
    if like is not None:
        selected += [name for name in df.columns if like in name]
    if positions is not None:
        selected += df.columns[positions]
    return df.select(quote_all(name for name in df.columns if name in selected))


def drop_columns(df: DataFrame, names: Names) -> DataFrame:
    """Drop the named columns."""
    to_drop = as_list(names)
    require_columns(df, to_drop)
    return df.drop(*to_drop)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two names can be swapped."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend `prefix` to every column name, including key columns."""
    return df.toDF(*(prefix + name for name in df.columns))


def derive_columns(
    df: DataFrame, /, **columns: Column | Callable[[DataFrame], Column] | Any
) -> DataFrame:
    """Add or replace columns in order, so that each can reference earlier ones.

    Each value is a Column, a literal, or a function from the current DataFrame to a Column. NaN in
    the input is first converted to null, so that it never satisfies a comparison.
    """
    df = nan_to_null(df)
    for name, value in columns.items():
        is_function = callable(value) and not isinstance(value, Column)
        df = df.withColumn(name, value(df) if is_function else lit(value))
    return df


def update_where(
    df: DataFrame, condition: Condition, /, **values: Column | Any
) -> DataFrame:
    """Update the given columns only on rows that match the condition."""
    require_columns(df, values)
    updates = {
        name: if_else(condition, value, as_column(name))
        for name, value in values.items()
    }
    return nan_to_null(df).withColumns(updates)


def round_columns(
    df: DataFrame, decimals: int, columns: Names | None = None
) -> DataFrame:
    """Round all floating-point columns, or those named, using half-even rounding."""
    float_names = float_columns(df, columns)
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in float_names}
    )
