"""Missing value handling. Spark orders NaN above all numbers; this module treats it as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelens.names import Names, as_list, quote, require_columns


def float_columns(df: DataFrame, subset: Names | None = None) -> list[str]:
    """Return the names of the float and double columns, optionally restricted to `subset`."""
    names = df.columns if subset is None else as_list(subset)
    require_columns(df, names)
    return [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and name in names
    ]


def nan_to_null(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace NaN with null in `columns` (default: all columns)."""
    return _rewrite_floats(df, columns, "if(isnan({0}), NULL, {0})")


def non_finite_to_null(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace NaN and infinity with null in `columns` (default: all columns)."""
    return _rewrite_floats(df, columns, "if(abs({0}) < double('inf'), {0}, NULL)")


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate that is true where `column` is null or NaN."""
    name = quote(column)
    is_float = bool(float_columns(df, column))
    return expr(f"{name} IS NULL OR isnan({name})" if is_float else f"{name} IS NULL")


def drop_missing(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (default: all columns)."""
    return _filter_non_missing(df, columns, "NOT isnan({0})")


def complete_cases(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Like `drop_missing`, but also drop rows with infinite values, as model fitting requires."""
    return _filter_non_missing(df, columns, "abs({0}) < double('inf')")


def _rewrite_floats(df: DataFrame, columns: Names | None, template: str) -> DataFrame:
    float_names = float_columns(df, columns)
    if not float_names:
        return df
    return df.withColumns(
        {name: expr(template.format(quote(name))) for name in float_names}
    )


def _filter_non_missing(
    df: DataFrame, columns: Names | None, float_predicate: str
) -> DataFrame:
    names = df.columns if columns is None else as_list(columns)
    predicates = [f"{quote(name)} IS NOT NULL" for name in names]
    predicates += [
        float_predicate.format(quote(name)) for name in float_columns(df, names)
    ]
    return df.where(" AND ".join(predicates)) if predicates else df
