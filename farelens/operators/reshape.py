"""Pivot, unpivot and crosstab operators for reshaping between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    expr,
    first,
    lit,
    map_from_arrays,
    raise_error,
    when,
)

from farelens.names import Names, as_column, as_list, quote, quote_all, require_columns
from farelens.operators.aggregate import Aggregate, summarise
from farelens.operators.missing import drop_missing


def pivot_wider(
    df: DataFrame,
    index: Names,
    columns: str,
    values: Names,
    *,
    levels: Sequence[Any] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Pivot to wide format, with one row per `index` and one column per value column and level.

    Missing cells are null. Values are not aggregated: duplicate rows for a cell fail the job.

    Args:
        levels: The values of `columns` to pivot, in order. Inferring them costs an extra pass.
        name: Format string for the output column names, with `level` and `value` fields. Defaults
            to `{level}` for a single value column and `{value}_{level}` for several.
    """
    keys, measures = as_list(index), as_list(values)
    levels = _sorted_levels(df, columns) if levels is None else list(levels)
    name = name or ("{level}" if len(measures) == 1 else "{value}_{level}")
    error = raise_error(
        lit(f"pivot_wider found several rows for one {keys} and {columns}")
    )
    duplicate_check = when(expr("count(1) > 1"), error)
    agg_exprs = [
        duplicate_check.otherwise(first(quote(measure))) for measure in measures
    ]
    wide_df = df.groupBy(quote_all(keys)).pivot(quote(columns), levels).agg(*agg_exprs)

    names_by_level = [
        name.format(level=level, value=m) for level in levels for m in measures
    ]
    names_by_measure = [
        name.format(level=level, value=m) for m in measures for level in levels
    ]
    return wide_df.toDF(*keys, *names_by_level).select(
        quote_all([*keys, *names_by_measure])
    )


def pivot_longer(
    df: DataFrame,
    ids: Names,
    columns: Sequence[str] | Mapping[str, Any] | None = None,
    *,
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot columns into rows, preserving missing values.

    `columns` defaults to all columns except `ids`. If it is a mapping, its values replace the
    column names in `variable` and do not have to be strings.
    """
    keys = as_list(ids)
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    require_columns(df, [*keys, *columns])
    long_df = df.unpivot(quote_all(keys), quote_all(columns), variable, value)
    if not isinstance(columns, Mapping):
        return long_df
    label_map = map_from_arrays(lit(list(columns)), lit(list(columns.values())))
    return long_df.withColumn(variable, element_at(label_map, as_column(variable)))


def crosstab(
    df: DataFrame,
    rows: Names,
    columns: str,
    /,
    *,
    levels: Sequence[Any] | None = None,
    count: str | None = "n",
    **aggregates: Aggregate,
) -> DataFrame:
    """Cross-tabulate row counts and optional aggregates, excluding missing keys and totals.

    Columns are named `<count>_<level>` and `<aggregate>_<level>`. Empty cells have a count of 0 and
    null aggregates. If `levels` is given, rows with any other level are dropped.
    """
    keys = as_list(rows)
    levels = (
        _sorted_levels(drop_missing(df, keys), columns)
        if levels is None
        else list(levels)
    )
    counts: dict[str, Column] = {} if count is None else {count: F.count("*")}
    aggregated = summarise(
        df.where(as_column(columns).isin(levels)),
        [*keys, columns],
        **counts,
        **aggregates,
    )
    wide_df = pivot_wider(
        aggregated,
        keys,
        columns,
        [*counts, *aggregates],
        levels=levels,
        name="{value}_{level}",
    )
    count_cols = [f"{name}_{level}" for name in counts for level in levels]
    return wide_df.withColumns(
        {name: expr(f"coalesce({quote(name)}, 0)") for name in count_cols}
    )


def _sorted_levels(df: DataFrame, column: str) -> list[Any]:
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_df = drop_missing(df, column).select(quote(column)).distinct()
    rows = distinct_df.orderBy(quote(column)).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{column} has over {limit:,} values, too many to become columns"
        )
    return [row[0] for row in rows]
