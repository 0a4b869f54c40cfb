"""Global and grouped aggregations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from farelens.functions.conditions import Condition, as_condition
from farelens.names import ColumnOrName, Names, as_column, as_list, quote, quote_all
from farelens.operators.custom import MergeableReducer, WholeGroupReducer
from farelens.operators.keys import filter_groupable_rows, join_on_keys
from farelens.operators.missing import complete_cases, drop_missing, nan_to_null
from farelens.operators.ordering import descending, sort_rows
from farelens.operators.quantiles import PositionalReducer, quantile, reduce_by_position
from farelens.workspace import measure

Statistic = (
    str
    | PositionalReducer
    | MergeableReducer
    | WholeGroupReducer
    | Callable[[pd.Series], float]
)
# A Spark aggregate expression, or a (column name, statistic) pair.
Aggregate = Column | tuple[str, Statistic]


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(as_column(value)), lit(0))


def share(condition: Condition) -> Column:
    """Return the fraction of rows matching the condition. Null results count in the denominator."""
    return try_divide(count_if(as_condition(condition)), F.count("*"))


_BUILT_IN_STATISTICS = {
    "size": lambda column: F.count("*"),
    "count": F.count,
    "sum": total,
    "mean": avg,
    "var": var_samp,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def summarise(
    df: DataFrame,
    by: Names = (),
    /,
    *,
    keep_missing_keys: bool = False,
    **aggregates: Aggregate,
) -> DataFrame:
    """Aggregate to one row per group, or one row overall, with a column per named aggregate.

    Each aggregate is a Spark aggregate Column or a (column name, statistic) pair. A statistic is
    one of size, count, sum, mean, var, std, min, max and median; a `quantile`; a custom reducer;
    or a plain function of a Series, which runs as a `WholeGroupReducer`. All ignore null and NaN.
    """
    keys = as_list(by)
    input_df = nan_to_null(filter_groupable_rows(df, keys, keep_missing_keys))
    built_in: dict[str, Column] = {}
    reducers: dict[str, tuple[str, Statistic]] = {}
    for name, aggregate in aggregates.items():
        resolved = _resolve_aggregate(aggregate)
        (built_in if isinstance(resolved, Column) else reducers)[name] = resolved

    agg_exprs = [aggregate.alias(name) for name, aggregate in built_in.items()]
    summary_df = input_df.groupBy(quote_all(keys)).agg(
        F.count("*").alias("_rows"), *agg_exprs
    )
    if reducers:
        # Each result has at most one row per group, so union + first non-null is a full outer join.
        result_dfs = [summary_df, *_run_reducers(input_df, keys, reducers)]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), result_dfs
        )
        merge_exprs = [
            first(quote(name), ignorenulls=True).alias(name) for name in aggregates
        ]
        summary_df = union_df.groupBy(quote_all(keys)).agg(*merge_exprs)
    return summary_df.select(quote_all([*keys, *aggregates]))


def attach_group_stats(
    df: DataFrame, by: Names, /, **aggregates: Aggregate
) -> DataFrame:
    """Add each group's aggregates to all of its rows; rows with a missing key get null.

    Aggregates first and joins back, because a window would shuffle each group to a single task.
    """
    keys = as_list(by)
    stats = measure(summarise(df, keys, **aggregates))
    return join_on_keys(nan_to_null(df), stats.for_join(), keys, "left")


def value_counts(
    df: DataFrame, columns: Names | None = None, count: str = "count"
) -> DataFrame:
    """Count each distinct row or `columns` combination with no missing values, most frequent first."""
    keys = df.columns if columns is None else as_list(columns)
    counts_df = (
        drop_missing(df, keys).groupBy(quote_all(keys)).agg(F.count("*").alias(count))
    )
    # Most counts are equal, so without tie-breakers the sort would be skewed onto one task.
    return sort_rows(counts_df, [descending(count), *keys])


def box_stats(
    df: DataFrame,
    by: Names,
    column: str,
    iqr_multiplier: float = 1.5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute box plot statistics over each group's finite values (Tukey 1977).

    Fences lie `iqr_multiplier` interquartile ranges outside the box, and a value within `tolerance`
    of a fence is not an outlier. Each whisker ends at the furthest non-outlier, but never inside
    the box.
    """
    keys = as_list(by)
    values_df = complete_cases(df, [*keys, column]).select(
        *quote_all(keys), as_column(column).cast("double").alias("_value")
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = summarise(
        values_df, keys, **{n: ("_value", quantile(q)) for n, q in quartiles.items()}
    )

    value = col("_value")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier + tolerance
    is_inlier = value.between(q1 - margin, q3 + margin)
    return (
        join_on_keys(values_df, measure(quartiles_df).for_join(), keys)
        .groupBy(*quote_all(keys), *quartiles)
        .agg(
            F.count("*").alias("n"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
        .select(
            *quote_all(keys),
            "n",
            *quartiles,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )


def _resolve_aggregate(aggregate: Aggregate) -> Aggregate:
    """Resolve statistic names and plain functions to Spark aggregates or reducers."""
    if isinstance(aggregate, Column):
        return aggregate
    column, statistic = aggregate
    if statistic == "median":
        return column, quantile(0.5)
    if isinstance(statistic, str):
        if statistic not in _BUILT_IN_STATISTICS:
            raise ValueError(
                f"unknown statistic {statistic!r}; use median, {', '.join(_BUILT_IN_STATISTICS)}"
            )
        return _BUILT_IN_STATISTICS[statistic](as_column(column))
    return column, WholeGroupReducer(statistic) if callable(statistic) else statistic


def _run_reducers(
    df: DataFrame, keys: Sequence[str], reducers: dict[str, tuple[str, Statistic]]
) -> list[DataFrame]:
    """Return DataFrames of group keys and results. Positional reducers share passes per column."""
    if not keys:
        df, keys = df.withColumn("_table", lit(0)), ["_table"]
    result_dfs = []
    positional: dict[str, dict[str, PositionalReducer]] = defaultdict(dict)
    for name, (column, reducer) in reducers.items():
        if isinstance(reducer, PositionalReducer):
            positional[column][name] = reducer
        else:
            result_dfs.append(
                reducer.reduce(df, keys, column).withColumnRenamed("_result", name)
            )
    return result_dfs + [
        reduce_by_position(df, keys, c, group) for c, group in positional.items()
    ]
