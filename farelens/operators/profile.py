"""Data profiling: table shape, column types, missing value counts and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from farelens.names import Names, as_list, quote
from farelens.operators.aggregate import Statistic, summarise
from farelens.operators.missing import is_missing, non_finite_to_null
from farelens.operators.quantiles import quantile
from farelens.operators.stacking import union_with_label

DESCRIBE_STATISTICS: Mapping[str, Statistic] = {
    "n": "count",
    "total": "sum",
    "mean": "mean",
    "std": "std",
    "minimum": "min",
    "p25": quantile(0.25),
    "p50": quantile(0.5),
    "p75": quantile(0.75),
    "maximum": "max",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `name` and `n_rows`."""
    counts = {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label(counts, "name")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its position, kind and missing values, and the table's shape."""
    missing_counts = array(*(count_if(is_missing(df, name)) for name in df.columns))
    counts = df.agg(count("*").alias("n_rows"), missing_counts.alias("missing"))
    type_categories = [get_type_category(field.dataType) for field in df.schema]
    return counts.select("n_rows", posexplode("missing")).select(
        get(lit(df.columns), "pos").alias("column_name"),
        col("pos").alias("column_index"),
        get(lit(type_categories), "pos").alias("kind"),
        "n_rows",
        lit(len(type_categories)).alias("n_columns"),
        col("col").alias("n_missing"),
    )


def get_type_category(data_type: DataType) -> str:
    """Return the name of a data type, ignoring bit width and time zone."""
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, (FloatType, DoubleType)):
        return "float"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.typeName()


def describe(
    df: DataFrame,
    columns: Names | None = None,
    statistics: Mapping[str, Statistic] = DESCRIBE_STATISTICS,
) -> DataFrame:
    """Summarize the finite values of `columns` (default: all numeric), one row per column.

    Unlike `DataFrame.summary`, quantiles are exact and the results are numeric.
    """
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    names = numeric if columns is None else as_list(columns)
    casts_sql = ", ".join(f"double({quote(name)})" for name in names)
    long_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (position, value)")
    # A null placeholder per column keeps that column in the result even if the input is empty.
    placeholders = df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id)", "double(NULL)"
    )
    stats_df = summarise(
        non_finite_to_null(long_df).union(placeholders),
        "position",
        **{name: ("value", statistic) for name, statistic in statistics.items()},
    )
    column_name = get(lit(names), "position").alias("column_name")
    return stats_df.select(column_name, *map(quote, statistics))
