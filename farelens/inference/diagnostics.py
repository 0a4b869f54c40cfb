"""Residual diagnostics for autocorrelation and normality."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    exp,
    expr,
    kurtosis,
    lit,
    skewness,
    sort_array,
    struct,
)

from farelens.inference.linear import LinearFit
from farelens.inference.scoring import residuals
from farelens.names import as_column
from farelens.operators.missing import drop_missing
from farelens.operators.ordering import Order, range_partition_and_sort

_RANGE_SCHEMA = "range LONG, first DOUBLE, last DOUBLE, jumps DOUBLE, squares DOUBLE"


def residual_diagnostics(fit: LinearFit, df: DataFrame, order_by: Order) -> DataFrame:
    """Return one row with `durbin_watson` and `jarque_bera` for the model's training data."""
    residuals_df = residuals(fit, df)
    if not fit.solution.ssr:
        # The residuals of a perfect fit are only rounding error, so any pattern is spurious.
        residuals_df = residuals_df.withColumn("residual", lit(0.0))
    normality_df = jarque_bera(residuals_df)
    dw_statistic = durbin_watson(residuals_df, order_by).scalar().alias("durbin_watson")
    return normality_df.select("n", dw_statistic, *normality_df.columns[1:])


def durbin_watson(
    df: DataFrame, order_by: Order, residual: str = "residual"
) -> DataFrame:
    """Return one row with `durbin_watson`, about 2 if consecutive residuals are uncorrelated.

    Each task sums the squared successive differences within one sorted range partition.
    Differences across partition boundaries are added from each partition's first and last values.
    """
    sorted_df = range_partition_and_sort(drop_missing(df, residual), order_by)
    partition_stats_df = sorted_df.select(
        as_column(residual).cast("double")
    ).mapInArrow(_summarise_range, _RANGE_SCHEMA)
    totals_df = partition_stats_df.agg(
        F.sum("jumps").alias("inside"),
        F.sum("squares").alias("squares"),
        sort_array(collect_list(struct("range", "first", "last"))).alias("ends"),
    )
    boundary_diffs_sql = (
        "transform(ends, (own, i) -> coalesce(own.first - get(ends, i - 1).last, 0D))"
    )
    numerator_sql = (
        f"aggregate({boundary_diffs_sql}, inside, (total, jump) -> total + jump * jump)"
    )
    return totals_df.selectExpr(
        f"try_divide({numerator_sql}, squares) AS durbin_watson"
    )


def jarque_bera(df: DataFrame, residual: str = "residual") -> DataFrame:
    """Run the Jarque-Bera normality test on the residuals.

    Returns one row with `n`, `skew`, `kurtosis` (3 if normal), `jarque_bera` and p-value `jb_p`.
    """
    residual_col = as_column(residual)
    moments_df = drop_missing(df, residual).agg(
        count("*").alias("n"),
        skewness(residual_col).alias("skew"),
        (kurtosis(residual_col) + 3).alias("kurtosis"),
    )
    statistic = expr("n / 6 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4)")
    return moments_df.withColumns(
        {"jarque_bera": statistic, "jb_p": exp(-statistic / 2)}
    )


def _summarise_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for values in (batch.column(0).to_numpy() for batch in batches if batch.num_rows):
        if summary is None:
            partition_id = TaskContext.get().partitionId()
            summary = dict(
                range=partition_id,
                first=values[0],
                last=values[0],
                jumps=0.0,
                squares=0.0,
            )
        summary["jumps"] += np.square(np.diff(values, prepend=summary["last"])).sum()
        summary["squares"] += np.square(values).sum()
        summary["last"] = values[-1]
    if summary is not None:
        yield pa.RecordBatch.from_pylist([summary])
