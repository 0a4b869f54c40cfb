"""Helpers for formatting fitted model results as report tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from farelens.functions.numeric import finite_literal
from farelens.inference.coefficients import Estimate
from farelens.inference.scoring import UNSEEN_LEVEL
from farelens.sources.results import create_dataframe_from_dicts, infer_schema


def build_coefficient_table(
    spark: SparkSession,
    estimates: Iterable[Estimate],
    columns: Sequence[str],
    **summary_stats: float | int | bool,
) -> DataFrame:
    """Return one row per term with the selected `columns`, plus `summary_stats` on every row.

    The test statistic can be selected as either `t` or `z`.
    """
    rows = [
        asdict(e) | {"t": e.statistic, "z": e.statistic} | summary_stats
        for e in estimates
    ]
    sample_row = {"term": ""} | dict.fromkeys(columns, 0.0) | summary_stats
    return create_dataframe_from_dicts(spark, rows, infer_schema(sample_row))


def select_coefficients(
    terms: DataFrame, columns: Sequence[str], **summary_stats: float | int | bool
) -> DataFrame:
    """Format a DataFrame of regression terms in the same layout as `build_coefficient_table`."""
    selected_cols = [
        col("statistic" if name in ("t", "z") else name).alias(name) for name in columns
    ]
    return terms.select(
        "term",
        *selected_cols,
        *(_summary_stat_literal(v).alias(name) for name, v in summary_stats.items()),
    )


def city_status_column() -> Column:
    """Relabel the `UNSEEN_LEVEL` status as `unseen_city`, for models whose only factor is city."""
    status = col("status")
    return when(status == UNSEEN_LEVEL, "unseen_city").otherwise(status).alias("status")


def _summary_stat_literal(value: float | int | bool) -> Column:
    if isinstance(value, float):
        return finite_literal(value)
    return lit(value) if isinstance(value, bool) else lit(value).cast("bigint")
