"""Test whether rides from neighborhoods with a higher minority share cost more per mile.

These results are associations. They can show a disparity, but not what causes it.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, hour, stddev_samp, when

from farelens.functions.conditions import indicator
from farelens.functions.numeric import finite, is_finite, safe_divide
from farelens.inference.coefficients import Estimate
from farelens.inference.linear import fit_ols
from farelens.inference.terms import Factor, Model
from farelens.operators.aggregate import summarise
from farelens.operators.columns import derive_columns
from farelens.operators.joins import merge
from farelens.plans.reporting import build_coefficient_table
from farelens.sources.results import create_dataframe_from_dicts, write_tables
from farelens.sources.tables import ensure_parquet_tables, read_table
from farelens.workspace import run_concurrently

# Neighborhoods at or above this minority share are classified as high-minority.
HIGH_MINORITY_THRESHOLD = 0.5
# Effects are reported per ten percentage points of minority share.
TEN_PERCENTAGE_POINTS = 0.1

AUDIT_MODEL = Model(
    "fare_per_mile", ["pct_minority", "distance_mi", "duration_min", Factor("hour")]
)


def disparity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unadjusted fare per mile for high-minority neighborhoods and all others."""
    return summarise(
        _rides_with_exposure(spark, data_dir),
        "high_minority",
        n=count("fare_per_mile"),
        mean=avg("fare_per_mile"),
        median=("fare_per_mile", "median"),
        std=stddev_samp("fare_per_mile"),
    )


def disparity_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare-per-mile gap for high-minority neighborhoods, controlling for distance."""
    rides = _rides_with_exposure(spark, data_dir).where(is_finite("pct_minority"))
    model = Model("fare_per_mile", [Factor("high_minority"), "distance_mi"])
    fit = fit_ols(rides, model, robust="HC3")
    gap = fit.coefficients.estimate("high_minority=1")
    row = {
        "gap": gap.coef,
        "se": gap.se,
        "ci_low": gap.ci_low,
        "ci_high": gap.ci_high,
        "p": gap.p,
        "n": fit.n,
        "n_high": fit.summary.rows_at("high_minority", 1),
    }
    return create_dataframe_from_dicts(spark, [row])


def disparity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress fare per mile on minority share, distance, duration and hour, with HC3 errors.

    Writes and returns `coefficients`. Also writes `rate_summary`, the unadjusted comparison, and
    `finding`, a text summary of the result.
    """
    data_dir = ensure_parquet_tables(spark, data_dir, "rides", "neighborhoods")
    tasks = {
        "fit": partial(
            fit_ols, _rides_with_exposure(spark, data_dir), AUDIT_MODEL, robust="HC3"
        ),
        "summary": partial(disparity_summary, spark, data_dir),
    }
    fit, summary = run_concurrently(spark, tasks).values()
    columns = ["coef", "se", "z", "p", "ci_low", "ci_high"]
    effect = when(col("term") == "pct_minority", col("coef") * TEN_PERCENTAGE_POINTS)
    coefficients = build_coefficient_table(
        spark, fit.coefficients.estimates(), columns, n=fit.n
    )
    finding = _format_slope_summary(fit.coefficients.estimate("pct_minority"))
    tables = {
        "coefficients": coefficients.select(
            "term", *columns, effect.alias("effect_10pp"), "n"
        ),
        "rate_summary": summary,
        "finding": create_dataframe_from_dicts(spark, [{"finding": finding}]),
    }
    return write_tables(spark, output_dir, tables)["coefficients"]


def disparity_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audit's minority share slope with standard errors clustered by neighborhood.

    Minority share varies only between neighborhoods, so rides from the same neighborhood are not
    independent observations. Clustering accounts for this, and usually gives a larger, more
    conservative standard error.
    """
    fit = fit_ols(
        _rides_with_exposure(spark, data_dir), AUDIT_MODEL, cluster="neighborhood_id"
    )
    slope = fit.coefficients.estimate("pct_minority")
    columns = ["coef", "se", "p", "ci_low", "ci_high"]
    return build_coefficient_table(
        spark, [slope], columns, n=fit.n, n_clusters=fit.n_clusters
    )


def _rides_with_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join rides to their neighborhood's minority share and derive the model columns."""
    neighborhoods = read_table(spark, data_dir, "neighborhoods").select(
        "neighborhood_id", "pct_minority"
    )
    return derive_columns(
        merge(
            read_table(spark, data_dir, "rides"),
            neighborhoods,
            "neighborhood_id",
            match_nulls=False,
        ),
        fare_per_mile=safe_divide(finite("fare_usd"), finite("distance_mi")),
        hour=hour("pickup_at"),
        high_minority=indicator(col("pct_minority") >= HIGH_MINORITY_THRESHOLD),
    )


def _format_slope_summary(slope: Estimate) -> str:
    if math.isnan(slope.se):
        return (
            "The rides do not allow minority share to be told apart from the controls."
        )
    effect, ci_low, ci_high = (
        TEN_PERCENTAGE_POINTS * value
        for value in (slope.coef, slope.ci_low, slope.ci_high)
    )
    return (
        "At equal distance, duration and hour, ten percentage points more minority share go with"
        f" a fare per mile that differs by {effect:+.3f} dollars (95% confidence interval"
        f" {ci_low:+.3f} to {ci_high:+.3f}). This is an association and does not establish a cause."
    )
