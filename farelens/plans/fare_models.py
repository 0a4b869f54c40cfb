"""Least-squares fare models with standard errors, diagnostics and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelens.functions.numeric import finite_literal
from farelens.inference.crossed import fit_crossed
from farelens.inference.diagnostics import residual_diagnostics
from farelens.inference.effects import AbsorbedFit
from farelens.inference.level_lines import contrast_lines
from farelens.inference.level_ols import fit_level_ols
from farelens.inference.leverage import fit_crossed_robust
from farelens.inference.linear import fit_ols, fit_ols_models
from farelens.inference.lines import compare_lines, fit_lines
from farelens.inference.scoring import predict, residuals
from farelens.inference.terms import Factor, Model
from farelens.inference.two_way import fit_two_way
from farelens.names import as_list
from farelens.operators.missing import drop_missing
from farelens.plans.features import SECOND_CITY
from farelens.plans.reporting import (
    city_status_column,
    select_coefficients,
    build_coefficient_table,
)
from farelens.sources.results import create_dataframe_from_dicts
from farelens.sources.tables import read_table
from farelens.workspace import run_concurrently

CITY = Factor("city")

DISTANCE_MODEL = Model("fare_usd", ["distance_mi"])
TRIP_MODEL = DISTANCE_MODEL.adding("duration_min", "surge_mult")
FARE_MODEL = DISTANCE_MODEL.adding("duration_min", CITY)

ROBUST_COLUMNS = ["coef", "se", "z", "p"]


def fare_model_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance, duration and city, with HC3 standard errors and a joint Wald test."""
    fit = fit_level_ols(read_table(spark, data_dir, "rides"), FARE_MODEL, robust="HC3")
    summary_stats = {"r_squared": fit.r_squared, "wald_f": fit.f_stat, "n": fit.n}
    return select_coefficients(fit.terms(), ROBUST_COLUMNS, **summary_stats)


def fare_ols_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance, duration and surge, with classical standard errors."""
    fit = fit_ols(read_table(spark, data_dir, "rides"), TRIP_MODEL)
    columns = ["coef", "se", "t", "p", "ci_low", "ci_high"]
    return build_coefficient_table(
        spark, fit.coefficients.estimates(), columns, n=fit.n
    )


def fare_ols_baseline_hc2(
    spark: SparkSession, data_dir: str, baseline: str = SECOND_CITY
) -> DataFrame:
    """Estimate each city's fare difference from `baseline`, controlling for distance.

    Uses HC2 standard errors. Fails if the baseline city has no valid rides.
    """
    model = DISTANCE_MODEL.adding(Factor("city", baseline))
    fit = fit_level_ols(read_table(spark, data_dir, "rides"), model, robust="HC2")
    return select_coefficients(
        fit.terms(), ["coef", "se", "ci_low", "ci_high"], n=fit.n
    )


def fare_ols_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's fare intercept and distance slope as contrasts with the first city."""
    terms, n = contrast_lines(
        read_table(spark, data_dir, "rides"), "fare_usd", "distance_mi", CITY
    )
    return select_coefficients(terms, ["coef", "se", "t", "p"], n=n)


def fare_ols_no_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on raw and derived columns with no intercept, so `r_squared` is uncentred."""
    distance = col("distance_mi")
    surge = col("surge_mult")
    computed = {"distance_sq": distance * distance, "distance_surge": distance * surge}
    terms = ["distance_mi", "duration_min", *computed]
    model = Model("fare_usd", terms, intercept=False, computed=computed)
    fit = fit_ols(read_table(spark, data_dir, "rides"), model)
    estimates = fit.coefficients.estimates()
    return build_coefficient_table(
        spark, estimates, ["coef", "se", "t"], r_squared=fit.r_squared, n=fit.n
    )


def fare_ols_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fare on distance, duration and surge, with standard errors clustered by driver."""
    fit = fit_ols(read_table(spark, data_dir, "rides"), TRIP_MODEL, cluster="driver_id")
    estimates = fit.coefficients.estimates()
    columns = [*ROBUST_COLUMNS, "ci_low", "ci_high"]
    return build_coefficient_table(
        spark, estimates, columns, n=fit.n, n_clusters=fit.n_clusters
    )


def fare_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price per mile with driver and city fixed effects.

    Reports both classical and clustered standard errors.
    """
    fit = fit_crossed(
        read_table(spark, data_dir, "rides"), DISTANCE_MODEL, "driver_id", "city"
    )
    classical = fit.classical.estimate("distance_mi")
    row = {
        "coef": classical.coef,
        "se_classical": classical.se,
        "se_cluster": fit.clustered.estimate("distance_mi").se,
        "n": fit.n,
        "n_drivers": fit.n_units,
        "n_cities": fit.n_levels,
        "design_rank": fit.rank,
    }
    return create_dataframe_from_dicts(spark, [row])


def fare_two_way_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price per mile with driver and city fixed effects and HC3 inference.

    Leverage is computed from the full design matrix. `n_leverage_one` counts the rides that are
    fitted exactly, such as a driver's only ride, which do not contribute to the standard error.
    """
    rides = read_table(spark, data_dir, "rides")
    fit = fit_crossed_robust(rides, DISTANCE_MODEL, "driver_id", "city")
    slope = asdict(fit.coefficients.estimate("distance_mi"))
    row = {name: slope[name] for name in ("coef", "se", "ci_low", "ci_high", "p")}
    counts = {"n": fit.n, "n_leverage_one": fit.n_leverage_one, "design_rank": fit.rank}
    return create_dataframe_from_dicts(spark, [row | counts])


def driver_fare_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver effects from `fare_fixed_effects`: base fares net of distance and city."""
    rides = read_table(spark, data_dir, "rides")
    fit = fit_crossed(rides, DISTANCE_MODEL, "driver_id", "city", with_effects=True)
    return fit.unit_effects.withColumnRenamed("unit", "driver_id")


def surge_premium_within_driver(
    spark: SparkSession, data_dir: str, cluster_by: Sequence[str] = ("city", "rider_id")
) -> DataFrame:
    """Estimate the within-driver surge premium, controlling for distance and duration.

    Returns one row per term and `cluster_by` column, with the standard error clustered by that
    column. Rides missing any of those columns are dropped, so the point estimates are identical.
    """
    rides = drop_missing(read_table(spark, data_dir, "rides"), cluster_by)
    fit = AbsorbedFit(rides, TRIP_MODEL, "driver_id", many_units=True)
    jobs = {name: partial(fit.clustered, name) for name in as_list(cluster_by)}
    rows = [
        asdict(estimate)
        | {
            "cluster_by": name,
            "n": fit.n,
            "n_clusters": n_clusters,
            "design_rank": fit.rank,
        }
        for name, (coefficients, n_clusters) in run_concurrently(spark, jobs).items()
        for estimate in coefficients.estimates()
    ]
    schema = (
        "cluster_by STRING, term STRING, coef DOUBLE, se DOUBLE, p DOUBLE, ci_low DOUBLE,"
        " ci_high DOUBLE, n BIGINT, n_clusters BIGINT, design_rank BIGINT"
    )
    return create_dataframe_from_dicts(spark, rows, schema)


def fare_panel_two_way(
    spark: SparkSession, data_dir: str, max_iterations: int | None = 1000
) -> DataFrame:
    """Estimate the price per mile with fixed effects for each driver and distinct pickup time.

    `se` is the driver-clustered standard error, `se_uncorrected`, times the square root of
    G/(G-1) * (n-1)/(n-k), for G drivers and k = 1 + periods. Raises `ConvergenceError` if the
    effects are not absorbed within `max_iterations`; pass None for no limit.
    """
    rides = read_table(spark, data_dir, "rides")
    fit = fit_two_way(
        rides, DISTANCE_MODEL, "driver_id", "pickup_at", max_steps=max_iterations
    )
    slope = fit.clustered.estimate("distance_mi")
    row = {
        "coef": slope.coef,
        "se_uncorrected": fit.uncorrected.estimate("distance_mi").se,
        "se": slope.se,
        "n": fit.n,
        "n_drivers": fit.n_units,
        "n_periods": fit.n_periods,
    }
    return create_dataframe_from_dicts(spark, [row])


def driver_fare_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression of fare on distance for each driver."""
    rides = read_table(spark, data_dir, "rides")
    return fit_lines(rides, "fare_usd", "distance_mi", by="driver_id")


def fare_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four fare models by goodness of fit and rows dropped for missing values."""
    rides = read_table(spark, data_dir, "rides")
    jobs = {
        "plain": partial(
            fit_ols_models, rides, {"simple": DISTANCE_MODEL, "multiple": TRIP_MODEL}
        ),
        "by city": partial(compare_lines, rides, "fare_usd", "distance_mi", by="city"),
    }
    pooled_fits, city_fits = run_concurrently(spark, jobs).values()
    n_rides = pooled_fits["simple"].n + pooled_fits["simple"].n_dropped
    rows = [
        {
            "model": name,
            "n_used": fit.n,
            "n_dropped": n_rides - fit.n,
            "design_rank": fit.rank,
            "r_squared": fit.r_squared,
            "adj_r_squared": fit.adj_r_squared,
            "f_stat": fit.f_stat,
            "f_p": fit.f_p,
        }
        for name, fit in [
            *pooled_fits.items(),
            *zip(["city", "interaction"], city_fits),
        ]
    ]
    return create_dataframe_from_dicts(spark, rows)


def fare_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted fare and residual for each ride used by the fare model."""
    rides = read_table(spark, data_dir, "rides")
    residuals_df = residuals(
        AbsorbedFit(rides, FARE_MODEL.without(CITY), "city"), rides
    )
    return residuals_df.select("ride_id", "city", "fare_usd", "fitted", "residual")


def fare_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the fare residuals for autocorrelation in arrival order and for normality."""
    rides = read_table(spark, data_dir, "rides")
    return residual_diagnostics(fit_ols(rides, TRIP_MODEL), rides, order_by="ride_id")


def fare_predict_intervals(
    spark: SparkSession, data_dir: str, distances_mi: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Predict the fare at each given distance, with confidence and prediction intervals."""
    fit = fit_ols(read_table(spark, data_dir, "rides"), DISTANCE_MODEL)
    trips = create_dataframe_from_dicts(
        spark,
        [{"distance_mi": distance} for distance in distances_mi],
        "distance_mi INT",
    )
    intercept, slope = (
        fit.coefficients.estimate(term).coef for term in fit.coefficients.names
    )
    return predict(fit, trips).select(
        "distance_mi",
        finite_literal(intercept).alias("intercept"),
        finite_literal(slope).alias("slope"),
        "mean",
        "mean_se",
        "mean_ci_lower",
        "mean_ci_upper",
        "obs_ci_lower",
        "obs_ci_upper",
    )


def request_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fare quote and prediction interval per request, from a model of past rides."""
    fit = AbsorbedFit(read_table(spark, data_dir, "rides"), DISTANCE_MODEL, "city")
    return predict(fit, read_table(spark, data_dir, "ride_requests")).select(
        "request_id",
        city_status_column(),
        col("mean").alias("quote"),
        col("mean_se").alias("quote_se"),
        col("obs_ci_lower").alias("quote_low"),
        col("obs_ci_upper").alias("quote_high"),
    )
