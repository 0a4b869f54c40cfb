"""Generalised linear models of long trips, acceptance, rider demographics, ride counts and fares.

Each coefficient table lists every term. If `converged` is false, the likelihood has no unique
finite maximum, a `ConvergenceWarning` gives the reason, and the estimates should not be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, log, year

from farelens.functions.conditions import indicator
from farelens.inference.families import LOG_GAMMA, LOGIT, POISSON, PROBIT, Family
from farelens.inference.glm import fit_glm
from farelens.inference.level_glm import LevelGlm, fit_level_glm
from farelens.inference.scoring import predict_glm
from farelens.inference.terms import Model
from farelens.operators.aggregate import summarise
from farelens.operators.columns import derive_columns
from farelens.operators.joins import merge
from farelens.operators.missing import drop_missing
from farelens.plans.fare_models import CITY
from farelens.plans.reporting import (
    city_status_column,
    select_coefficients,
    build_coefficient_table,
)
from farelens.sources.results import write_tables
from farelens.sources.tables import read_table

# Distance threshold, in miles, for the long-trip model.
LONG_TRIP_CUTOFF = 5
# The year in which signups began.
FIRST_SIGNUP_YEAR = 2022

ACCEPTANCE_MODEL = Model("accepted", ["distance_mi"])


def fit_long_trip_model(rides: DataFrame) -> LevelGlm:
    """Fit a long-trip logit on duration, surge and city; a missing distance counts as not long."""
    labelled_df = derive_columns(
        rides, is_long=indicator(col("distance_mi") > LONG_TRIP_CUTOFF)
    )
    return fit_level_glm(
        labelled_df, Model("is_long", ["duration_min", "surge_mult", CITY])
    )


def odds_ratio_table(fit: LevelGlm) -> DataFrame:
    """Return a logit's coefficients with standard errors, p-values and odds ratios."""
    columns = ["coef", "se", "p", "odds_ratio"]
    return select_coefficients(fit.terms(), columns, n=fit.n, converged=fit.converged)


def long_trip_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how duration, surge and city affect the odds that a trip exceeds five miles."""
    return odds_ratio_table(fit_long_trip_model(read_table(spark, data_dir, "rides")))


def acceptance_probit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probit of acceptance on distance, with observed-information standard errors."""
    fit = fit_glm(_read_decided_requests(spark, data_dir), ACCEPTANCE_MODEL, PROBIT)
    return build_coefficient_table(
        spark,
        fit.estimates(),
        ["coef", "se", "z", "p", "ci_low", "ci_high"],
        log_likelihood=fit.log_likelihood,
        n=fit.n,
        converged=fit.converged,
    )


def acceptance_glm(
    spark: SparkSession, data_dir: str, family: Family = LOGIT
) -> DataFrame:
    """Fit a GLM of acceptance on distance and return its coefficients and deviance."""
    fit = fit_glm(_read_decided_requests(spark, data_dir), ACCEPTANCE_MODEL, family)
    return build_coefficient_table(
        spark,
        fit.estimates(),
        ["coef", "se", "z", "p"],
        deviance=fit.deviance,
        null_deviance=fit.null_deviance,
        pearson_chi2=fit.pearson_chi2,
        n=fit.n,
        converged=fit.converged,
    )


def acceptance_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's acceptance probability using a logit on distance and city.

    The model is fitted on decided requests only. Its coefficients and odds ratios are written to
    `acceptance_coefficients`.
    """
    fit = fit_level_glm(
        _read_decided_requests(spark, data_dir), ACCEPTANCE_MODEL.adding(CITY)
    )
    write_tables(spark, output_dir, {"acceptance_coefficients": odds_ratio_table(fit)})
    scored_df = predict_glm(fit, read_table(spark, data_dir, "ride_requests"))
    return scored_df.select(
        "request_id", "accepted", city_status_column(), col("mean").alias("probability")
    )


def acceptance_logit_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logit of acceptance on distance and city, with robust and clustered standard errors.

    Each driver decides many requests, so the p-value and confidence interval use the
    driver-clustered standard error.
    """
    requests = drop_missing(_read_decided_requests(spark, data_dir), "driver_id")
    fit = fit_level_glm(requests, ACCEPTANCE_MODEL.adding(CITY), cluster="driver_id")
    robust_se_df = (
        fit.with_robust_errors(requests).terms().selectExpr("term", "se AS se_robust")
    )
    return select_coefficients(
        fit.terms().withColumnRenamed("se", "se_cluster").join(robust_se_df, "term"),
        ["coef", "se_robust", "se_cluster", "p", "ci_low", "ci_high"],
        n=fit.n,
        n_clusters=fit.covariance.n_clusters,
        converged=fit.converged,
    )


def rider_minority_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logit of riders' self-reported minority status on signup year and city.

    This describes signup demographics. It is not an audit of how riders are treated.
    """
    riders = read_table(spark, data_dir, "riders").where(col("is_minority").isin(0, 1))
    fit = fit_level_glm(riders, _signup_model("is_minority"))
    columns = ["coef", "se", "odds_ratio", "or_low", "or_high"]
    return select_coefficients(fit.terms(), columns, n=fit.n, converged=fit.converged)


def driver_activity_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson model of ride count on signup year and home city for all listed drivers.

    The counts are heavily overdispersed (`pearson_chi2` is far above `n`), so the model uses
    sandwich standard errors, which do not rely on the Poisson variance assumption.
    """
    ride_counts = summarise(
        read_table(spark, data_dir, "rides"), "driver_id", n_rides=count("*")
    )
    drivers = read_table(spark, data_dir, "drivers")
    activity = merge(
        drivers, ride_counts, "driver_id", "left", match_nulls=False
    ).fillna({"n_rides": 0})
    fit = fit_level_glm(activity, _signup_model("n_rides"), POISSON, robust=True)
    return select_coefficients(
        fit.terms(),
        ["coef", "se", "z", "p"],
        deviance=fit.deviance,
        pearson_chi2=fit.pearson_chi2,
        n=fit.n,
        converged=fit.converged,
    )


def fare_gamma_glm(
    spark: SparkSession, data_dir: str, family: Family = LOG_GAMMA
) -> DataFrame:
    """Fit a GLM of positive fares on log distance, surge and city.

    `family` sets the distribution and link, such as `Gamma("inverse")` or `Gaussian("log")`.
    With the default gamma family, the variance grows with the mean.
    """
    paid_rides = read_table(spark, data_dir, "rides").where(
        "fare_usd > 0 AND distance_mi > 0"
    )
    terms = ["log_distance", "surge_mult", CITY]
    computed = {"log_distance": log("distance_mi")}
    fit = fit_level_glm(paid_rides, Model("fare_usd", terms, computed=computed), family)
    return select_coefficients(
        fit.terms(),
        ["coef", "se", "p"],
        dispersion=fit.dispersion,
        deviance=fit.deviance,
        n=fit.n,
        converged=fit.converged,
    )


def _read_decided_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_requests").where(
        col("accepted").isin(0, 1)
    )


def _signup_model(outcome: str) -> Model:
    years_col = f"years_since_{FIRST_SIGNUP_YEAR}"
    return Model(
        outcome,
        [years_col, CITY],
        computed={years_col: year("signup_date") - FIRST_SIGNUP_YEAR},
    )
