"""Analyze the dispatch A/B test and the policy rolled out to some cities in month 7."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, year

from farelens.functions.numeric import finite_literal
from farelens.inference.coefficients import Estimate, divide_or_nan
from farelens.inference.crossed import CrossedFit
from farelens.inference.experiments import (
    ARMS,
    POLICY_EFFECT,
    compare_arms,
    difference_in_differences,
    event_study,
    filter_valid_arms,
    regression_effect,
    welch_test,
)
from farelens.operators.aggregate import box_stats, summarise
from farelens.operators.filters import filter_rows
from farelens.operators.joins import merge
from farelens.operators.missing import non_finite_to_null
from farelens.operators.profile import column_profile, describe
from farelens.operators.reshape import pivot_longer
from farelens.operators.stacking import concat_by_position
from farelens.plans.reporting import build_coefficient_table
from farelens.sources.results import create_dataframe_from_dicts, write_tables
from farelens.sources.tables import ensure_parquet_tables, read_table
from farelens.workspace import measure

FIRST_POLICY_MONTH = 7


def ab_effect_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on spend with a robust CI, cross-checked by Welch's t-test."""
    test_result = welch_test(
        read_table(spark, data_dir, "ab_test"), "spend_usd", "treatment"
    )
    robust_columns = ["se_classical", "se_hc3", "ci_low", "ci_high", "p"]
    welch_columns = ["se_welch", "welch_t", "welch_df", "welch_p"]
    return test_result.select(
        "n_control", "n_treated", "ate", *robust_columns, *welch_columns
    )


def ab_effect_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect per city. P-values are not corrected for multiple testing."""
    users = read_table(spark, data_dir, "ab_test")
    effects = compare_arms(users, "spend_usd", "treatment", by="city")
    return effects.withColumnRenamed("se_hc3", "se").select(
        "city", "n_control", "n_treated", "ate", "se", "ci_low", "ci_high", "p"
    )


def ab_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of spend and rider covariates per arm.

    The covariates should be balanced across arms. Riders with multiple registrations are
    deduplicated to their earliest signup and maximum minority flag.
    """
    covariates = summarise(
        read_table(spark, data_dir, "riders"),
        "rider_id",
        signup_year=year(F.min("signup_date")),
        is_minority=F.max("is_minority"),
    )
    users = non_finite_to_null(
        filter_valid_arms(read_table(spark, data_dir, "ab_test"), "treatment")
    )
    # Materialize first: joining the aggregation directly would stop Spark splitting skewed keys.
    covariates = measure(covariates).for_join()
    users = merge(
        users, covariates, "user_id", "left", right_on="rider_id", match_nulls=False
    )
    long_df = pivot_longer(
        users, "treatment", ["spend_usd", "signup_year", "is_minority"]
    )
    return summarise(
        long_df,
        ["treatment", "variable"],
        n=count("value"),
        mean=avg("value"),
        std=stddev_samp("value"),
    )


def ab_spend_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for spend in each arm: quartiles, whiskers and outliers."""
    users = filter_valid_arms(read_table(spark, data_dir, "ab_test"), "treatment")
    return box_stats(users, "treatment", "spend_usd")


def arms_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the two arms column-wise by row position, each sorted by user ID."""
    users = read_table(spark, data_dir, "ab_test")

    def select_arm(name: str, code: int) -> tuple[DataFrame, str]:
        arm_users = filter_rows(
            users, col("treatment") == code, ["user_id", "spend_usd"]
        )
        return arm_users.toDF(f"{name}_user_id", f"{name}_spend"), f"{name}_user_id"

    return concat_by_position([select_arm(name, code) for name, code in ARMS.items()])


def ab_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full A/B test analysis, then write and return the single-row `report`.

    The report has per-arm statistics, the treatment effect with and without city fixed effects,
    and a text summary. Also writes `input_profile`, `input_summary` and `spend_box_stats`.
    """
    data_dir = ensure_parquet_tables(spark, data_dir, "ab_test")
    users = read_table(spark, data_dir, "ab_test")
    tables = {
        "input_profile": partial(column_profile, users),
        "input_summary": partial(describe, users),
        "spend_box_stats": partial(ab_spend_box_stats, spark, data_dir),
        "report": partial(_build_report, users),
    }
    return write_tables(spark, output_dir, tables)["report"]


def diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the policy effect with city and month fixed effects, clustering errors by city.

    Logs any collinear terms and emits a `FewClustersWarning` if there are too few cities.
    """
    fit = fit_policy_model(read_table(spark, data_dir, "city_panel"))
    return create_dataframe_from_dicts(spark, [policy_effect(fit)])


def policy_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly treated-control gap, relative to the last month before the policy.

    `diff_in_diff` assumes parallel trends. Pre-policy estimates near 0 support that assumption.
    """
    panel = read_table(spark, data_dir, "city_panel")
    estimates = event_study(
        panel, "outcome", "city", "month", "treated", FIRST_POLICY_MONTH - 1
    )
    return build_coefficient_table(
        spark, estimates, ["coef", "se", "p", "ci_low", "ci_high"]
    )


def fit_policy_model(panel: DataFrame) -> CrossedFit:
    """Fit the difference-in-differences model to the city panel."""
    return difference_in_differences(
        panel, "outcome", "city", "month", "treated", FIRST_POLICY_MONTH
    )


def policy_effect(fit: CrossedFit) -> dict[str, float | int]:
    """Extract the reported statistics from a `fit_policy_model` result."""
    effect = fit.clustered.estimate(POLICY_EFFECT)
    return {
        "coef": effect.coef,
        "se": effect.se,
        "p": effect.p,
        "n": fit.n,
        "n_clusters": fit.n_units,
        "design_rank": fit.rank,
    }


def standard_error_reduction(unadjusted: Estimate, adjusted: Estimate) -> float:
    """Return the relative reduction in standard error from adding controls."""
    return 1 - divide_or_nan(adjusted.se, unadjusted.se)


def _build_report(users: DataFrame) -> DataFrame:
    unadjusted, _ = regression_effect(users, "spend_usd", "treatment")
    adjusted, _ = regression_effect(users, "spend_usd", "treatment", strata="city")
    effects = {
        "ate": unadjusted.coef,
        "se": unadjusted.se,
        "ci_low": unadjusted.ci_low,
        "ci_high": unadjusted.ci_high,
        "ate_city": adjusted.coef,
        "se_city": adjusted.se,
        "se_reduction": standard_error_reduction(unadjusted, adjusted),
    }
    return compare_arms(users, "spend_usd", "treatment").select(
        *(f"{stat}_{arm}" for stat in ("n", "mean", "std") for arm in ARMS),
        *(finite_literal(value).alias(name) for name, value in effects.items()),
        lit(_format_effect_summary(unadjusted)).alias("summary"),
    )


def _format_effect_summary(effect: Estimate) -> str:
    if math.isnan(effect.coef):
        return "The effect on spend cannot be estimated, because an arm has no usable outcome."
    effect_text = f"Treatment changed mean spend by {effect.coef:.2f} dollars per user"
    if math.isnan(effect.se):
        return f"{effect_text}, from too few users to give an interval."
    return f"{effect_text} (95% confidence interval {effect.ci_low:.2f} to {effect.ci_high:.2f})."
