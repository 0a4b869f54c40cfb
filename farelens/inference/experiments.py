"""Treatment effect estimation for randomised experiments and difference-in-differences designs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, sqrt, when

from farelens.functions import normal
from farelens.functions.numeric import safe_divide
from farelens.inference.coefficients import CONFIDENCE, Estimate
from farelens.inference.crossed import CrossedFit, fit_crossed
from farelens.inference.distributions import critical_value, two_sided_p
from farelens.inference.effects import AbsorbedFit
from farelens.inference.linear import fit_ols
from farelens.inference.moments import mean_sql, scatter_sql
from farelens.inference.terms import Factor, Model, Term, crossed
from farelens.inference.within import fit_within
from farelens.names import Names, as_column, as_list, quote, quote_all
from farelens.operators.aggregate import attach_group_stats
from farelens.operators.custom import apply_to_rows, vectorised
from farelens.operators.missing import complete_cases

logger = logging.getLogger(__name__)

# Code for each arm in the arm column. Rows with any other value are excluded.
ARMS = {"control": 0, "treated": 1}
# Name of the treatment effect term in `difference_in_differences`.
POLICY_EFFECT = "did"


def filter_valid_arms(df: DataFrame, arm: str) -> DataFrame:
    """Return the rows that belong to the control or treated arm."""
    return df.where(as_column(arm).isin(*ARMS.values()))


def compare_arms(
    df: DataFrame,
    outcome: str,
    arm: str,
    by: Names = (),
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate the average treatment effect, overall or per group, in a single aggregation.

    Supports streaming DataFrames. Values that cannot be computed are null. Output columns:

    - `n_`, `mean_` and `std_` suffixed with `control` and `treated`, over finite outcomes only;
    - `ate`, the treated mean minus the control mean;
    - its standard errors `se_classical` (pooled), `se_welch` (equal to HC2) and `se_hc3`;
    - `ci_low`, `ci_high` and `p`, from the normal distribution and `se_hc3`;
    - `welch_t` and its Welch-Satterthwaite degrees of freedom `welch_df`.
    """
    group_cols = as_list(by)
    agg_exprs = []
    for name, code in ARMS.items():
        outcome_sql = f"if({quote(arm)} = {code}, double({quote(outcome)}), NULL)"
        agg_exprs += [
            f"count({outcome_sql}) AS n_{name}",
            f"{mean_sql(outcome_sql)} AS mean_{name}",
            f"{scatter_sql(outcome_sql, outcome_sql)} AS _scatter_{name}",
        ]
    valid_df = complete_cases(filter_valid_arms(df, arm), [*group_cols, outcome])
    arm_stats_df = valid_df.groupBy(quote_all(group_cols)).agg(*map(expr, agg_exprs))

    n0, n1 = col("n_control"), col("n_treated")
    sum_sq0 = col("_scatter_control")
    sum_sq1 = col("_scatter_treated")
    variance0 = safe_divide(sum_sq0, n0 - 1)
    variance1 = safe_divide(sum_sq1, n1 - 1)
    se_sq0 = safe_divide(variance0, n0)
    se_sq1 = safe_divide(variance1, n1)
    welch_denominator = safe_divide(se_sq0**2, n0 - 1) + safe_divide(se_sq1**2, n1 - 1)
    pooled_variance = safe_divide(sum_sq0 + sum_sq1, n0 + n1 - 2)
    estimate_cols = {
        "std_control": sqrt(variance0),
        "std_treated": sqrt(variance1),
        "ate": col("mean_treated") - col("mean_control"),
        "se_classical": sqrt(
            safe_divide(pooled_variance, n0) + safe_divide(pooled_variance, n1)
        ),
        "se_welch": sqrt(se_sq0 + se_sq1),
        "se_hc3": sqrt(safe_divide(variance0, n0 - 1) + safe_divide(variance1, n1 - 1)),
        "welch_df": safe_divide((se_sq0 + se_sq1) ** 2, welch_denominator),
    }
    margin = col("se_hc3") * critical_value(confidence)
    test_cols = {
        "welch_t": safe_divide("ate", "se_welch"),
        "ci_low": col("ate") - margin,
        "ci_high": col("ate") + margin,
        "_z": safe_divide("ate", "se_hc3"),
    }
    result_df = arm_stats_df.withColumns(estimate_cols).withColumns(test_cols)
    return result_df.withColumn("p", normal.two_sided_p("_z")).drop(
        "_z", sum_sq0, sum_sq1
    )


def welch_test(df: DataFrame, outcome: str, arm: str, by: Names = ()) -> DataFrame:
    """Run `compare_arms` and add `welch_p`, the two-sided p-value of Welch's t-test."""

    def compute_p_values(t_stats: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(map(two_sided_p, t_stats, dof), dtype=float)

    comparison_df = compare_arms(df, outcome, arm, by)
    # Spark has no Student's t-distribution. The UDF runs once per group, not once per input row.
    p_value_udf = vectorised(compute_p_values, "double")
    return apply_to_rows(comparison_df, p_value_udf, ["welch_t", "welch_df"], "welch_p")


def compare_clustered_arms(
    clusters_df: DataFrame,
    total: str,
    count: str,
    arm: str,
    by: Names = (),
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate the difference in means for a cluster-randomised experiment.

    Each input row is one cluster, such as a user with many rides, with the `count` of its
    observations and their `total`. The result has `n_clusters`, `n_` and `mean_` for both arms,
    the `effect`, its cluster-robust `se` with the small-sample correction G/(G-1) * (n-1)/(n-2),
    `ci_low`, `ci_high` and `p`. The standard error requires at least two clusters in each arm.
    """
    group_cols = as_list(by)
    valid_df = filter_valid_arms(clusters_df, arm).where(as_column(count) > 0)
    valid_df = valid_df.select(*quote_all([*group_cols, arm, total, count]))
    valid_df = valid_df.toDF(*group_cols, "_arm", "_total", "_count")
    with_mean_df = attach_group_stats(
        valid_df, [*group_cols, "_arm"], _mean=F.sum("_total") / F.sum("_count")
    )
    agg_exprs = ["count(1) AS n_clusters"]
    for name, code in ARMS.items():
        arm_filter = f"FILTER (WHERE _arm = {code})"
        agg_exprs += [
            f"count(1) {arm_filter} AS _clusters_{name}",
            f"coalesce(sum(_count) {arm_filter}, 0) AS n_{name}",
            f"max(_mean) {arm_filter} AS mean_{name}",
            f"sum(pow(_total - _mean * _count, 2)) {arm_filter} / pow(sum(_count) {arm_filter}, 2)"
            f" AS _noise_{name}",
        ]
    arm_stats_df = with_mean_df.groupBy(quote_all(group_cols)).agg(
        *map(expr, agg_exprs)
    )

    n = col("n_control") + col("n_treated")
    n_clusters = col("n_clusters")
    correction = safe_divide(n_clusters, n_clusters - 1) * safe_divide(n - 1, n - 2)
    is_estimable = least("_clusters_control", "_clusters_treated") > 1
    se = when(
        is_estimable, sqrt(correction * (col("_noise_control") + col("_noise_treated")))
    )
    effect = col("mean_treated") - col("mean_control")
    margin = se * critical_value(confidence)
    test_cols = {
        "effect": effect,
        "se": se,
        "ci_low": effect - margin,
        "ci_high": effect + margin,
    }
    result_df = arm_stats_df.withColumns(test_cols | {"_z": safe_divide(effect, se)})
    arm_cols = [f"{stat}_{name}" for stat in ("n", "mean") for name in ARMS]
    p_value = normal.two_sided_p("_z").alias("p")
    return result_df.select(
        *quote_all(group_cols), "n_clusters", *arm_cols, *test_cols, p_value
    )


def regression_effect(
    df: DataFrame,
    outcome: str,
    arm: str,
    controls: Sequence[Term] = (),
    *,
    strata: str | None = None,
    robust: str | None = "HC3",
) -> tuple[Estimate, int]:
    """Return the regression estimate of the treatment effect and the number of rows used.

    Controls and `strata` fixed effects reduce the standard error if they predict the outcome.
    Strata are absorbed in Spark, so they can be as granular as matched pairs.
    """
    valid_df = filter_valid_arms(df, arm)
    if strata is None:
        model = Model(
            outcome,
            [Factor(arm), *controls],
            computed={arm: as_column(arm).cast("int")},
        )
        fit = fit_ols(valid_df, model, robust=robust)
        return (
            replace(fit.coefficients.estimate(f"{arm}={ARMS['treated']}"), term=arm),
            fit.n,
        )
    fit = AbsorbedFit(valid_df, Model(outcome, [arm, *controls]), strata)
    return (fit.robust(robust) if robust else fit.coefficients).estimate(arm), fit.n


def difference_in_differences(
    df: DataFrame,
    outcome: str,
    unit: str,
    period: str,
    treated: str,
    first_post_period: object,
) -> CrossedFit:
    """Regress the outcome on the treated-by-post interaction with unit and period fixed effects.

    The estimate is `fit.clustered.estimate(POLICY_EFFECT)`. It identifies the policy's effect
    under the parallel trends assumption. The `treated` and `post` terms are normally collinear
    with the fixed effects, in which case they are dropped and a warning is logged.
    """
    post = (as_column(period) >= first_post_period).cast("int")
    model = Model(
        outcome,
        [treated, "post", POLICY_EFFECT],
        computed={"post": post, POLICY_EFFECT: as_column(treated) * post},
    )
    fit = fit_crossed(df, model, unit, period)
    if dropped := fit.clustered.dropped:
        logger.warning("terms dropped as redundant: %s", ", ".join(dropped))
    return fit


def event_study(
    df: DataFrame,
    outcome: str,
    unit: str,
    period: str,
    treated: str,
    baseline_period: object,
) -> list[Estimate]:
    """Estimate the treated-control difference in each period relative to `baseline_period`.

    Standard errors are clustered by unit.
    """
    period_factor = Factor(period, baseline_period)
    fit = fit_within(df, Model(outcome, crossed(treated, period_factor)), unit)
    interaction_terms = [
        name for name in fit.clustered.names if name.startswith(f"{treated}:")
    ]
    return [fit.clustered.estimate(name) for name in interaction_terms]
