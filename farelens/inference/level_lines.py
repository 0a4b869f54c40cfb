"""Per-level intercepts and slopes for a factor, as a regression table computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from farelens.inference.algebra import SIZE_TOLERANCE
from farelens.inference.blocks import EIGENVALUE_TOLERANCE
from farelens.inference.coefficients import CONFIDENCE, divide_or_nan
from farelens.inference.design import INTERCEPT
from farelens.inference.level_ols import fit_level_ols
from farelens.inference.levels import number_sql, add_test_statistics
from farelens.inference.terms import Factor, Model

_HAS_SLOPE = f"_scatter0_0 > {SIZE_TOLERANCE**2}D * _n * _mean0 * _mean0"
_SLOPE = "try_divide(_scatter0_1, _scatter0_0)"


def contrast_lines(
    df: DataFrame,
    outcome: str,
    regressor: str,
    factor: Factor,
    confidence: float = CONFIDENCE,
) -> tuple[DataFrame, int]:
    """Fit a regressor-by-factor interaction and return the regression table and row count.

    Standard errors are classical. Terms collinear with earlier ones are dropped, so a level in
    which the regressor is constant uses the reference slope. That is the baseline's slope or, if
    the baseline has none, the slope of the last level that has one.
    """
    parallel_fit = fit_level_ols(df, Model(outcome, [regressor, factor]))
    levels_df = parallel_fit.predictor.levels.table.withColumns(
        {
            "_is_baseline": parallel_fit.predictor.is_baseline,
            "_has_slope": expr(_HAS_SLOPE),
        }
    )
    line_sql = (
        f"struct(_is_baseline, _key, _level, {_SLOPE} AS slope, _scatter0_0 AS spread)"
    )
    reference, baseline, n_slopes, within_ss, explained_ss = levels_df.selectExpr(
        f"max({line_sql}) FILTER (WHERE _has_slope)",
        "max(struct(_weight, _centre0, _height)) FILTER (WHERE _is_baseline)",
        "count_if(_has_slope)",
        "sum(_scatter1_1)",
        f"sum({_SLOPE} * _scatter0_1) FILTER (WHERE _has_slope)",
    ).collect()[0]
    if not n_slopes:
        return parallel_fit.terms(confidence), parallel_fit.n

    dof = parallel_fit.n - parallel_fit.predictor.levels.rows - n_slopes
    ssr = (
        within_ss - explained_ss
        if within_ss - explained_ss > EIGENVALUE_TOLERANCE * within_ss
        else 0.0
    )
    ref_slope = number_sql(reference.slope)
    ref_slope_variance = number_sql(1 / reference.spread)
    weight, x_mean, y_mean = baseline
    # The baseline is contrasted with zero, giving the intercept; other levels with the baseline.
    baseline_variance, x_mean, y_mean = (
        f"if(_is_baseline, 0D, {number_sql(value)})"
        for value in (1 / weight, x_mean, y_mean)
    )
    has_own_slope = col("_has_slope") & (col("_level") != reference["_level"])
    lines_df = levels_df.withColumn("_is_own", has_own_slope).selectExpr(
        "*",
        f"_height - _centre0 * if(_is_own, {_SLOPE}, {ref_slope})"
        f" - ({y_mean} - {x_mean} * {ref_slope}) AS _a",
        f"1 / _weight + {baseline_variance} + if(_is_own, pow(_centre0, 2) / _scatter0_0, 0D)"
        f" + pow(if(_is_own, 0D, _centre0) - {x_mean}, 2) * {ref_slope_variance} AS _a_variance",
        f"if(_is_baseline, {ref_slope}, {_SLOPE} - {ref_slope}) AS _b",
        f"{ref_slope_variance} + if(_is_own, 1 / _scatter0_0, 0D) AS _b_variance",
    )

    def build_terms(
        source_df: DataFrame,
        coef_col: str,
        baseline_term: str,
        prefix: str,
        position: int,
    ) -> DataFrame:
        term_name = when(col("_is_baseline"), baseline_term).otherwise(
            concat(lit(prefix), "_level")
        )
        return source_df.withColumn("term", term_name).selectExpr(
            "term",
            f"{coef_col} AS coef",
            f"sqrt({number_sql(divide_or_nan(ssr, dof))} * {coef_col}_variance) AS se",
            f"if(_is_baseline, 0, 2) + {position} AS _place",
            "_key",
        )

    intercepts_df = build_terms(lines_df, "_a", INTERCEPT, f"{factor.name}=", 0)
    slopes_df = lines_df.where("_is_baseline OR _is_own")
    terms_df = intercepts_df.union(
        build_terms(slopes_df, "_b", regressor, f"{regressor}:{factor.name}=", 1)
    )
    terms_df = terms_df.orderBy("_place", "_key").drop("_place", "_key")
    return add_test_statistics(terms_df, dof, confidence), parallel_fit.n
