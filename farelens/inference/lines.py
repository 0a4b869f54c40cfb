"""Simple linear regression by group, computed in Spark from per-group moments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelens.functions.numeric import finite_literal
from farelens.inference.blocks import EIGENVALUE_TOLERANCE
from farelens.inference.coefficients import divide_or_nan
from farelens.inference.distributions import f_upper_tail
from farelens.inference.moments import group_moments
from farelens.names import Names, as_list, quote, quote_all
from farelens.operators.missing import complete_cases
from farelens.workspace import measure, transient

_SLOPE = "try_divide(_scatter0_1, _scatter0_0)"


@dataclass(frozen=True)
class FitStatistics:
    """Goodness-of-fit statistics for a linear model with an intercept."""

    n: int
    rank: int
    explained: float
    ssr: float

    @property
    def r_squared(self) -> float:
        """The proportion of variance explained."""
        return divide_or_nan(self.explained, self.explained + self.ssr)

    @property
    def adj_r_squared(self) -> float:
        """R squared, adjusted for the number of terms."""
        return 1 - (1 - self.r_squared) * divide_or_nan(self.n - 1, self.n - self.rank)

    @property
    def f_stat(self) -> float:
        """The classical F statistic against the intercept-only model."""
        residual_variance = divide_or_nan(self.ssr, self.n - self.rank)
        return divide_or_nan(
            divide_or_nan(self.explained, self.rank - 1), residual_variance
        )

    @property
    def f_p(self) -> float:
        """The upper-tail p-value of `f_stat`."""
        return f_upper_tail(self.f_stat, self.rank - 1, self.n - self.rank)


def fit_lines(df: DataFrame, outcome: str, regressor: str, by: Names = ()) -> DataFrame:
    """Fit a least-squares line per group, returning `n`, `intercept`, `slope` and `r_squared`.

    The estimates are null if the regressor is constant; `r_squared` is also null if the outcome is.
    """
    return _moments(df, outcome, regressor, by).selectExpr(
        *quote_all(as_list(by)),
        "_n AS n",
        f"_mean1 - {_SLOPE} * _mean0 AS intercept",
        f"{_SLOPE} AS slope",
        f"{_SLOPE} * try_divide(_scatter0_1, _scatter1_1) AS r_squared",
    )


def compare_lines(
    df: DataFrame, outcome: str, regressor: str, by: Names
) -> tuple[FitStatistics, FitStatistics]:
    """Return fit statistics for per-group intercepts with a common slope, then separate slopes."""
    metric_exprs = {
        "n": "sum(_n)",
        "mean": "if(min(_mean1) = max(_mean1), min(_mean1), sum(_n * _mean1) / sum(_n))",
        "xx": "sum(_scatter0_0)",
        "xy": "sum(_scatter0_1)",
        "yy": "sum(_scatter1_1)",
        "slopes": f"count({_SLOPE})",
        "by_own_slopes": f"sum({_SLOPE} * _scatter0_1)",
    }
    with transient(df.sparkSession):
        metrics = {name: expr(sql) for name, sql in metric_exprs.items()}
        groups = measure(_moments(df, outcome, regressor, by), **metrics)
        n, mean, sxx, sxy, syy, n_slopes, separate_slopes_ss = (
            v or 0 for v in groups.metrics.values()
        )
        between_ss_agg = F.sum(col("_n") * (col("_mean1") - finite_literal(mean)) ** 2)
        between_ss = groups.table.agg(between_ss_agg).first()[0] or 0.0

    def build_statistics(slope_count: int, slopes_ss: float) -> FitStatistics:
        ssr = syy - slopes_ss if syy - slopes_ss > EIGENVALUE_TOLERANCE * syy else 0.0
        return FitStatistics(n, groups.rows + slope_count, between_ss + slopes_ss, ssr)

    parallel_stats = (
        build_statistics(1, sxy * sxy / sxx) if sxx else build_statistics(0, 0.0)
    )
    return parallel_stats, build_statistics(n_slopes, separate_slopes_ss)


def _moments(df: DataFrame, outcome: str, regressor: str, by: Names) -> DataFrame:
    group_keys = as_list(by)
    points_df = complete_cases(df, [*group_keys, outcome, regressor]).selectExpr(
        *quote_all(group_keys),
        f"double({quote(regressor)}) AS _x",
        f"double({quote(outcome)}) AS _y",
    )
    return group_moments(points_df, group_keys, ["_x", "_y"])
