"""Distribution families and link functions for generalised linear models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from statistics import NormalDist
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from farelens.functions import normal


class Family(ABC):
    """Base class for an outcome distribution and its link function."""

    # SQL predicate that is true when the outcome `_y` is in the distribution's support.
    support: str
    # Whether dispersion is estimated. If so, standard errors use the `_expected` information.
    estimates_dispersion = False

    @abstractmethod
    def mean(self, predictor_col: str) -> Column:
        """Apply the inverse link to a linear predictor column to get the expected outcome."""

    @abstractmethod
    def contributions(self, df: DataFrame) -> DataFrame:
        """Add per-row likelihood contributions, computed from `_y` and the linear predictor `_eta`.

        Adds `_log_likelihood`, its first derivative `_score`, its negative second derivative
        `_information`, the unit `_deviance`, and the squared Pearson residual `_pearson`.
        """

    @abstractmethod
    def link(self, mean: float) -> tuple[float, float]:
        """Return the link function and its derivative, both evaluated at `mean`."""

    @abstractmethod
    def null_log_likelihood(self, mean: float) -> float:
        """Return the per-row log-likelihood of the intercept-only model, given the outcome mean."""


class _Binomial(Family):
    support = "_y IN (0D, 1D)"

    def null_log_likelihood(self, mean: float) -> float:
        return sum(prob * math.log(prob) for prob in (mean, 1 - mean) if prob > 0)

    @staticmethod
    def _with_margin(df: DataFrame) -> DataFrame:
        """Add `_margin`, the signed predictor, positive when it favours the observed outcome.

        Using the margin preserves precision for tiny probabilities, where 1 - p would round to 0.
        """
        return df.selectExpr(
            "*", "2 * _y - 1 AS _sign", "(2 * _y - 1) * _eta AS _margin"
        )


class Logit(_Binomial):
    """Binomial family with a logit link, for 0/1 outcomes."""

    def mean(self, predictor_col: str) -> Column:
        return expr(f"1 / (1 + exp(-{predictor_col}))")

    def contributions(self, df: DataFrame) -> DataFrame:
        log_likelihood = "(least(_margin, 0D) - log1p(_odds))"
        return (
            self._with_margin(df)
            .selectExpr("*", "exp(-abs(_margin)) AS _odds")
            .selectExpr(
                "*",
                f"{log_likelihood} AS _log_likelihood",
                "_sign * if(_margin < 0, 1D, _odds) / (1 + _odds) AS _score",
                "_odds / ((1 + _odds) * (1 + _odds)) AS _information",
                f"-2 * {log_likelihood} AS _deviance",
                "if(_margin < 0, exp(-_margin), _odds) AS _pearson",
            )
        )

    def link(self, mean: float) -> tuple[float, float]:
        mean = mean if 0 < mean < 1 else 0.5
        return math.log(mean / (1 - mean)), 1 / (mean * (1 - mean))


class Probit(_Binomial):
    """Binomial family with a probit link, for 0/1 outcomes."""

    def mean(self, predictor_col: str) -> Column:
        return normal.cdf(predictor_col)

    def contributions(self, df: DataFrame) -> DataFrame:
        log_density = f"(-0.5D * _margin * _margin - {normal.LOG_SQRT_TWO_PI!r}D)"
        tail_prob = "(_density * _mills)"
        return (
            self._with_margin(df)
            .withColumns(
                {
                    "_mills": normal.mills_ratio("_margin"),
                    "_density": normal.density("_margin"),
                }
            )
            .selectExpr(
                "*",
                f"if(_margin < 0, {log_density} + ln(_mills), log1p(-{tail_prob})) AS _log_likelihood",
                f"if(_margin < 0, 1 / _mills, _density / (1 - {tail_prob})) AS _hazard",
            )
            .selectExpr(
                "*",
                "_sign * _hazard AS _score",
                "_hazard * (_hazard + _margin) AS _information",
                "-2 * _log_likelihood AS _deviance",
                "expm1(-_log_likelihood) AS _pearson",
            )
        )

    def link(self, mean: float) -> tuple[float, float]:
        eta = NormalDist().inv_cdf(mean) if 0 < mean < 1 else 0.0
        return eta, 1 / NormalDist().pdf(eta)


class Poisson(Family):
    """Poisson family with a log link, for counts. Log-likelihoods omit the constant ln(y!)."""

    support = "_y >= 0"

    def mean(self, predictor_col: str) -> Column:
        return exp(predictor_col)

    def contributions(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "exp(_eta) AS _mean").selectExpr(
            "*",
            "_y * _eta - _mean AS _log_likelihood",
            "_y - _mean AS _score",
            "_mean AS _information",
            "2 * (if(_y > 0, _y * (ln(_y) - _eta), 0D) - _y + _mean) AS _deviance",
            "try_divide((_y - _mean) * (_y - _mean), _mean) AS _pearson",
        )

    def link(self, mean: float) -> tuple[float, float]:
        mean = mean if mean > 0 else 1.0
        return math.log(mean), 1 / mean

    def null_log_likelihood(self, mean: float) -> float:
        return mean * (math.log(mean) - 1) if mean > 0 else 0.0


# Link name -> (link power or 0 for log, inverse link SQL template, inverse link derivative SQL).
_POWER_LINKS = {
    "log": (0, "exp({})", "_mean"),
    "identity": (1, "{}", "1D"),
    "inverse": (-1, "try_divide(1D, {})", "(-_mean * _mean)"),
}


@dataclass(frozen=True)
class _PowerVarianceFamily(Family):
    """Base class for families whose variance is proportional to a power of the mean.

    Log-likelihoods are evaluated at unit dispersion.
    """

    link_name: Literal["log", "identity", "inverse"]

    estimates_dispersion = True
    variance_power: ClassVar[int]
    log_likelihood_sql: ClassVar[str]
    deviance_sql: ClassVar[str]

    def __post_init__(self) -> None:
        if self.link_name not in _POWER_LINKS:
            raise ValueError(f"the link must be one of {', '.join(_POWER_LINKS)}")

    def mean(self, predictor_col: str) -> Column:
        return expr(_POWER_LINKS[self.link_name][1].format(predictor_col))

    def contributions(self, df: DataFrame) -> DataFrame:
        link_power, _, dmu_deta = _POWER_LINKS[self.link_name]
        variance = " * ".join(["1D", *["_mean"] * self.variance_power])
        expected_info = f"try_divide({dmu_deta} * {dmu_deta}, {variance})"
        # The observed information converges faster, but only stays positive for some links.
        is_concave = link_power + self.variance_power == 2
        return df.withColumn("_mean", self.mean("_eta")).selectExpr(
            "*",
            f"coalesce({self.log_likelihood_sql}, double('-inf')) AS _log_likelihood",
            f"try_divide((_y - _mean) * {dmu_deta}, {variance}) AS _score",
            f"{expected_info} * {'try_divide(_y, _mean)' if is_concave else '1D'} AS _information",
            f"{expected_info} AS _expected",
            f"{self.deviance_sql} AS _deviance",
            f"try_divide((_y - _mean) * (_y - _mean), {variance}) AS _pearson",
        )

    def link(self, mean: float) -> tuple[float, float]:
        power = _POWER_LINKS[self.link_name][0]
        mean = mean if mean > 0 or power == 1 else 1.0
        return (
            (mean**power, power * mean ** (power - 1))
            if power
            else (math.log(mean), 1 / mean)
        )


class Gamma(_PowerVarianceFamily):
    """Gamma family, for positive outcomes whose standard deviation is proportional to the mean."""

    support = "_y > 0"
    variance_power = 2
    log_likelihood_sql = "-try_divide(_y, _mean) - ln(_mean)"
    deviance_sql = "2 * (try_divide(_y, _mean) - 1 - ln(try_divide(_y, _mean)))"

    def null_log_likelihood(self, mean: float) -> float:
        return -1 - math.log(mean) if mean > 0 else 0.0


class Gaussian(_PowerVarianceFamily):
    """Gaussian family, for outcomes with constant variance."""

    support = "true"
    variance_power = 0
    log_likelihood_sql = "_mean * (_y - _mean / 2)"
    deviance_sql = "(_y - _mean) * (_y - _mean)"

    def null_log_likelihood(self, mean: float) -> float:
        return mean * mean / 2


LOGIT = Logit()
PROBIT = Probit()
POISSON = Poisson()
LOG_GAMMA = Gamma("log")
