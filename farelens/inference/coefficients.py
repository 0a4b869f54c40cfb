"""Coefficient estimates with standard errors, significance tests and confidence intervals.

Values that cannot be computed are NaN.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farelens.inference.distributions import critical_value, two_sided_p
from farelens.sources.results import create_dataframe_from_dicts

CONFIDENCE = 0.95
# Below about this many clusters, clustered errors are much too small (Cameron and Miller 2015).
MIN_RELIABLE_CLUSTERS = 30

ESTIMATE_SCHEMA = "term STRING, coef DOUBLE, se DOUBLE, statistic DOUBLE, p DOUBLE, ci_low DOUBLE, ci_high DOUBLE"


class FewClustersWarning(UserWarning):
    """There are too few clusters for a clustered standard error to be reliable."""


@dataclass(frozen=True)
class Estimate:
    """One row of a regression table."""

    term: str
    coef: float = math.nan
    se: float = math.nan
    statistic: float = math.nan
    p: float = math.nan
    ci_low: float = math.nan
    ci_high: float = math.nan


@dataclass(frozen=True)
class Coefficients:
    """The coefficients of a fitted model, one per design column.

    Attributes:
        kept: False for a column that was dropped because it is collinear with earlier columns.
        identified: False for dropped columns, and where the coefficient depends on which columns
            were dropped.
        degrees: Degrees of freedom of Student's t for tests, or infinity for the normal.
    """

    names: Sequence[str]
    values: np.ndarray
    variances: np.ndarray
    kept: np.ndarray
    identified: np.ndarray
    degrees: float = math.inf

    @property
    def dropped(self) -> list[str]:
        """The names of the columns dropped as collinear."""
        return [name for name, kept in zip(self.names, self.kept) if not kept]

    def last(self, count: int) -> Coefficients:
        """Return the last `count` coefficients."""
        start = len(self.names) - count
        fields = (self.names, self.values, self.variances, self.kept, self.identified)
        return Coefficients(*(field[start:] for field in fields), self.degrees)

    def estimates(self, confidence: float = CONFIDENCE) -> list[Estimate]:
        """Return the regression table, excluding dropped columns."""
        critical = critical_value(confidence, self.degrees)
        return [self._estimate(index, critical) for index in np.flatnonzero(self.kept)]

    def estimate(self, term: str, confidence: float = CONFIDENCE) -> Estimate:
        """Return the estimate for `term`, all NaN if the term is missing or not identified."""
        if term not in self.names or not self.identified[self.names.index(term)]:
            return Estimate(term)
        return self._estimate(
            self.names.index(term), critical_value(confidence, self.degrees)
        )

    def table(self, spark: SparkSession, confidence: float = CONFIDENCE) -> DataFrame:
        """Return `estimates` as a DataFrame, with NaN converted to null."""
        return create_dataframe_from_dicts(
            spark, [asdict(e) for e in self.estimates(confidence)], ESTIMATE_SCHEMA
        )

    def _estimate(self, index: int, critical: float) -> Estimate:
        coef = float(self.values[index])
        se = math.sqrt(np.maximum(self.variances[index], 0))
        statistic = divide_or_nan(coef, se)
        p = two_sided_p(statistic, self.degrees)
        return Estimate(
            self.names[index],
            coef,
            se,
            statistic,
            p,
            coef - critical * se,
            coef + critical * se,
        )


def divide_or_nan(numerator: float, denominator: float) -> float:
    """Return the ratio, or NaN if the denominator is 0."""
    return numerator / denominator if denominator else math.nan


def cluster_correction(n_clusters: int, n: int, rank: int) -> float:
    """Return the small-sample correction G/(G-1) * (n-1)/(n-k) for a clustered variance.

    Warns if the number of clusters G is below `MIN_RELIABLE_CLUSTERS`.
    """
    if n_clusters < MIN_RELIABLE_CLUSTERS:
        warnings.warn(
            f"only {n_clusters} clusters: a usable clustered error needs about {MIN_RELIABLE_CLUSTERS}",
            FewClustersWarning,
            stacklevel=3,
        )
    return divide_or_nan(n_clusters, n_clusters - 1) * divide_or_nan(n - 1, n - rank)
