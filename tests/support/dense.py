"""Reference estimators on a dense design matrix, used to validate the distributed versions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

Z_95 = 1.959963984540054

erfc = np.vectorize(math.erfc)


def load(data_dir: str, name: str) -> pd.DataFrame:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    df = table.to_pandas()
    # pandas casts integer columns with nulls to float, which makes the largest IDs collide.
    if "rider_id" in df:
        df["rider_id"] = pd.array(table["rider_id"].to_pylist(), "Int64")
    return df


def complete(df: pd.DataFrame, *columns: str) -> pd.DataFrame:
    """Return the rows where all the given columns are non-null and finite."""
    is_valid = df[list(columns)].notna() & ~df[list(columns)].isin([np.inf, -np.inf])
    return df[is_valid.all(axis=1)]


def one_hot_encode(values: pd.Series, baseline=None) -> pd.DataFrame:
    """Return one indicator column per level in sorted order, dropping the baseline level."""
    levels = sorted(set(values))
    levels.remove(levels[0] if baseline is None else baseline)
    return pd.DataFrame(
        {f"{values.name}={v}": values == v for v in levels}, values.index, dtype=float
    )


def design(
    df: pd.DataFrame, numeric_columns: Sequence[str], *factors: str
) -> pd.DataFrame:
    """Build a design matrix from an intercept, numeric columns and one-hot encoded factors."""
    intercept = pd.Series(1.0, df.index, name="Intercept")
    return pd.concat(
        [
            intercept,
            df[list(numeric_columns)],
            *(one_hot_encode(df[f]) for f in factors),
        ],
        axis=1,
    )


def normal_p_value(statistic):
    return erfc(np.abs(statistic) / math.sqrt(2))


@np.vectorize
def student_p(statistic: float, degrees: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    upper_limit = min(abs(statistic), 40)
    t = (nodes + 1) * upper_limit / 2
    scale = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
    density = (
        scale
        / math.sqrt(degrees * math.pi)
        * (1 + t * t / degrees) ** (-(degrees + 1) / 2)
    )
    return 1 - upper_limit * weights @ density


def t_critical_value_95(degrees: float) -> float:
    low, high = 1.9, 13.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if student_p(mid, degrees) > 0.05 else (low, mid)
    return low


class Ols:
    """Ordinary least squares that drops any column collinear with the preceding columns."""

    def __init__(self, columns: pd.DataFrame, outcome: pd.Series) -> None:
        r_factor = np.linalg.qr(columns.to_numpy(float), mode="r")
        pivot_indices: list[int] = []
        for index in range(columns.shape[1]):
            if np.linalg.matrix_rank(
                r_factor[:, [*pivot_indices, index]], tol=1e-7
            ) > len(pivot_indices):
                pivot_indices.append(index)
        self.terms = list(columns.columns[pivot_indices])
        self.x = columns[self.terms].to_numpy(float)
        self.y = outcome.to_numpy(float)
        self.n, self.k = self.x.shape
        self.projector = np.linalg.pinv(self.x)
        self.coef = self.projector @ self.y
        self.residuals = self.y - self.x @ self.coef
        self.variance = self.residuals @ self.residuals / (self.n - self.k)
        self.r_squared = 1 - self.residuals @ self.residuals / (self.n * self.y.var())

    def classical(self) -> np.ndarray:
        return self.variance * self.projector @ self.projector.T

    def robust(self, power: int = 2) -> np.ndarray:
        one_minus_h = 1 - (self.x * self.projector.T).sum(axis=1)
        weights = np.where(
            one_minus_h > 1e-9,
            self.residuals**2 / np.maximum(one_minus_h, 1e-9) ** power,
            0,
        )
        return (self.projector * weights) @ self.projector.T

    def clustered(self, groups: pd.Series, scaled: bool = True) -> np.ndarray:
        influence = pd.DataFrame((self.projector * self.residuals).T)
        sums = influence.groupby(groups.to_numpy()).sum().to_numpy()
        correction = len(sums) / (len(sums) - 1) * (self.n - 1) / (self.n - self.k)
        return sums.T @ sums * (correction if scaled else 1)

    def table(self, covariance: np.ndarray | None = None) -> pd.DataFrame:
        """Return the coefficient table, with classical t-tests or, given `covariance`, z-tests."""
        degrees = self.n - self.k
        se = np.sqrt(np.diag(self.classical() if covariance is None else covariance))
        table = _table(self.terms, self.coef, se, self.n)
        if covariance is None:
            margin = t_critical_value_95(degrees) * se
            p = student_p(table.t, degrees)
            table = table.assign(
                p=p, ci_low=self.coef - margin, ci_high=self.coef + margin
            )
        return table


def glm(
    columns: pd.DataFrame, outcome: pd.Series, family: str
) -> tuple[pd.DataFrame, np.ndarray]:
    """Fit a logit, probit or Poisson model by Fisher scoring.

    Returns the coefficient table and fitted means. Standard errors use the observed information,
    obtained by numerically differentiating the score.
    """
    x = columns.to_numpy(float)
    y = outcome.to_numpy(float)

    def score_and_weights(
        coef: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        eta = x @ coef
        if family == "poisson":
            return x.T @ (y - np.exp(eta)), np.exp(eta), np.exp(eta)
        if family == "logit":
            mean = 1 / (1 + np.exp(-eta))
            return x.T @ (y - mean), mean * (1 - mean), mean
        mean = erfc(-eta / math.sqrt(2)) / 2
        survival = erfc(eta / math.sqrt(2)) / 2
        pdf = np.exp(-eta * eta / 2) / math.sqrt(2 * math.pi)
        return (
            x.T @ (pdf * (y / mean - (1 - y) / survival)),
            pdf * pdf / (mean * survival),
            mean,
        )

    coef = np.zeros(x.shape[1])
    coef[0] = math.log(y.max()) if family == "poisson" else 0
    for _ in range(60):
        score, weights, mean = score_and_weights(coef)
        coef += np.linalg.solve((x.T * weights) @ x, score)
    steps = 1e-6 * np.eye(len(coef))
    score_diffs = [
        score_and_weights(coef - d)[0] - score_and_weights(coef + d)[0] for d in steps
    ]
    se = np.sqrt(np.diag(np.linalg.inv(np.array(score_diffs) / 2e-6)))
    table = _table(list(columns), coef, se, len(y)).assign(
        converged=True, odds_ratio=np.exp(coef)
    )
    return (
        table.assign(or_low=np.exp(table.ci_low), or_high=np.exp(table.ci_high)),
        mean,
    )


def with_sandwich_errors(
    table: pd.DataFrame,
    columns: pd.DataFrame,
    scores: pd.Series,
    weights: np.ndarray,
    groups: pd.Series | None = None,
) -> pd.DataFrame:
    """Rebuild a `glm` table with HC0 or clustered standard errors from row scores and weights."""
    x = columns.to_numpy(float)
    influence = pd.DataFrame(
        x * scores.to_numpy()[:, None] @ np.linalg.inv((x.T * weights) @ x)
    )
    (n, k), correction = x.shape, 1.0
    if groups is not None:
        influence = influence.groupby(groups.to_numpy()).sum()
        correction = len(influence) / (len(influence) - 1) * (n - 1) / (n - k)
    se = np.sqrt(correction * (influence**2).sum().to_numpy())
    return _table(list(table.term), table.coef.to_numpy(), se, n).assign(converged=True)


def _table(terms: list[str], coef: np.ndarray, se: np.ndarray, n: int) -> pd.DataFrame:
    stats = {
        "coef": coef,
        "se": se,
        "t": coef / se,
        "z": coef / se,
        "p": normal_p_value(coef / se),
    }
    ci_bounds = {"ci_low": coef - Z_95 * se, "ci_high": coef + Z_95 * se}
    return pd.DataFrame({"term": terms, **stats, **ci_bounds, "n": n}, index=terms)
