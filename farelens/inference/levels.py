"""Shared slopes and per-level coefficients for one factor, with the levels kept in Spark.

Each level is parameterised by its `_height`, the linear predictor evaluated at the level's own
`_centre`. This makes heights and slopes orthogonal, so the slopes need only aggregates over levels,
and each level's results depend only on its own row, the baseline row and those aggregates. The
levels table is never collected to the driver, and is broadcast only if its measured size allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit, when

from farelens.functions import normal
from farelens.inference.algebra import LeastSquares
from farelens.inference.coefficients import CONFIDENCE, cluster_correction
from farelens.inference.design import INTERCEPT
from farelens.inference.distributions import critical_value, two_sided_p
from farelens.inference.moments import (
    SqlRepeater,
    upper_triangle_indices,
    sum_aggregates,
)
from farelens.inference.terms import Factor, Model, numeric_part
from farelens.sources.results import create_dataframe_from_dicts
from farelens.workspace import CheckpointedTable, broadcast_if_small, cached, measure


@dataclass(frozen=True)
class LevelCovariance:
    """The covariance entries of heights and rotated slopes needed for a regression table.

    Attributes:
        levels: One row per level, with the variance of its height (`_own`) and its covariance with
            the baseline height (`_tie`) and with each rotated slope (`_cross<i>`).
        shared: The covariance matrix of the rotated slopes.
    """

    levels: DataFrame
    shared: np.ndarray
    n_clusters: int | None = None


@dataclass(frozen=True)
class LevelPredictor:
    """A linear predictor with its level effects stored in a DataFrame.

    Attributes:
        levels: One row per level, with its value (`_key`), that value as a string (`_level`), its
            `_height`, its `_centre<i>` per variable, and the height's information (`_weight`).
        whitener: Transforms the retained slopes so that their information matrix is the identity.
        solution: The within-level least-squares solution, which determines the retained slopes.
        merged: Levels whose dummies are collinear with earlier terms. They share the baseline row,
            and their count never exceeds the number of slopes.
    """

    model: Model
    levels: CheckpointedTable
    slopes: np.ndarray
    whitener: np.ndarray
    solution: LeastSquares
    n: int
    baseline: str | None
    merged: tuple[str, ...] = ()

    @property
    def rank(self) -> int:
        """The number of linearly independent design columns."""
        return self.levels.rows + self.solution.rank

    @property
    def slope_names(self) -> list[str]:
        """The name of each numeric term."""
        return [
            ":".join(product)
            for product in self.model.products
            if numeric_part(product)
        ]

    @property
    def is_factor_last(self) -> bool:
        """Whether the dummies come after the slopes, and so are dropped first if collinear."""
        return isinstance(self.model.terms[-1], Factor)

    @property
    def dropped(self) -> list[str]:
        """The names of the terms dropped as collinear."""
        slopes = [
            name
            for name, is_kept in zip(self.slope_names, self.solution.kept)
            if not is_kept
        ]
        dummies = [
            f"{self.model.factors[0]}={level}" for level in reversed(self.merged)
        ]
        return [INTERCEPT] * (not self.n) + slopes + dummies

    @property
    def is_baseline(self) -> Column:
        """A boolean column that is true where `_key` is the baseline level."""
        return col("_key").cast("string") == lit(self.baseline)

    def slope(self, term: str) -> float:
        """Return a numeric term's coefficient, or NaN if it is not identified."""
        index = self.slope_names.index(term)
        return (
            float(self.slopes[index]) if self.solution.identified[index] else math.nan
        )

    def evaluate(self, encoded_df: DataFrame) -> DataFrame:
        """Join each row to its level, adding its `_offset<i>` from the level centre and its `_fit`.

        `_axis<i>` holds the offsets in rotated coordinates. All are null for unknown levels.
        """
        per_slope = SqlRepeater(len(self.slopes))
        level = col("_f0").cast("string")
        if self.merged:
            level = when(level.isin(*self.merged), self.baseline).otherwise(level)
        # Pass the slopes through the join so the generated code stays the same across iterations.
        slope_exprs = [
            f"{number_sql(slope)} AS _slope{i}" for i, slope in enumerate(self.slopes)
        ]
        level_exprs = [
            "_level",
            "_key",
            "_weight",
            "_height",
            *per_slope("_centre#"),
            *slope_exprs,
        ]
        levels_df = broadcast_if_small(
            self.levels.table.selectExpr(*level_exprs), self.levels.size_bytes
        )
        joined_df = encoded_df.withColumn("_level", level).join(
            levels_df, "_level", "left"
        )
        fit_sql = " + ".join(["_height", *per_slope("_slope# * _offset#")])
        offsets_df = joined_df.selectExpr("*", *per_slope("_x# - _centre# AS _offset#"))
        return offsets_df.selectExpr("*", f"{fit_sql} AS _fit", *self._rotated_offsets)

    def classical(self, dispersion: float) -> LevelCovariance:
        """Return the inverse information scaled by the dispersion, without scanning the data."""
        variance_expr = f"try_divide({number_sql(dispersion)}, _weight) AS _own"
        zero_covariances = [
            "0D AS _tie",
            *SqlRepeater(self.solution.rank)("0D AS _cross#"),
        ]
        slope_covariance = dispersion * np.eye(self.solution.rank)
        return LevelCovariance(
            self.levels.table.selectExpr("*", variance_expr, *zero_covariances),
            slope_covariance,
        )

    def robust(self, fitted_df: DataFrame, squared_score_sql: str) -> LevelCovariance:
        """Compute the sandwich covariance from `evaluate` output and SQL for the squared score."""
        axes = range(self.solution.rank)
        index_pairs = upper_triangle_indices(self.solution.rank)
        sum_exprs = {"_own": "try_divide(_square, _weight * _weight)", "_tie": "0D"}
        sum_exprs |= {
            f"_cross{i}": f"try_divide(_square * _axis{i}, _weight)" for i in axes
        }
        sum_exprs |= {
            f"_shared{i}_{j}": f"_square * _axis{i} * _axis{j}" for i, j in index_pairs
        }
        by_level = fitted_df.selectExpr("*", f"{squared_score_sql} AS _square").groupBy(
            "_key"
        )
        metrics = matrix_sum_aggregates("_shared", "_shared{0}_{1}", len(axes))
        levels = measure(
            by_level.agg(*self.carried("_weight"), *sum_aggregates(sum_exprs)),
            **metrics,
        )
        return LevelCovariance(
            levels.table, matrix_from_metrics(levels, "_shared", len(axes))
        )

    def clustered(self, fitted_df: DataFrame, score_sql: str) -> LevelCovariance:
        """Compute the cluster-robust covariance by `_cluster`; clusters may span several levels."""
        per_axis = SqlRepeater(self.solution.rank)
        influence_exprs = {"_pull": f"try_divide({score_sql}, _weight)"}
        influence_exprs |= dict(
            zip(per_axis("_push#"), per_axis(f"{score_sql} * _axis#"))
        )
        level_aggs = self.carried("_weight")
        with cached(
            fitted_df.groupBy("_cluster", "_key").agg(
                *level_aggs, *sum_aggregates(influence_exprs)
            )
        ) as influence_df:
            baseline_influence = F.sum(
                when(self.is_baseline, col("_pull")).otherwise(0.0)
            )
            slope_influences = map(expr, per_axis("sum(_push#) AS _total#"))
            clusters = measure(
                influence_df.groupBy("_cluster").agg(
                    baseline_influence.alias("_on_baseline"), *slope_influences
                ),
                **matrix_sum_aggregates(
                    "_shared", "_total{0} * _total{1}", per_axis.count
                ),
            )
            correction = (
                cluster_correction(clusters.rows, self.n, self.rank)
                if self.n
                else math.nan
            )
            multipliers = {"_own": "_pull", "_tie": "_on_baseline"}
            multipliers |= dict(zip(per_axis("_cross#"), per_axis("_total#")))
            sum_exprs = {
                name: f"{number_sql(correction)} * _pull * {x}"
                for name, x in multipliers.items()
            }
            by_level = influence_df.join(clusters.for_join(), "_cluster").groupBy(
                "_key"
            )
            levels = measure(by_level.agg(*level_aggs, *sum_aggregates(sum_exprs)))
        slope_covariance = correction * matrix_from_metrics(
            clusters, "_shared", per_axis.count
        )
        return LevelCovariance(levels.table, slope_covariance, clusters.rows)

    def terms(
        self, covariance: LevelCovariance, with_dropped: bool = False
    ) -> DataFrame:
        """Return each `term` with its `coef` and `se`, in model order."""
        variances = (self.whitener @ covariance.shared * self.whitener).sum(axis=1)
        slope_estimates = zip(
            self.slope_names, self.slopes.tolist(), np.sqrt(variances.clip(0)).tolist()
        )
        rows = [
            {"term": name, "coef": coef, "se": se, "_place": index + 2}
            for index, (name, coef, se) in enumerate(slope_estimates)
            if self.solution.kept[index]
        ]
        if with_dropped:
            positions = {
                name: position
                for position, name in enumerate([INTERCEPT, *self.slope_names], 1)
            }
            rows += [
                {"term": t, "_place": positions.get(t, len(positions) + 2)}
                for t in self.dropped
            ]
        spark = self.levels.table.sparkSession
        schema = "term STRING, coef DOUBLE, se DOUBLE"
        terms_df = create_dataframe_from_dicts(spark, rows, f"{schema}, _place INT")
        if self.n:
            terms_df = terms_df.unionByName(
                self._level_terms(covariance), allowMissingColumns=True
            )
            terms_df = terms_df.orderBy("_place", "_key")
        return terms_df.select("term", "coef", "se")

    def carried(self, *extra_cols: str) -> list[Column]:
        """Return aggregates that preserve a level's height, centre and `extra_cols` in a groupBy.

        Rows are joined on `_level` but grouped by `_key`, so Spark does not reuse the join's
        partitioning and is free to split a skewed level that holds a large share of the rows.
        """
        names = ["_height", *SqlRepeater(len(self.slopes))("_centre#"), *extra_cols]
        return [expr(f"first({name}) AS {name}") for name in names]

    @property
    def _rotated_offsets(self) -> list[str]:
        offsets, axes = SqlRepeater(len(self.slopes))("_offset#"), self.whitener.T
        return [f"{dot_sql(offsets, axis)} AS _axis{i}" for i, axis in enumerate(axes)]

    def _level_terms(self, covariance: LevelCovariance) -> DataFrame:
        """Return the baseline's intercept and each other level's contrast with the baseline."""
        per_slope = SqlRepeater(len(self.slopes))
        per_axis = SqlRepeater(self.solution.rank)
        baseline_row = covariance.levels.where(self.is_baseline).collect()[0]

        def reference_sql(name: str) -> str:
            return f"if(_is_baseline, 0D, {number_sql(baseline_row[name])})"

        offsets = [
            f"_centre{i} - {reference_sql(f'_centre{i}')} AS _offset{i}"
            for i in range(per_slope.count)
        ]
        levels_df = covariance.levels.withColumn("_is_baseline", self.is_baseline)
        levels_df = levels_df.selectExpr("*", *offsets).selectExpr(
            "*", *self._rotated_offsets
        )
        variance_terms = [
            f"_own + {reference_sql('_own')} - if(_is_baseline, 0D, 2 * _tie)"
        ] + [
            f"{axis} * ({dot_sql(per_axis('_axis#'), row)} - 2 * ({cross} - {reference_sql(cross)}))"
            for axis, cross, row in zip(
                per_axis("_axis#"), per_axis("_cross#"), covariance.shared
            )
        ]
        coef_sql = f"_height - {reference_sql('_height')} - {dot_sql(per_slope('_offset#'), self.slopes)}"
        position = per_slope.count + 2 if self.is_factor_last else 1
        dummy_name = concat(
            lit(f"{self.model.factors[0]}="), col("_key").cast("string")
        )
        return levels_df.selectExpr(
            "*", f"{' + '.join(variance_terms)} AS _variance"
        ).select(
            when(col("_is_baseline"), INTERCEPT).otherwise(dummy_name).alias("term"),
            expr(f"{coef_sql} AS coef"),
            expr("sqrt(if(_variance < 0, 0D, _variance)) AS se"),
            expr(f"if(_is_baseline, 0, {position}) AS _place"),
            "_key",
        )


def add_test_statistics(
    terms_df: DataFrame, dof: float = math.inf, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add `statistic`, two-sided `p`, `ci_low` and `ci_high`, computed from `coef` and `se`."""

    @arrow_udf("DOUBLE")
    def student_t_p_value(statistics: pa.Array) -> pa.Array:
        values = statistics.fill_null(math.nan).to_pylist()
        return pa.array(
            [two_sided_p(t, dof) for t in values], pa.float64(), from_pandas=True
        )

    critical_sql = number_sql(critical_value(confidence, dof))
    p_value_fn = normal.two_sided_p if math.isinf(dof) else student_t_p_value
    statistics_df = terms_df.selectExpr("*", "try_divide(coef, se) AS statistic")
    return statistics_df.withColumn("p", p_value_fn("statistic")).selectExpr(
        "*",
        f"coef - {critical_sql} * se AS ci_low",
        f"coef + {critical_sql} * se AS ci_high",
    )


def level_factor(model: Model) -> Factor:
    """Validate the model and return its factor.

    The model must have an intercept, distinct numeric terms, and one factor, either first or last.
    """
    factors = [
        term
        for term in [*model.terms[:1], *model.terms[-1:]]
        if isinstance(term, Factor)
    ]
    reduced_model = model.without(*factors[:1])
    is_additive = (
        not reduced_model.factors and len(model.variables) == len(model.terms) - 1
    )
    if not (model.intercept and factors and is_additive):
        raise ValueError(
            "the model needs an intercept, and one factor before or after its numbers"
        )
    return factors[0]


def number_sql(value: float | None) -> str:
    """Format a number as a SQL double literal, or NULL if it is missing or not finite."""
    return (
        f"({float(value)!r}D)"
        if value is not None and math.isfinite(value)
        else "double(NULL)"
    )


def dot_sql(columns: Iterable[str], weights: Iterable[float]) -> str:
    """Build a SQL expression for a weighted sum of columns."""
    products = (
        f"{number_sql(weight)} * {column}" for column, weight in zip(columns, weights)
    )
    return f"({' + '.join(['0D', *products])})"


def matrix_sum_aggregates(prefix: str, template: str, size: int) -> dict[str, Column]:
    """Build `measure` metrics that sum a symmetric matrix; `template` is formatted with i and j."""
    return {
        f"{prefix}{i}_{j}": expr(f"sum({template.format(i, j)})")
        for i, j in upper_triangle_indices(size)
    }


def matrix_from_metrics(table: CheckpointedTable, prefix: str, size: int) -> np.ndarray:
    """Assemble the matrix from `matrix_sum_aggregates` metrics; all zeros for an empty table."""
    matrix = np.zeros((size, size))
    for i, j in upper_triangle_indices(size):
        matrix[i, j] = matrix[j, i] = table.metrics[f"{prefix}{i}_{j}"] or 0.0
    return matrix
