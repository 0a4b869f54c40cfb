"""One-way fixed-effects least squares that supports scoring with any number of groups."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from farelens.inference.coefficients import (
    Coefficients,
    cluster_correction,
    divide_or_nan,
)
from farelens.inference.moments import (
    upper_triangle_indices,
    extract_matrices,
    summed_matrix,
    sum_aggregates,
)
from farelens.inference.sandwich import robust_weight_sql
from farelens.inference.terms import Model
from farelens.inference.within import fit_from_moments, pooled_entries, unit_means
from farelens.names import as_column
from farelens.workspace import measure


class AbsorbedFit:
    """A `fit_within` result together with its absorbed fixed effects, which stay in Spark.

    Set `many_units` when each task processes thousands of units, such as drivers. The fit is the
    same, but shuffles far less data per unit at the cost of an extra scan; see `pooled_entries`.

    Attributes:
        coefficients: The coefficients of the model's terms, with classical standard errors.
        rank: The rank of the full design matrix, including the unit fixed effects.
    """

    def __init__(
        self, df: DataFrame, model: Model, unit: str, *, many_units: bool = False
    ) -> None:
        with pooled_entries(df, model, unit, many_units) as (moments_df, cells):
            within = fit_from_moments(moments_df, model, cells, clustered=False)
            solution = within.solution
            self._axes = {
                f"_axis{i}": axis for i, axis in enumerate(solution.whitener.T)
            }
            self._relations = {
                f"_relation{i}": v for i, v in enumerate(solution.relations.T)
            }
            self._units = measure(
                unit_means(moments_df, within, self._axes | self._relations)
            )
        self._rows = df
        self._solution = solution
        self._cells = within.evaluator()
        self.model = within.design.model
        self.unit = unit
        self.n = within.n
        self.rank = within.rank
        self.residual_variance = divide_or_nan(solution.ssr, within.n - within.rank)
        self.coefficients = within.classical

    def effects(self) -> DataFrame:
        """Return one row per unit with its row count `n` and its intercept `effect`."""
        return self._units.table.select("_unit", "_n", "_effect").toDF(
            self.unit, "n", "effect"
        )

    def robust(self, kind: str = "HC3") -> Coefficients:
        """Return the coefficients with HC0, HC2 or HC3 standard errors, using one extra pass."""
        if not self._axes:
            return self.coefficients
        evaluated_df = self.evaluate(
            self.model.complete_rows(self._rows, _unit=self.unit)
        )
        weighted_df = evaluated_df.withColumn("_weight", expr(robust_weight_sql(kind)))
        entry_template = "_weight * _axis{0} * _axis{1}"
        return self._with_filling(
            summed_matrix(weighted_df, entry_template, len(self._axes))
        )

    def clustered(self, cluster: str) -> tuple[Coefficients, int]:
        """Return the coefficients with cluster-robust standard errors, and the cluster count.

        `cluster` can be any column, and units need not be nested within clusters. Rows where it
        is null form a single cluster.
        """
        encoded_df = self.model.encode(self._rows).withColumns(
            {"_unit": as_column(self.unit), "_cluster": as_column(cluster)}
        )
        inputs_df = encoded_df.select("_unit", "_cluster", *self.model.input_columns)
        complete_df = inputs_df.dropna(subset=["_unit", *self.model.input_columns])
        # Join first: the inputs are fewer than the derived columns and compress better in a shuffle.
        evaluated_df = self.evaluate(self._with_unit_means(complete_df))
        score_exprs = {
            f"_score{i}": f"(_y - _fit) * {axis}" for i, axis in enumerate(self._axes)
        }
        scores_df = evaluated_df.groupBy("_cluster").agg(
            count("*"), *sum_aggregates(score_exprs)
        )
        products = {
            f"_total{i}_{j}": f"_score{i} * _score{j}"
            for i, j in upper_triangle_indices(len(score_exprs))
        }
        totals = scores_df.agg(
            count("*").alias("_clusters"), *sum_aggregates(products)
        ).toArrow()
        n_clusters = totals["_clusters"][0].as_py()
        correction = cluster_correction(n_clusters, self.n, self.rank)
        return (
            self._with_filling(
                correction * extract_matrices(totals, "_total", len(score_exprs))[0]
            ),
            n_clusters,
        )

    def evaluate(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `_fit`, `_leverage` and `_breach` columns.

        `_breach` measures how far a row violates the linear dependencies of the dropped columns.
        Each `_axis<i>` is a whitened design column, centred on the unit's training mean.
        """
        if "_unit" not in encoded_df.columns:
            encoded_df = encoded_df.withColumn("_unit", as_column(self.unit))
        linear_forms = self._axes | self._relations
        located_df = self._cells.locate(encoded_df)
        evaluated_df = self._cells.evaluate(
            located_df, {"_slopes": self._solution.coef} | linear_forms
        )
        if "_effect" not in evaluated_df.columns:
            evaluated_df = self._with_unit_means(evaluated_df)
        demeaned_cols = {name: expr(f"{name} - {name}_mean") for name in linear_forms}
        return evaluated_df.withColumns(demeaned_cols).selectExpr(
            "*",
            "_slopes + _effect AS _fit",
            " + ".join(["1 / _n", *(f"{a} * {a}" for a in self._axes)])
            + " AS _leverage",
            " + ".join(["0D", *(f"{r} * {r}" for r in self._relations)])
            + " AS _breach",
        )

    def _with_unit_means(self, df: DataFrame) -> DataFrame:
        return df.join(self._units.for_join(), "_unit", "left")

    def _with_filling(self, sandwich_meat: np.ndarray) -> Coefficients:
        # After a perfect fit, the second-pass residuals are only rounding error.
        variances = self._solution.variances(sandwich_meat * (self._solution.ssr > 0))
        return replace(self.coefficients, variances=variances, degrees=math.inf)
