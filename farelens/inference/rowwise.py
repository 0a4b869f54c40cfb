"""Native Spark expressions for row-level fitted quantities and their per-cell sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from farelens.functions.lists import array_literal_sql
from farelens.inference.blocks import batch_matvec
from farelens.inference.design import Design
from farelens.inference.moments import (
    upper_triangle_indices,
    extract_matrices,
    extract_vectors,
)
from farelens.workspace import broadcast_if_small, stage

# Up to this many cells, per-cell values are inlined as literals, which avoids a join per pass.
INLINE_CELLS = 256


class CellEvaluator:
    """Evaluates functions of the design row x on encoded rows, without materialising x.

    Within a cell, x is linear in z = (1, centred variables), so x b and |x M|^2 need only a few
    values per cell, which each row looks up by cell index. Unless there are few cells, the values
    are staged as a lookup table, so the query plan does not grow with the number of levels.
    """

    def __init__(self, design: Design, codes: np.ndarray, centre: np.ndarray) -> None:
        """Build the basis for the cells given by `codes`, with variables centred on `centre`."""
        self._design = design
        self._codes = codes
        self._centre = centre
        self.basis = design.basis(codes, centre)
        self.width = self.basis.shape[1]
        self.blocks = design.blocks
        self.levels = design.block_of(codes)

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each cell's vector w such that x b = w z, for coefficients b."""
        return batch_matvec(self.basis, self.blocks.spread(coefficients)[self.levels])

    def root(self, matrix: np.ndarray) -> np.ndarray:
        """Return each cell's triangular R such that |x M| = |R z|, for M in block layout."""
        return np.linalg.qr((self.basis @ matrix[self.levels]).mT, mode="r")

    def locate(self, df: DataFrame) -> DataFrame:
        """Replace the encoded factors with the `_cell` index, which is null for an unseen level."""
        factors = self._design.model.factor_columns
        if not factors:
            return df.withColumn("_cell", lit(0))
        levels = {
            f: self._design.levels[i].take(self._codes[:, i])
            for i, f in enumerate(factors)
        }
        schema = StructType([df.schema[factor] for factor in factors]).add(
            "_cell", "integer"
        )
        return df.join(self._table(df, levels, schema), factors, "left").drop(*factors)

    def evaluate(
        self,
        indexed_df: DataFrame,
        linear: Mapping[str, np.ndarray],
        quadratic: Mapping[str, np.ndarray] | None = None,
    ) -> DataFrame:
        """Add z as `_z<i>`, x b for each b in `linear`, and |x M|^2 for each M in `quadratic`.

        Rows with a missing input or an unseen level get nulls.
        """
        cell_values: dict[str, np.ndarray] = {}

        def build_dot_sql(weights: np.ndarray, start: int = 0) -> str:
            names = {
                index: f"_w{len(cell_values)}_{index}"
                for index in range(start, self.width)
            }
            cell_values.update(
                {name: weights[:, index] for index, name in names.items()}
            )
            return " + ".join(f"{name} * _z{index}" for index, name in names.items())

        linear_exprs = {
            name: build_dot_sql(self.weights(vector)) for name, vector in linear.items()
        }
        norm_exprs = {}
        for name, matrix in (quadratic or {}).items():
            # Summing squares of a triangular factor avoids cancellation and negative results.
            r_factor = self.root(matrix)
            components = {
                f"{name}{i}": build_dot_sql(r_factor[:, i], start=i)
                for i in range(r_factor.shape[1])
            }
            linear_exprs |= components
            norm_exprs[name] = (
                " + ".join(f"{column} * {column}" for column in components) or "0D"
            )

        z_exprs = {"_z0": "1D"}
        z_exprs |= {
            f"_z{i + 1}": f"_x{i} - ({mean}D)"
            for i, mean in enumerate(self._centre.tolist())
        }
        df = self._look_up(indexed_df, cell_values)
        for exprs in filter(None, (z_exprs, linear_exprs, norm_exprs)):
            df = df.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
            )
        return df.drop(*cell_values)

    def vector_sums(self, weight_sql: str) -> list[Column]:
        """Build the aggregates `_vector<i>` for the sum of weight * z."""
        return [
            expr(f"sum({weight_sql} * _z{i}) AS _vector{i}") for i in range(self.width)
        ]

    def matrix_sums(self, weight_sql: str) -> list[Column]:
        """Build the aggregates `_matrix<i>_<j>` for the sum of weight * z z'."""
        pairs = upper_triangle_indices(self.width)
        return [
            expr(f"sum({weight_sql} * _z{i} * _z{j}) AS _matrix{i}_{j}")
            for i, j in pairs
        ]

    def vector_total(self, cell_sums: pa.Table, whitener: np.ndarray) -> np.ndarray:
        """Combine per-cell `vector_sums` into the sum of weight * x in whitened coordinates."""
        levels, basis = self._rotated_basis(cell_sums, whitener)
        return self.blocks.total(
            levels,
            batch_matvec(basis.mT, extract_vectors(cell_sums, "_vector", self.width)),
        )

    def matrix_total(self, cell_sums: pa.Table, whitener: np.ndarray) -> np.ndarray:
        """Combine per-cell `matrix_sums` into the sum of weight * x x' in whitened coordinates."""
        levels, basis = self._rotated_basis(cell_sums, whitener)
        return self.blocks.total(
            levels,
            basis.mT @ extract_matrices(cell_sums, "_matrix", self.width) @ basis,
        )

    def _look_up(
        self, indexed_df: DataFrame, cell_values: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Add the values for each row's `_cell`, using a join or inlined array literals."""
        if len(self._codes) > INLINE_CELLS:
            return indexed_df.join(
                self._table(indexed_df, cell_values), "_cell", "left"
            )
        literals = {
            name: array_literal_sql(values.tolist(), "DOUBLE")
            for name, values in cell_values.items()
        }
        return indexed_df.selectExpr(
            "*", *(f"get({literals[name]}, _cell) AS {name}" for name in literals)
        )

    def _table(
        self,
        df: DataFrame,
        cell_values: Mapping[str, Sequence],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Build a lookup table with one row per `_cell` to join to `df`, broadcast if small."""
        arrow_table = pa.table(
            {**cell_values, "_cell": np.arange(len(self._codes), dtype=np.int32)}
        )
        lookup_df = df.sparkSession.createDataFrame(arrow_table, schema)
        if len(arrow_table) > INLINE_CELLS:
            # A DataFrame built from local data is embedded in every query plan until it is staged.
            lookup_df = stage(lookup_df)
        return broadcast_if_small(lookup_df, arrow_table.nbytes)

    def _rotated_basis(
        self, cell_sums: pa.Table, whitener: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cell_ids = cell_sums["_cell"].to_numpy()
        return (
            self.levels[cell_ids],
            self.basis[cell_ids] @ whitener[self.levels[cell_ids]],
        )


def sum_by_cell(df: DataFrame, aggregates: Sequence[Column]) -> pa.Table:
    """Aggregate evaluated rows by `_cell` and collect the result as an Arrow table."""
    # Grouping by the join key itself would stop Spark from splitting a skewed cell in the join.
    cell_sums = df.groupBy(expr("-_cell AS _key")).agg(*aggregates)
    return cell_sums.withColumn("_cell", -col("_key")).toArrow()
