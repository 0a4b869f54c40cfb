"""Aggregate a table into per-cell moments for one or more models in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from farelens.inference.algebra import (
    BlockLeastSquares,
    block_least_squares,
    gram_root,
    append_outcome_column,
)
from farelens.inference.blocks import batch_matvec
from farelens.inference.design import Design
from farelens.inference.moments import Moments, group_moments
from farelens.inference.rowwise import CellEvaluator
from farelens.inference.terms import Model


@dataclass(frozen=True)
class CellSummary:
    """Per-cell sufficient statistics of a model's complete rows. The outcome is the last value."""

    design: Design
    codes: np.ndarray
    moments: Moments
    n_dropped: int

    @property
    def n(self) -> int:
        """The number of complete rows."""
        return int(self.moments.n.sum())

    @cached_property
    def means(self) -> np.ndarray:
        """The overall means of the variables and the outcome."""
        if not self.n:
            return np.zeros(self.moments.mean.shape[1])
        offset = self.moments.mean[0]
        return offset + self.moments.n @ (self.moments.mean - offset) / self.n

    def evaluator(self, for_new_rows: bool = False) -> CellEvaluator:
        """Build an evaluator for the observed cells, or all level combinations for new rows."""
        codes = self.design.grid() if for_new_rows else np.unique(self.codes, axis=0)
        return CellEvaluator(self.design, codes, centre=self.means[:-1])

    def rows_at(self, factor: str, level: Any) -> int:
        """Count the complete rows at the given level of a factor."""
        index = self.design.model.factors.index(factor)
        levels = self.design.levels[index].take(self.codes[:, index]).to_pylist()
        return sum(
            int(n)
            for n, cell_level in zip(self.moments.n, levels)
            if cell_level == level
        )

    def solve(self) -> BlockLeastSquares:
        """Solve least squares on a few pseudo-rows per cell that preserve the cross-products."""
        blocks = self.design.blocks
        levels = self.design.block_of(self.codes)
        n = self.moments.n[:, None]
        means = self._mean_rows
        basis = append_outcome_column(self.design.basis(self.codes))
        scatter_rows = gram_root(self.moments.scatter) @ basis[:, 1:]
        counts = blocks.total(levels, n * np.ones_like(means))
        column_means = (
            blocks.total(levels, n * means)
            / counts.clip(1)
            * self.design.model.intercept
        )

        def build_pseudo_rows(cell_means: np.ndarray) -> np.ndarray:
            return np.vstack(
                [np.sqrt(n) * cell_means, scatter_rows.reshape(-1, blocks.width + 1)]
            )

        row_levels = np.concatenate([levels, np.repeat(levels, scatter_rows.shape[1])])
        centred_rows = build_pseudo_rows(means - column_means[levels])
        return block_least_squares(
            blocks, row_levels, build_pseudo_rows(means), centred_rows
        )

    def split_off_mean(
        self, solution: BlockLeastSquares
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercept's whitened unit vector, and `rotated` with it projected out.

        For a model without an intercept, the vector is zero.
        """
        blocks = self.design.blocks
        levels = self.design.block_of(self.codes)
        whitened_rows = batch_matvec(
            solution.whitener[levels].mT, self._mean_rows[:, :-1]
        )
        intercept_axis = (
            blocks.total(levels, self.moments.n[:, None] * whitened_rows)
            * self.design.model.intercept
        )
        intercept_axis /= np.sqrt(blocks.dot(intercept_axis, intercept_axis)) or 1
        return (
            intercept_axis,
            solution.rotated
            - blocks.dot(solution.rotated, intercept_axis) * intercept_axis,
        )

    @cached_property
    def _mean_rows(self) -> np.ndarray:
        """Each cell's mean design row, followed by its mean outcome."""
        basis = append_outcome_column(self.design.basis(self.codes))
        return basis[:, 0] + np.einsum("cv,cvk->ck", self.moments.mean, basis[:, 1:])


def summarise_models(
    df: DataFrame, models: Sequence[Model], blocked: bool = True
) -> list[CellSummary]:
    """Summarise a table for any number of models in one scan."""
    return collect_summaries(cell_moments(df, models), models, blocked)


def cell_moments(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute the per-cell moments for `summarise_models`. Also supports streaming DataFrames.

    The set of complete rows differs between models, so rows are grouped by a completeness flag
    per model as well as by cell. A variable shared by several models is aggregated only once.
    """
    key_exprs = {}
    for index, model in enumerate(models):
        prefix = f"_m{index}"
        df = model.encode(df, prefix=prefix)
        is_complete = " AND ".join(
            f"{prefix}{column} IS NOT NULL" for column in model.input_columns
        )
        key_exprs[f"{prefix}_complete"] = is_complete
        key_exprs |= {
            prefix + f: f"if({is_complete}, {prefix}{f}, NULL)"
            for f in model.factor_columns
        }
    value_columns, _ = _shared_values(models)
    projected_df = df.selectExpr(
        *(f"{sql} AS {key}" for key, sql in key_exprs.items()),
        *(f"coalesce({column}, 0D) AS {column}" for column in value_columns),
    )
    return group_moments(projected_df, list(key_exprs), value_columns)


def collect_summaries(
    moments_df: DataFrame, models: Sequence[Model], blocked: bool = True
) -> list[CellSummary]:
    """Collect the result of `cell_moments`, which has one row per cell, and split it by model."""
    table = moments_df.toArrow()
    value_columns, indices_by_model = _shared_values(models)
    n_rows = int(table["_n"].to_numpy().sum())
    summaries = []
    for index, model in enumerate(models):
        cells = table.filter(table[f"_m{index}_complete"])
        cells = cells.rename_columns({f"_m{index}{f}": f for f in model.factor_columns})
        design = Design(model, cells, blocked)
        moments = Moments.from_arrow(cells, len(value_columns)).of(
            indices_by_model[index]
        )
        summaries.append(
            CellSummary(
                design, design.codes(cells), moments, n_rows - int(moments.n.sum())
            )
        )
    return summaries


def _shared_values(models: Sequence[Model]) -> tuple[list[str], list[list[int]]]:
    """Return the deduplicated value columns of all models, and each model's indices into them."""
    column_by_key: dict[tuple, str] = {}
    indices_by_model = []
    for index, model in enumerate(models):
        value_indices = []
        columns = [*model.variable_columns, "_y"]
        for column, source_columns in zip(
            columns, [*model.variables, (model.outcome,)]
        ):
            dedup_key = (
                (index, *source_columns)
                if model.computed.keys() & set(source_columns)
                else source_columns
            )
            column_by_key.setdefault(dedup_key, f"_m{index}{column}")
            value_indices.append(list(column_by_key).index(dedup_key))
        indices_by_model.append(value_indices)
    return list(column_by_key.values()), indices_by_model
