"""A model's design matrix, represented per cell instead of materialised per row.

A cell is a combination of factor levels. Within a cell every dummy is constant, so a design row
is the short vector (1, numeric variables) times a matrix that depends only on the cell. Spark
therefore never materialises dummy columns: it groups by the factors, and the work per row does
not grow with the number of levels.
"""

from __future__ import annotations

import itertools
import math
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelens.inference.blocks import BlockLayout
from farelens.inference.terms import Factor, Model, numeric_part

INTERCEPT = "Intercept"


class Design:
    """A model's design columns for the factor levels observed in its training data.

    Attributes:
        levels: Each factor's levels in ascending order, with strings sorted by code point.
        names: The name of each design column.
        blocks: The columns arranged by the levels of the highest-cardinality factor. If the
            design is not `blocked`, a single block holds all columns in their original order.
    """

    def __init__(self, model: Model, cells: pa.Table, blocked: bool = True) -> None:
        self.model = model
        self.levels = [
            pc.unique(cells[column]).sort() for column in model.factor_columns
        ]
        self._coded = [
            self._coded_levels(term_index) for term_index in range(len(model.products))
        ]
        self.names = [
            name
            for term in zip(model.products, self._coded)
            for name in self._column_names(*term)
        ]
        n_levels = [len(levels) for levels in self.levels]
        self._blocked = (
            n_levels.index(max(n_levels)) if blocked and any(n_levels) else None
        )
        self.blocks, self._first_positions = self._arrange()

    @property
    def grid_size(self) -> int:
        """The number of level combinations, whether or not they occur in the data."""
        return math.prod(map(len, self.levels))

    def codes(self, cells: pa.Table) -> np.ndarray:
        """Return each factor's level index for every row of a table of encoded factors."""
        codes = np.zeros((cells.num_rows, len(self.levels)), dtype=np.int64)
        for index, column in enumerate(self.model.factor_columns):
            codes[:, index] = pc.index_in(cells[column], self.levels[index]).to_numpy()
        return codes

    def grid(self) -> np.ndarray:
        """Return the codes of every level combination, for scoring cells unseen in training."""
        combinations = list(
            itertools.product(*(range(len(levels)) for levels in self.levels))
        )
        return np.array(combinations, dtype=np.int64).reshape(
            self.grid_size, len(self.levels)
        )

    def block_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the block index of each cell."""
        return (
            np.zeros(len(codes), np.int64)
            if self._blocked is None
            else codes[:, self._blocked]
        )

    def basis(self, codes: np.ndarray, centre: np.ndarray | None = None) -> np.ndarray:
        """Return, per cell, the matrix mapping (1, variables - centre) to a block design row."""
        variables = [(), *self.model.variables]
        basis = np.zeros((len(codes), len(variables), self.blocks.width))
        for product, coding, start in zip(
            self.model.products, self._coded, self._first_positions
        ):
            offset = np.zeros(len(codes), dtype=np.int64)
            active = np.ones(len(codes), dtype=bool)
            for factor, level_codes in coding.items():
                active &= np.isin(codes[:, factor], level_codes)
                if factor != self._blocked:
                    offset = offset * len(level_codes) + np.searchsorted(
                        level_codes, codes[:, factor]
                    )
            basis[
                active, variables.index(numeric_part(product)), start + offset[active]
            ] = 1
        if centre is not None:
            basis[:, 0] += centre @ basis[:, 1:]
        return basis

    def _arrange(self) -> tuple[BlockLayout, list[int]]:
        """Return the block layout and each term's start position within a block."""
        n_blocks = 1 if self._blocked is None else len(self.levels[self._blocked])
        local, shared, start = {}, {}, 0
        for term, coding in enumerate(self._coded):
            shape = [len(level_codes) for level_codes in coding.values()]
            column_indices = start + np.arange(math.prod(shape)).reshape(shape)
            start += column_indices.size
            if self._blocked in coding:
                by_level = np.moveaxis(
                    column_indices, list(coding).index(self._blocked), 0
                )
                table = np.full((n_blocks, *by_level.shape[1:]), -1)
                table[coding[self._blocked]] = by_level
                local[term] = table.reshape(n_blocks, math.prod(table.shape[1:]))
            else:
                shared[term] = np.tile(column_indices.ravel(), (n_blocks, 1))

        columns = np.zeros((n_blocks, 0), dtype=np.int64)
        offsets = [0] * len(self._coded)
        for term, table in (local | shared).items():
            offsets[term], columns = columns.shape[1], np.hstack([columns, table])
        return (
            BlockLayout(columns, own=sum(table.shape[1] for table in local.values())),
            offsets,
        )

    def _coded_levels(self, term_index: int) -> dict[int, list[int]]:
        """Map each factor of a term to the codes of the levels that get a dummy column.

        A factor's baseline is omitted if the model already spans the term without that factor.
        """
        products = self.model.products
        product = products[term_index]
        spanned = [frozenset(other) for other in products]
        if any(
            len(earlier) == 1 and not numeric_part(earlier)
            for earlier in products[:term_index]
        ):
            spanned.append(frozenset())

        coding = {}
        for factor in (part for part in product if isinstance(part, Factor)):
            index = self.model.factors.index(factor.name)
            levels = self.levels[index].to_pylist()
            baseline = _baseline_index(factor, levels)
            omitted = baseline if frozenset(product) - {factor} in spanned else None
            coding[index] = [code for code in range(len(levels)) if code != omitted]
        return coding

    def _column_names(self, product: tuple, coding: dict[int, list[int]]) -> list[str]:
        def get_labels(part: str | Factor) -> list[str]:
            if isinstance(part, str):
                return [part]
            index = self.model.factors.index(part.name)
            return [
                f"{part.name}={self.levels[index][code].as_py()}"
                for code in coding[index]
            ]

        return [
            ":".join(parts) or INTERCEPT
            for parts in itertools.product(*map(get_labels, product))
        ]


def _baseline_index(factor: Factor, levels: list[Any]) -> int:
    if factor.baseline is None:
        return 0
    if factor.baseline not in levels:
        raise ValueError(
            f"no usable row has the baseline {factor.name} {factor.baseline!r}"
        )
    return levels.index(factor.baseline)
