"""Block-structured vectors and matrices for designs with one high-cardinality factor.

Each column of a term with that factor is specific to one level, and is zero in the rows of all
other levels. The Gram matrix is therefore bordered block-diagonal: one small block per level,
bordered by the columns that all levels share. Arrays here are indexed by level on the first axis,
with the level-specific (local) positions first and the shared ones repeated after them, so time
and memory grow linearly with the number of levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Eigenvalues of a unit-scale matrix below this threshold are treated as rounding error.
EIGENVALUE_TOLERANCE = 1e-12


def batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Multiply each matrix by the corresponding vector."""
    return np.einsum("lij,lj->li", matrices, vectors)


@dataclass(frozen=True)
class Whitening:
    """A whitening transform T of a symmetric matrix M, such that T'MT is the identity.

    Attributes:
        flat: Mask of the transformed axes whose eigenvalue is below `floor`. These axes are
            scaled as if the eigenvalue were `floor`.
    """

    transform: np.ndarray
    flat: np.ndarray
    floor: float


@dataclass(frozen=True)
class BlockLayout:
    """Mapping from (level, position) to design column index, or -1 if the level lacks it."""

    columns: np.ndarray
    own: int

    @property
    def count(self) -> int:
        """The number of levels."""
        return len(self.columns)

    @property
    def width(self) -> int:
        """The number of positions per level, both level-specific and shared."""
        return self.columns.shape[1]

    def spread(self, per_column: np.ndarray) -> np.ndarray:
        """Scatter one value per design column into the block layout."""
        return np.append(per_column, per_column.dtype.type(0))[self.columns]

    def gather(self, by_level: np.ndarray) -> np.ndarray:
        """Invert `spread`. Each position may hold a scalar or an array."""
        present = self.columns >= 0
        shape = (self.columns.max(initial=-1) + 1, *by_level.shape[2:])
        per_column = np.zeros(shape, dtype=by_level.dtype)
        per_column[self.columns[present]] = by_level[present]
        return per_column

    def level_sums(self, levels: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Sum `parts` grouped by level."""
        sums = np.zeros((self.count, *parts.shape[1:]))
        np.add.at(sums, levels, parts)
        return sums

    def with_shared_totals(self, by_level: np.ndarray) -> np.ndarray:
        """Return a copy with the shared entries replaced by their sums over all levels."""
        shared = (slice(None), *[slice(self.own, None)] * (by_level.ndim - 1))
        totals = by_level.copy()
        totals[shared] = by_level[shared].sum(axis=0)
        return totals

    def total(self, levels: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Sum `parts`, each computed from the rows of one level, into a block vector or matrix."""
        return self.with_shared_totals(self.level_sums(levels, parts))

    def dot(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the dot product of two block vectors."""
        products = left * right
        return float(products[:, : self.own].sum() + products[0, self.own :].sum())

    def transposed_times(self, transform: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Compute T'v for a transform T whose shared rows have no level-specific entries."""
        deduplicated = vector.copy()
        deduplicated[1:, self.own :] = 0
        return self.with_shared_totals(batch_matvec(transform.mT, deduplicated))

    def whiten(
        self, matrix: np.ndarray, kept: np.ndarray, min_scale: float = 0
    ) -> Whitening:
        """Whiten a matrix over the `kept` columns: first each block, then the Schur complement."""
        n_local = self.own
        tiny = np.sqrt(np.finfo(float).tiny)
        scale = np.diagonal(matrix, axis1=1, axis2=2).max(initial=max(min_scale, tiny))
        matrix = matrix + scale * np.eye(self.width) * ~self.spread(kept)[:, None]
        floor = EIGENVALUE_TOLERANCE * scale

        local_eigvals, local_eigvecs = np.linalg.eigh(matrix[:, :n_local, :n_local])
        local_eigvecs /= np.sqrt(np.maximum(local_eigvals, floor))[:, None]
        border = local_eigvecs.mT @ matrix[:, :n_local, n_local:]
        eigvals, eigvecs = np.linalg.eigh(
            matrix[0, n_local:, n_local:] - (border.mT @ border).sum(axis=0)
        )
        eigvecs /= np.sqrt(np.maximum(eigvals, floor))

        transform = np.zeros_like(matrix)
        transform[:, :n_local, :n_local] = local_eigvecs
        transform[:, :n_local, n_local:] = -local_eigvecs @ border @ eigvecs
        transform[:, n_local:, n_local:] = eigvecs
        below_floor = (
            np.hstack([local_eigvals, np.tile(eigvals, (self.count, 1))]) < floor
        )
        return Whitening(transform, below_floor, floor)
