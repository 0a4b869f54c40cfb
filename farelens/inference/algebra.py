"""Driver-side least-squares solvers that drop collinear columns in term order."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from farelens.inference.blocks import EIGENVALUE_TOLERANCE, BlockLayout, batch_matvec

# A column is collinear if its residual on earlier columns is below this share of its centred norm
VARIATION_TOLERANCE = 1e-7
# or below this share of its uncentred norm, which is the level of rounding error.
SIZE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LeastSquares:
    """Least-squares solution for a design matrix X with k columns, of which `rank` are kept.

    Attributes:
        kept: Whether each column is linearly independent of the columns before it.
        whitener: A k-by-rank matrix W that makes the columns of X W orthonormal. Later passes
            work in those coordinates, where every matrix is well conditioned.
        rotated: The coefficients of X W.
        ssr: The sum of squared residuals.
        relations: One null-space vector v (X v = 0) per dropped column, scaled so that a row x
            that violates the dependency by more than rounding error has |x v| > 1.
        identified: Whether each column's coefficient is independent of which collinear columns
            were dropped.
    """

    kept: np.ndarray
    whitener: np.ndarray
    rotated: np.ndarray
    ssr: float
    relations: np.ndarray
    identified: np.ndarray

    @property
    def rank(self) -> int:
        """The number of columns kept."""
        return len(self.rotated)

    @property
    def coef(self) -> np.ndarray:
        """The coefficient of each column, or 0 if the column was dropped."""
        return self.whitener @ self.rotated

    def variances(self, rotated_covariance: np.ndarray) -> np.ndarray:
        """Return the variance of each coefficient, given the covariance of `rotated`."""
        return ((self.whitener @ rotated_covariance) * self.whitener).sum(axis=1)


@dataclass(frozen=True)
class BlockLeastSquares:
    """Like `LeastSquares`, with `whitener`, `rotated` and `relations` laid out by `blocks`.

    The whitener is square, and has a zero column at the position of each dropped column.
    """

    blocks: BlockLayout
    kept: np.ndarray
    whitener: np.ndarray
    rotated: np.ndarray
    ssr: float
    relations: np.ndarray
    identified: np.ndarray

    @property
    def rank(self) -> int:
        """The number of columns kept."""
        return int(self.kept.sum())

    @property
    def coef(self) -> np.ndarray:
        """The coefficient of each column, or 0 if the column was dropped."""
        return self.blocks.gather(batch_matvec(self.whitener, self.rotated))

    def variances(self, rotated_covariance: np.ndarray) -> np.ndarray:
        """Return the variance of each coefficient, given the covariance of `rotated`."""
        by_level = ((self.whitener @ rotated_covariance) * self.whitener).sum(axis=2)
        return self.blocks.gather(by_level)


def least_squares(
    rows: np.ndarray, centred_norms: np.ndarray, norms: np.ndarray
) -> LeastSquares:
    """Regress the last column of `rows` on the others.

    `centred_norms` and `norms` give each column's norm about its mean and about zero in the
    original data. They scale the tolerances below which a residual is treated as zero.
    """
    r_factor = np.linalg.qr(rows, mode="r")
    design = r_factor[:, :-1]
    outcome = r_factor[:, -1]
    tol = np.maximum(VARIATION_TOLERANCE * centred_norms, SIZE_TOLERANCE * norms)[:-1]
    kept, basis = _independent_columns(design, tol)

    whitener = np.zeros((len(kept), len(basis)))
    whitener[kept] = np.linalg.inv(np.triu(basis @ design[:, kept]))
    rotated = basis @ outcome
    residual_norm = float(np.linalg.norm(outcome - rotated @ basis))
    ssr = residual_norm**2 if residual_norm > SIZE_TOLERANCE * norms[-1] else 0.0

    null_space = np.eye(len(kept))[:, ~kept] - whitener @ (basis @ design[:, ~kept])
    null_space /= np.maximum(tol[~kept], SIZE_TOLERANCE)
    is_collinear = (
        np.abs(null_space) * np.linalg.norm(design, axis=0)[:, None] > 1
    ).any(axis=1)
    return LeastSquares(kept, whitener, rotated, ssr, null_space, kept & ~is_collinear)


def block_least_squares(
    blocks: BlockLayout, levels: np.ndarray, rows: np.ndarray, centred: np.ndarray
) -> BlockLeastSquares:
    """Solve `least_squares` for rows in block layout, where `levels` gives each row's level.

    `centred` holds the same rows with their means subtracted. Level-specific columns are
    eliminated first, so only the shared columns need a dense solve.
    """
    centred_norms, norms = (
        np.sqrt(blocks.total(levels, x**2)) for x in (centred, rows)
    )
    solution, shared_null_space = _solve_blocks(
        blocks, levels, rows, centred_norms, norms
    )
    if not (blocks.own and shared_null_space.size):
        return solution
    # A cross-level dependency dropped a shared column. Re-solve, dropping its last column instead.
    dropped = ~solution.kept
    dropped[blocks.columns[0, blocks.own :]] = False
    dropped[
        _dependent_columns(blocks.gather(shared_null_space * norms[:, :-1, None]))
    ] = True
    keep_mask = np.pad(~blocks.spread(dropped), [(0, 0), (0, 1)], constant_values=True)
    refit, _ = _solve_blocks(
        blocks, levels, rows * keep_mask[levels], centred_norms, norms
    )
    return replace(refit, relations=solution.relations, identified=solution.identified)


def gram_root(gram: np.ndarray) -> np.ndarray:
    """Return R such that R'R equals the given Gram matrix, or each one in a stack.

    Eigenvalues at the level of rounding error are zeroed, so exact dependencies stay exact.
    """
    norms = np.sqrt(np.maximum(np.diagonal(gram, axis1=-2, axis2=-1), 0))
    scale = np.where(norms > 0, norms, 1)
    eigvals, eigvecs = np.linalg.eigh(gram / scale[..., :, None] / scale[..., None, :])
    singular_values = np.sqrt(np.where(eigvals > EIGENVALUE_TOLERANCE, eigvals, 0))
    return (
        singular_values[..., :, None] * eigvecs.swapaxes(-1, -2) * norms[..., None, :]
    )


def append_outcome_column(basis: np.ndarray) -> np.ndarray:
    """Extend per-cell design matrices to pass the outcome through as the last column."""
    extended = np.pad(basis, [(0, 0), (0, 1), (0, 1)])
    extended[:, -1, -1] = 1
    return extended


def _solve_blocks(
    blocks: BlockLayout,
    levels: np.ndarray,
    rows: np.ndarray,
    centred_norms: np.ndarray,
    norms: np.ndarray,
) -> tuple[BlockLeastSquares, np.ndarray]:
    """Run batched Gram-Schmidt on the level-specific columns, then solve the shared ones densely.

    Returns the solution and the null-space vectors of the dropped shared columns.
    """
    n_local, rows = blocks.own, rows.copy()
    tol = np.maximum(VARIATION_TOLERANCE * centred_norms, SIZE_TOLERANCE * norms)
    # Each column of `rows` equals the original columns times the same column of `transform`.
    transform = np.tile(np.eye(blocks.width, blocks.width + 1), (blocks.count, 1, 1))
    kept = np.zeros(blocks.columns.shape, dtype=bool)
    rotated = np.zeros(blocks.columns.shape)
    local_null_space = np.zeros((blocks.count, blocks.width, n_local))
    for j in range(n_local):
        residual_norm = np.sqrt(blocks.level_sums(levels, rows[:, j] ** 2))
        kept[:, j] = residual_norm > tol[:, j]
        dropped = ~kept[:, j] & (blocks.columns[:, j] >= 0)
        local_null_space[dropped, :, j] = transform[dropped, :, j] / tol[
            dropped, j, None
        ].clip(SIZE_TOLERANCE)
        scale = kept[:, j] / np.where(kept[:, j], residual_norm, 1)
        rows[:, j] *= scale[levels]
        transform[:, :, j] *= scale[:, None]
        for _ in range(2):
            projection = blocks.level_sums(levels, rows[:, [j]] * rows[:, j + 1 :])
            rows[:, j + 1 :] -= rows[:, [j]] * projection[levels]
            transform[:, :, j + 1 :] -= transform[:, :, [j]] * projection[:, None]
            rotated[:, j] += projection[:, -1]

    shared_fit = least_squares(
        rows[:, n_local:], centred_norms[0, n_local:], norms[0, n_local:]
    )
    kept[:, n_local:] = shared_fit.kept
    positions = n_local + np.flatnonzero(shared_fit.kept)
    whitener = transform[:, :, :-1] * kept[:, None]
    whitener[:, :, positions] = transform[:, :, n_local:-1] @ shared_fit.whitener
    rotated[:, positions] = shared_fit.rotated
    shared_null_space = transform[:, :, n_local:-1] @ shared_fit.relations
    null_space = np.dstack(
        [local_null_space[:, :, local_null_space.any(axis=(0, 1))], shared_null_space]
    )
    is_collinear = (np.abs(null_space) * norms[:, :-1, None] > 1).any(axis=2)
    kept, identified = blocks.gather(kept), blocks.gather(kept & ~is_collinear)
    solution = BlockLeastSquares(
        blocks, kept, whitener, rotated, shared_fit.ssr, null_space, identified
    )
    return solution, shared_null_space


def _dependent_columns(null_space: np.ndarray) -> list[int]:
    """Return the indices of columns that are linear combinations of earlier columns.

    Entries of `null_space` with magnitude up to 1 are treated as zero.
    """
    dependent = []
    while (nonzero_rows := np.flatnonzero((np.abs(null_space) > 1).any(axis=1))).size:
        last = nonzero_rows[-1]
        dependent.append(last)
        pivot = np.abs(null_space[last]).argmax()
        update = np.outer(
            null_space[:last, pivot], null_space[last] / null_space[last, pivot]
        )
        null_space = np.delete(null_space[:last] - update, pivot, axis=1)
    return dependent


def _independent_columns(
    design: np.ndarray, tol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of columns independent of earlier ones, and their orthonormal basis as rows."""
    kept = np.zeros(design.shape[1], dtype=bool)
    basis = np.zeros(design.T.shape)
    rank = 0
    for index, column in enumerate(design.T):
        # Reorthogonalise to remove the rounding error of the first projection.
        for _ in range(2):
            column = column - (basis[:rank] @ column) @ basis[:rank]
        residual_norm = np.linalg.norm(column)
        if residual_norm > tol[index]:
            kept[index], basis[rank] = True, column / residual_norm
            rank += 1
    return kept, basis[:rank]
