"""Property-based tests for the NumPy and Arrow helpers."""

import math
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from farelens.inference.algebra import block_least_squares, gram_root, least_squares
from farelens.inference.design import Design
from farelens.inference.terms import Factor, Model, crossed
from farelens.operators.batches import iter_sorted_groups

deterministic_settings = settings(
    derandomize=True, deadline=None, database=None, max_examples=300
)
limits = st.integers(0, 9) | st.just(math.inf)
small_matrices = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, min_side=2, max_side=6),
    elements=st.integers(-2, 2),
)


@deterministic_settings
@given(st.lists(st.sampled_from([None, "a", "b", "c"])), st.integers(1, 6), limits)
def test_groups_are_split_only_above_max_rows(keys, batch_size, max_rows):
    keys.sort(key=str)
    batches = pa.table({"key": pa.array(keys, pa.string())}).to_batches(batch_size)
    chunks = [
        table["key"].to_pylist()[start:end]
        for table, starts in iter_sorted_groups(batches, ["key"], max_rows)
        for start, end in pairwise([*starts, len(table)])
    ]
    assert [key for chunk in chunks for key in chunk] == keys
    assert all(
        len(set(chunk)) == 1 and len(chunk) <= max_rows + batch_size for chunk in chunks
    )
    for _, group_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        assert all(len(chunk) > max_rows for chunk in list(group_chunks)[:-1])


@deterministic_settings
@given(small_matrices, st.sampled_from([1e-6, 1, 1e6]))
def test_least_squares_from_gram_matrix_at_any_rank_and_scale(matrix, scale):
    x, y = matrix[:, :-1], matrix[:, -1]
    rank = np.linalg.matrix_rank
    columns = range(x.shape[1])
    padded = np.column_stack([np.zeros(len(x)), x])
    scaled = np.column_stack([x[:, 0] * scale, matrix[:, 1:]])
    norms = np.linalg.norm(scaled, axis=0)

    solution = least_squares(gram_root(scaled.T @ scaled), norms, norms)
    fitted = x @ np.linalg.lstsq(x, y)[0]
    assert np.allclose(scaled[:, :-1] @ solution.coef, fitted)
    assert np.isclose(solution.ssr, np.sum((y - fitted) ** 2))
    assert list(solution.kept) == [
        rank(x[:, : j + 1]) > rank(padded[:, : j + 1]) for j in columns
    ]
    assert list(solution.identified) == [
        rank(np.delete(padded, j + 1, 1)) < rank(x) for j in columns
    ]


G, H = Factor("g"), Factor("h")
TERM_LISTS = [
    ["x", G],
    [G, "x"],
    crossed("x", G),
    ["x", *crossed(G, H)],
    [H, ("x", G), G],
]


@deterministic_settings
@given(
    arrays(int, st.tuples(st.integers(1, 12), st.just(4)), elements=st.integers(0, 3)),
    st.sampled_from(TERM_LISTS),
    st.booleans(),
)
def test_block_least_squares_matches_dense_solver(rows, terms, intercept):
    model = Model("y", terms, intercept)
    cells = pa.table({"_f0": rows[:, 0], "_f1": rows[:, 1] % 3})

    def build_augmented_matrix(design: Design) -> np.ndarray:
        basis = design.basis(design.codes(cells))
        return np.column_stack([basis[:, 0] + rows[:, [2]] * basis[:, 1], rows[:, 3]])

    block_design = Design(model, cells)
    dense_matrix = build_augmented_matrix(Design(model, cells, blocked=False))
    norms = np.linalg.norm(dense_matrix, axis=0)
    block_matrix = build_augmented_matrix(block_design)
    expected = least_squares(dense_matrix, norms, norms)
    block_ids = block_design.block_of(block_design.codes(cells))
    actual = block_least_squares(
        block_design.blocks, block_ids, block_matrix, block_matrix
    )
    assert list(actual.kept) == list(expected.kept)
    assert list(actual.identified) == list(expected.identified)
    assert np.allclose([*actual.coef, actual.ssr], [*expected.coef, expected.ssr])
    variances = actual.variances(np.eye(block_design.blocks.width))
    assert np.allclose(variances, expected.variances(np.eye(expected.rank)))
