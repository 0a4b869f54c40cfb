"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.arrays import lengths_to_offsets
from farelens.llm.line_dedup import EditThreshold, dedup_lines, repeated_lines
from farelens.llm.neighbourhoods import (
    deletion_variants,
    segment_keys,
    within_edit_distance,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, make_edge_case_rows
from tests.support.compare import assert_same_rows

deterministic_settings = settings(
    derandomize=True, deadline=None, database=None, max_examples=400
)
sequences = st.lists(st.integers(1, 3), max_size=7)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def edited(rng: random.Random, units: list, num_edits: int, alphabet) -> list:
    units = list(units)
    for _ in range(num_edits):
        pos = rng.randint(0, len(units))
        units[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return units


def to_offsets_and_values(
    left: list[int], right: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    return lengths_to_offsets([len(left), len(right)]), np.array(
        left + right, dtype=np.uint64
    )


@deterministic_settings
@given(sequences, sequences, st.integers(0, 3))
def test_deletion_variants_match_iff_within_edit_distance(left, right, max_edits):
    variants = [[], []]
    for batch in deletion_variants(*to_offsets_and_values(left, right), max_edits):
        for seq_index, *variant in zip(
            batch.sequence, batch.key, batch.closed, batch.gaps
        ):
            variants[seq_index].append(variant)
    right_closed = {key: count for key, count, _ in variants[1]}
    has_match = any(
        key in right_closed and right_closed[key] + left_closed + gaps <= max_edits
        for key, left_closed, gaps in variants[0]
    )
    assert (
        has_match
        == within_edit_distance(left, right, max_edits)
        == (edit_distance(left, right) <= max_edits)
    )


@deterministic_settings
@given(st.randoms(use_true_random=False), st.integers(1, 3), st.integers(8, 140))
def test_sequences_within_edit_distance_share_a_segment_key(rng, max_edits, length):
    original = list(range(1, length + 1))
    modified = edited(rng, original, max_edits, [1000, 2000])
    seq_indices, keys = segment_keys(
        *to_offsets_and_values(original, modified), max_edits, min_length=max_edits + 2
    )
    assert set(keys[seq_indices == 0]) & set(keys[seq_indices == 1])


@pytest.mark.parametrize(
    "bound", [EditThreshold(), EditThreshold(2, "character", 3), EditThreshold(0)]
)
def test_duplicate_lines_match_brute_force_search(table, many_tasks, bound):
    rng = random.Random(5)
    alphabet = ["a", "b", "c", "é"]
    base_lines = [rng.choices(alphabet, k=rng.randint(1, 18)) for _ in range(25)]
    separator = " " if bound.unit == "word" else ""

    def make_line() -> str:
        return separator.join(
            edited(rng, rng.choice(base_lines), rng.randint(0, 4), alphabet)
        )

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(5)))
        for doc_id in rng.sample(range(99), 45)
    ]
    seen, expected = [], []
    for doc_id, text in sorted(rows):
        for line_number, units in enumerate(map(bound.units, text.split("\n"))):
            near_matches = (
                min(len(units), len(earlier)) >= bound.edits * bound.units_per_edit
                and edit_distance(units, earlier) <= bound.edits
                for earlier in seen
            )
            if units and (units in seen or any(near_matches)):
                expected.append((doc_id, line_number, units not in seen))
            seen.append(units)
    assert any(is_near_duplicate for *_, is_near_duplicate in expected) == (
        bound.edits > 0
    )
    assert_same_rows(
        repeated_lines(table(rows, DOCS_SCHEMA).repartition(4), bound), expected
    )


def test_rewrites_text_and_preserves_other_columns_of_edge_case_rows(
    table, odd_docs, no_docs
):
    first = (
        "one two three four five\n\nshort line\n  one two three four five \nshort lines"
    )
    second = "one two 3 four five\n\nkept here\nshort line"
    extra_df = table([(20, first), (21, second)], DOCS_SCHEMA)
    result_df = dedup_lines(odd_docs.unionByName(extra_df, allowMissingColumns=True))
    assert result_df.columns == [
        *odd_docs.columns,
        "lines_removed",
        "near_lines_removed",
    ]

    duplicate_text = make_edge_case_rows()[7][1]
    expected = [
        (*row, 0, 0) for row in make_edge_case_rows() if row != (8, duplicate_text)
    ]
    expected += [
        (8, "", duplicate_text.count("\n") + 1, 0),
        (20, "one two three four five\n\nshort line\nshort lines", 1, 0),
        (21, "\nkept here", 2, 1),
    ]
    assert_same_rows(result_df.drop(*CONFLICTING_COLUMN_NAMES), expected)
    assert (
        result_df.where("key = 'mine' AND lines = 'mine' AND gone = 'mine'").count()
        == 13
    )
    assert dedup_lines(no_docs).isEmpty()


def test_boilerplate_line_shared_by_all_documents_is_kept_once(spark):
    text_expr = "concat('page ', id, ' of the whole book\\nall rights reserved\\n', md5(string(id)))"
    docs_df = spark.range(5000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    counts_df = (
        dedup_lines(docs_df)
        .groupBy("lines_removed", "near_lines_removed")
        .min("doc_id")
    )
    assert_same_rows(counts_df, [(0, 0, 0), (2, 1, 1)])
