"""Test hard-negative mining against a brute-force search using arbitrary-precision integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from farelens.llm.anchor_tree import AnchorTree, ScoreWindow
from farelens.llm.equivalent_sql import TRAINING_TRIPLES_SQL
from farelens.llm.hard_negatives import MiningConfig, mine_hard_negatives
from farelens.llm.queries import build_training_triplets
from farelens.llm.tables import SCHEMAS, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows


def compute_expected_triples(rows, every: int) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                quantized_row = (label, [math.floor(256 * x) for x in vector])
                valid_rows[vec_id] = min(
                    valid_rows.get(vec_id, quantized_row), quantized_row
                )
    triplets = []
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % every == 0):
        label, vector = valid_rows[anchor_id]
        scores = {
            i: sum(a * b for a, b in zip(vector, other))
            for i, (_, other) in valid_rows.items()
        }
        candidate_ids = [
            i for i in valid_rows if i != anchor_id and abs(scores[i]) < 2**63
        ]
        ranked_ids = sorted(candidate_ids, key=lambda i: (-scores[i], i))
        for positive_id in [i for i in ranked_ids if valid_rows[i][0] == label][:5]:
            low, high = 50 * scores[positive_id], 95 * scores[positive_id]
            negative_ids = [
                i
                for i in ranked_ids
                if valid_rows[i][0] != label and low <= 100 * scores[i] <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, i, scores[positive_id], scores[i])
                for rank, i in enumerate(negative_ids[:3], 1)
            ]
    return triplets


def test_sample_embeddings_match_sql(spark, datasets):
    triplets_df = build_training_triplets(
        read_table(spark, datasets["medium"], "embeddings")
    )
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert_matches_sql(triplets_df, TRAINING_TRIPLES_SQL, datasets["medium"])
    assert (
        "NestedLoopJoin"
        not in triplets_df._jdf.queryExecution().executedPlan().toString()
    )


def test_multiple_blocks_with_ties_label_skew_and_duplicate_vectors(table, many_tasks):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-6, 7, (400, 3)) / 256
    vectors[::3] = vectors[0]
    labels = np.maximum(rng.integers(-4, 5, 400), 0)
    rows = list(zip(range(-200, 200), vectors.tolist(), labels.tolist()))
    config = MiningConfig(block_anchors=40, block_components=900)
    embeddings_df = table(rows, SCHEMAS["embeddings"])
    triplets_df = mine_hard_negatives(embeddings_df, col("vec_id") % 4 == 0, config)
    assert_same_rows(triplets_df, compute_expected_triples(rows, every=4))


def test_handles_edge_case_rows(table):
    rng = np.random.default_rng(1)
    rows = [(i * 10, rng.normal(1, 0.5, 4).tolist(), i % 3) for i in range(40)]
    large_magnitude_rows = [
        (1000 + i * 25, [2.0**22 - i * 2**17, 1 / 256], i % 2) for i in range(9)
    ]
    edge_case_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [],
        [0.0],
        [1.5],
        [3e38],
        [-9.0] * 4,
    ]
    rows += large_magnitude_rows + [
        (2000 + i * 50, vector, i % 2) for i, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        (None, [1.0] * 4, 0),
        (3000, [1.0] * 4, None),
        (3050, [1.0] * 4, 77),
        rows[5],
        rows[6],
    ]
    rows += [(0, [2.0] * 4, 2)]
    conflicting_columns = dict.fromkeys(
        ["row", "vector", "score", "scope", "windows", "rank"], lit("mine")
    )
    embeddings_df = table(rows, SCHEMAS["embeddings"]).withColumns(conflicting_columns)
    expected = compute_expected_triples(rows, every=50)
    assert max(triplet[-1] for triplet in expected) > 2**59
    assert_same_rows(build_training_triplets(embeddings_df), expected)
    assert build_training_triplets(table([], SCHEMAS["embeddings"])).isEmpty()


def test_bounds_prune_most_candidates_for_clustered_anchors_without_losing_matches():
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 60, (12, 16))
    points = np.floor(
        centroids[rng.integers(12, size=20_200)] + rng.normal(0, 4, (20_200, 16))
    )
    anchors, candidates = points[:200], points[200:]
    scores = (anchors @ candidates.T).astype(int)
    labels = rng.integers(3, size=len(points))
    score_ranges = [
        (max_score // 2, max_score * 95 // 100)
        for max_score in scores.max(axis=1).tolist()
    ]
    windows = [[ScoreWindow(low, high, 3)] for low, high in score_ranges]

    num_scored = AnchorTree(anchors).search(
        candidates, windows, labels[:200], labels[200:]
    )
    assert num_scored < 0.2 * scores.size
    for anchor_scores, label, (low, high), [window] in zip(
        scores, labels, score_ranges, windows
    ):
        eligible_indices = np.flatnonzero(
            (low <= anchor_scores) & (anchor_scores <= high) & (labels[200:] != label)
        )
        top_indices = eligible_indices[
            np.argsort(-anchor_scores[eligible_indices], kind="stable")[:3]
        ]
        assert window.best == list(zip(anchor_scores[top_indices], top_indices))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 2**32), st.integers(0, 27), st.integers(1, 3))
def test_tight_bounds_keep_scores_on_window_boundary(seed, exponent, num_dims):
    # The bounds are tight for collinear points, so rounding in the wrong direction would drop a row.
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(-(2**exponent), 2**exponent, 30, endpoint=True)
    points = np.outer(multipliers, rng.integers(1, 4, num_dims))
    anchors = points[:10]
    candidates = points[10:]
    labels = np.arange(30)
    scores = anchors @ candidates.T
    target_scores = [int(rng.choice(anchor_scores)) for anchor_scores in scores]
    windows = [[ScoreWindow(score, score, 2)] for score in target_scores]
    tree = AnchorTree(anchors.astype(float))
    tree.search(candidates.astype(float), windows, labels[:10], labels[10:])
    for anchor_scores, score, [window] in zip(scores, target_scores, windows):
        assert window.best == [
            (score, row) for row in np.flatnonzero(anchor_scores == score)[:2]
        ]


def test_tree_links_collinear_points_to_nearest_neighbours():
    positions = np.random.default_rng(3).permutation(50)
    parents = AnchorTree(np.outer(positions, [3.0, 4.0])).parents
    assert (np.abs(positions - positions[parents])[1:] == 1).all()
    with pytest.raises(ValueError, match="not a usable"):
        MiningConfig(lowest_percent=96)
