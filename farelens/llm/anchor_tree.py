"""Exact inner-product search for many anchors, pruned along a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's scores for an anchor and for its parent differ by at
most the distance between the two anchors times the candidate's norm. A candidate is rescored only
if that interval overlaps one of the anchor's active score windows. Otherwise the interval is
propagated to the anchor's children, widened by the next edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Relative margin added to the floating-point bounds, so that rounding never prunes a valid row.
_ROUNDING_TOLERANCE = 1e-12
# Candidates are processed in batches of about this many vector components, to fit in CPU cache.
_MAX_BATCH_COMPONENTS = 2**19
_MAX_BATCH_CANDIDATES = 2**13


@dataclass
class ScoreWindow:
    """Tracks the top `count` candidates scoring from `low` to `high`. Earlier rows win ties.

    Attributes:
        best: The (score, row) pairs found so far, highest score first. Once full, `low` is raised
            above the lowest of these scores, since later rows must exceed it.
    """

    low: int
    high: int
    count: int
    best: list[tuple[int, int]] = field(default_factory=list)

    def offer(self, scores: np.ndarray, rows: np.ndarray) -> None:
        """Merge a batch into `best`. `rows` must be ascending and follow all previous rows."""
        selected = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(selected) > self.count:
            cutoff = np.partition(scores[selected], -self.count)[-self.count]
            selected = selected[scores[selected] >= cutoff]
            selected = selected[
                np.argsort(-scores[selected], kind="stable")[: self.count]
            ]
        merged = [*self.best, *zip(scores[selected].tolist(), rows[selected].tolist())]
        self.best = sorted(merged, key=lambda hit: (-hit[0], hit[1]))[: self.count]
        if len(self.best) == self.count:
            self.low = self.best[-1][0] + 1


class AnchorTree:
    """A minimum spanning tree over integer-valued anchor vectors."""

    def __init__(self, anchors: np.ndarray):
        self._anchors = anchors
        self._norms = np.linalg.norm(anchors, axis=1)
        self.parents = _spanning_tree(anchors)
        self._edges = np.linalg.norm(anchors - anchors[self.parents], axis=1)
        # The first anchor is the root. Its edge is measured from the origin, where all scores are 0.
        self._edges[0] = self._norms[0]
        self._children: list[list[int]] = [[] for _ in anchors]
        for child, parent in enumerate(self.parents.tolist()[1:], 1):
            self._children[parent].append(child)

    def search(
        self,
        candidates: np.ndarray,
        windows: Sequence[Sequence[ScoreWindow]],
        anchor_keys: np.ndarray,
        candidate_keys: np.ndarray,
    ) -> int:
        """Fill each anchor's `windows`, excluding candidates with the same key as the anchor.

        Returns the number of scores computed.
        """
        batch_size = min(
            _MAX_BATCH_COMPONENTS // (candidates.shape[1] + 1) + 1,
            _MAX_BATCH_CANDIDATES,
        )
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(candidates), batch_size)
        )
        return sum(
            self._descend(
                batch.start,
                candidates[batch],
                windows,
                anchor_keys,
                candidate_keys[batch],
            )
            for batch in batches
        )

    def _descend(
        self,
        row_offset: int,
        candidates: np.ndarray,
        windows: Sequence[Sequence[ScoreWindow]],
        anchor_keys: np.ndarray,
        candidate_keys: np.ndarray,
    ) -> int:
        norms = np.linalg.norm(candidates, axis=1)
        max_score = max(norms.max(), 1) * max(self._norms.max(), 1)
        anchors = _cast_to_exact_dtype(self._anchors, max_score)
        candidates = _cast_to_exact_dtype(candidates, max_score)
        edge_lengths = self._edges + _ROUNDING_TOLERANCE * (self._edges + self._norms)

        stack = [(0, np.zeros(len(norms)), np.zeros(len(norms)))]
        n_scored = 0
        while stack:
            anchor, centre, radius = stack.pop()
            radius = radius + edge_lengths[anchor] * norms
            lower_bound = centre - radius
            upper_bound = centre + radius
            overlaps = np.zeros(len(norms), dtype=bool)
            active_windows = [
                window for window in windows[anchor] if window.low <= window.high
            ]
            for window in active_windows:
                overlaps |= (upper_bound >= window.low) & (lower_bound <= window.high)
            rows = np.flatnonzero(overlaps & (candidate_keys != anchor_keys[anchor]))
            if len(rows):
                scores = candidates.take(rows, axis=0) @ anchors[anchor]
                scores = scores if scores.dtype == object else scores.astype(np.int64)
                for window in active_windows:
                    window.offer(scores, row_offset + rows)
                centre = centre.copy()
                centre[rows], radius[rows] = scores, 0
                n_scored += len(rows)
            stack += [(child, centre, radius) for child in self._children[anchor]]
        return n_scored


def _cast_to_exact_dtype(vectors: np.ndarray, max_score: float) -> np.ndarray:
    """Cast the vectors to the fastest dtype whose integer sums are exact up to `max_score`."""
    for dtype in (np.float32, np.float64):
        if max_score < 2 ** np.finfo(dtype).nmant:
            return vectors.astype(dtype, copy=False)
    return np.frompyfunc(int, 1, 1)(vectors)


def _spanning_tree(points: np.ndarray) -> np.ndarray:
    """Return each point's parent in the minimum spanning tree, using Prim's algorithm from row 0."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    parents = np.zeros(len(points), dtype=np.int64)
    unvisited = np.ones(len(points), dtype=bool)
    min_distances = np.full(len(points), np.inf)
    current = 0
    for _ in range(len(points) - 1):
        unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        closer = unvisited & (distances < min_distances)
        min_distances[closer], parents[closer] = distances[closer], current
        current = int(min_distances.argmin())
    return parents
