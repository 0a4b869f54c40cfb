"""A hierarchical index for Hamming-distance search (Tang et al., EDBT 2015)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of (query, node) pairs to expand at once.
_MAX_FRONTIER_SIZE = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A binary tree over unsigned 64-bit codes in Gray order, where neighbours share most bits.

    Each node stores the bits common to all codes in its subtree, excluding those already common to
    its parent. Every bit of a code therefore belongs to exactly one node on its path. A search
    accumulates the Hamming distance as it descends, and prunes a subtree as soon as the total
    exceeds the maximum distance.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.codes
        while len(and_bits) > 1:
            pair_starts = np.arange(0, len(and_bits), 2)
            patterns = and_bits
            common_mask = ~(and_bits ^ or_bits)
            and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, 2)[: len(patterns)]
            self._levels.append((patterns, common_mask & parent_diff_mask))
        self._levels.append((and_bits, ~(and_bits ^ or_bits)))

    def pairs_within(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs `i < j` whose `codes` are within `max_distance` bits."""
        num_codes = len(self.codes)
        root = np.zeros(num_codes, dtype=np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(num_codes),
                root,
                np.zeros(num_codes, np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (self.codes[queries] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            active = np.flatnonzero(
                (distances <= max_distance) & ((nodes + 1) << level > queries + 1)
            )
            if level == 0:
                yield queries[active], nodes[active]
                continue
            for start in range(0, len(active), _MAX_FRONTIER_SIZE):
                parents = np.repeat(active[start : start + _MAX_FRONTIER_SIZE], 2)
                children = 2 * nodes[parents] + (np.arange(len(parents)) & 1)
                in_bounds = children < len(self._levels[level - 1][0])
                parents = parents[in_bounds]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )
