"""Hashed deletion neighbourhoods and segment keys for matching sequences by edit distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from farelens.llm.arrays import concat_ranges, batch_by_weight
from farelens.llm.hashing import SpanHasher, mix

# Placeholder for a deleted symbol whose position is kept. Assumed not to collide with real symbols.
_GAP_SYMBOL = np.uint64(2**64 - 59)
_VARIANT_BATCH_SIZE = 2**17


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return True
    return max_edits > 0 and any(
        within_edit_distance(
            left[mismatch + left_skip :], right[mismatch + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


@dataclass(frozen=True)
class DeletionVariants:
    """A batch of hashed variants, each with its source sequence index and deletion counts.

    A deletion either removes the position (`closed`) or leaves a placeholder (`gaps`). Two
    sequences are within `k` edits if and only if they share a variant with
    `gaps + left closed + right closed <= k`. Aligned gaps correspond to substitutions, and
    closed deletions to insertions and deletions.
    """

    sequence: np.ndarray
    key: np.ndarray
    closed: np.ndarray
    gaps: np.ndarray


def deletion_variants(
    offsets: np.ndarray, symbols: np.ndarray, max_edits: int
) -> Iterator[DeletionVariants]:
    """Yield all variants of each sequence with up to `max_edits` deletions, in bounded batches."""
    hasher, ends = SpanHasher(symbols), offsets[1:]

    def expand_variants(seq_ids, position, prefix_hash, closed, gaps, remaining_edits):
        """Expand recursively. `prefix_hash` covers up to `position`; the suffix is still unedited."""
        prefix_length = position - offsets[seq_ids] - closed
        full_hash = prefix_hash + hasher.powers[prefix_length] * hasher(
            position, ends[seq_ids]
        )
        yield DeletionVariants(seq_ids, mix(full_hash), closed, gaps)
        suffix_lengths = ends[seq_ids] - position
        for start, stop in (
            batch_by_weight(suffix_lengths, _VARIANT_BATCH_SIZE)
            if remaining_edits
            else ()
        ):
            idx = np.repeat(np.arange(start, stop), suffix_lengths[start:stop])
            deleted_pos = concat_ranges(
                position[start:stop], suffix_lengths[start:stop]
            )
            next_hash = prefix_hash[idx] + hasher.powers[prefix_length[idx]] * hasher(
                position[idx], deleted_pos
            )
            gap_hash = (
                hasher.powers[prefix_length[idx] + deleted_pos - position[idx]]
                * _GAP_SYMBOL
            )
            yield from expand_variants(
                seq_ids[idx],
                deleted_pos + 1,
                next_hash,
                closed[idx] + 1,
                gaps[idx],
                remaining_edits - 1,
            )
            yield from expand_variants(
                seq_ids[idx],
                deleted_pos + 1,
                next_hash + gap_hash,
                closed[idx],
                gaps[idx] + 1,
                remaining_edits - 1,
            )

    zeros = np.zeros(len(ends), dtype=np.int8)
    return expand_variants(
        np.arange(len(ends)),
        offsets[:-1],
        zeros.astype(np.uint64),
        zeros,
        zeros,
        max_edits,
    )


def segment_keys(
    offsets: np.ndarray, symbols: np.ndarray, max_edits: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute blocking keys such that any two sequences within `max_edits` share at least one.

    By the pigeonhole principle, one of the shorter sequence's `max_edits + 1` segments is unedited
    and shifted by at most `max_edits` positions. The first and last segments stay anchored to the
    ends. Sequences shorter than `min_length` get no keys. Returns the sequence index of each key,
    in ascending order, and the keys.
    """
    hasher = SpanHasher(symbols)
    lengths = np.diff(offsets)
    own_size = _segment_length(lengths, max_edits)
    shorter_size = _segment_length(
        np.maximum(lengths - max_edits, min_length), max_edits
    )
    seq_ids, keys = [], []
    for size, mask in ((own_size, True), (shorter_size, shorter_size != own_size)):
        selected = np.flatnonzero((lengths >= min_length) & mask)
        size, first_start = size[selected], offsets[selected]
        last_start = offsets[selected + 1] - size
        starts = [(0, first_start), (max_edits, last_start)] + [
            (
                segment,
                np.clip(first_start + segment * size + shift, first_start, last_start),
            )
            for segment in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        for segment, start in starts:
            seq_ids.append(selected)
            keys.append(mix(mix(hasher(start, start + size)) + np.uint64(segment)))
    seq_ids = np.concatenate(seq_ids)
    keys = np.concatenate(keys)
    order = np.argsort(seq_ids, kind="stable")
    return seq_ids[order], keys[order]


def _segment_length(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """Return segment lengths, truncated to three significant bits so similar lengths mostly match."""
    base_length = np.maximum(lengths // (max_edits + 1), 1)
    low_bits = np.maximum(np.frexp(base_length)[1] - 3, 0)
    return base_length >> low_bits << low_bits
