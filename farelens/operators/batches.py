"""Group boundary detection across the Arrow batches of a partition sorted by key."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    split_threshold: float = math.inf,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that end at a group boundary, each with the start offsets of its groups.

    Only the current batch and the group carried over into it are held in memory, and each row is
    scanned once. A group is never split unless it exceeds `split_threshold` rows.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in filter(len, batches):
        overlap = [buffer[-1][-1:]] if buffer else []
        new_starts = _group_starts(pa.Table.from_batches([*overlap, batch]), keys)[
            1:
        ] - len(overlap)
        starts = np.append(0, buffered_rows + new_starts)
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows - starts[-1] > split_threshold:
            yield pa.Table.from_batches(buffer).combine_chunks(), starts
            buffer, buffered_rows = [], 0
        elif len(new_starts):
            yield pa.Table.from_batches(buffer)[: starts[-1]].combine_chunks(), starts[
                :-1
            ]
            buffer = [batch[new_starts[-1] :]]
            buffered_rows = buffered_rows - starts[-1]
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks(), np.zeros(
            1, dtype=np.int64
        )


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    is_group_start[0] = True
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        is_group_start[1:] |= pc.coalesce(
            pc.not_equal(current, previous), null_mismatch
        ).to_numpy()
    return np.flatnonzero(is_group_start)
