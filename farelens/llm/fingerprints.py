"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994).

A text is split into short phrases, which are merged level by level into a single root. Each phrase
boundary depends only on a few neighbouring symbols, and a phrase's hash is derived from its
children. Equal substrings therefore get equal phrase hashes in their interior, regardless of offset
or context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from farelens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    batch_by_weight,
)
from farelens.llm.frames import make_text_udf, text_slices
from farelens.llm.hashing import SpanHasher, code_points, mix
from farelens.names import as_column

_SLICE_BYTES = 2**17
# Four rounds of deterministic coin tossing reduce any 64-bit alphabet to six labels.
_COIN_TOSS_ROUNDS = 4
_ROOT_DIGITS = 16
_EMPTY_BIN = np.uint64(2**64 - 1)
_COMPARISON_TYPE = pa.struct(
    {"marks": pa.list_(pa.string()), "near": pa.list_(pa.float64())}
)


def fingerprint(text: Column | str, bins: int = 128, min_width: int = 8) -> Column:
    """Compute a text's hex fingerprint: its root hash followed by a sketch of its phrases.

    The sketch stores 16 bits of the minimum hash in each of `bins` bins, over phrases of at least
    `min_width` code points. Equal texts have equal fingerprints. Null is treated as empty text,
    whose fingerprint is all zeros. The fingerprint size does not depend on the text length.
    """
    return make_text_udf(
        partial(_compute_fingerprints, bins, min_width), "STRING", _SLICE_BYTES
    )(text)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate the fraction of phrases shared by two fingerprinted texts, from 0 to 1.

    Returns 1 for equal fingerprints, even of empty texts, and null if either fingerprint is null.
    """

    @arrow_udf("DOUBLE")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness_of, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return similarity_udf(one, other)


def likeness_of(one: str | None, other: str | None) -> float | None:
    """Compute `fingerprint_similarity` for two Python strings, for use within a task."""
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    left, right = (
        np.frombuffer(bytes.fromhex(x[_ROOT_DIGITS:]), np.uint16) for x in (one, other)
    )
    return np.count_nonzero(left[left == right]) / max(
        np.count_nonzero(left | right), 1
    )


def fingerprint_documents(
    docs: DataFrame, bins: int = 128, min_width: int = 8
) -> DataFrame:
    """Add or replace a `fingerprint` column computed from each row's full text.

    Rows are processed independently, without a shuffle. Duplicate rows get the same fingerprint,
    and empty input gives an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint("text", bins, min_width))


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], bins: int = 128, min_width: int = 8
) -> DataFrame:
    """Add the `fingerprint` of `text` and compare it with that of each column in `version_cols`.

    For each version column, adds `<name>_fingerprint` and its `fingerprint_similarity` as
    `near_<name>`, replacing existing columns with those names. Texts are deduplicated within each
    slice before parsing, and null is treated as empty text. There is no shuffle, duplicate rows get
    the same values, and empty input gives an empty result.
    """

    def compare_row(fingerprints: list[str]) -> dict:
        return {
            "marks": fingerprints,
            "near": [likeness_of(fingerprints[0], other) for other in fingerprints],
        }

    @arrow_udf("marks ARRAY<STRING>, near ARRAY<DOUBLE>")
    def compare_rows(*columns: pa.Array) -> pa.Array:
        columns, rows = [column.fill_null("") for column in columns], []
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
        )
        for start, stop in batch_by_weight(row_bytes, 2 * _SLICE_BYTES):
            texts = [column[start:stop].to_pylist() for column in columns]
            unique_texts = list(set().union(*texts))
            cache = dict(
                zip(
                    unique_texts,
                    _compute_fingerprints(bins, min_width, unique_texts).to_pylist(),
                )
            )
            rows += [compare_row([cache[text] for text in row]) for row in zip(*texts)]
        return pa.array(rows, _COMPARISON_TYPE)

    comparison = compare_rows(
        *(as_column(name).cast("string") for name in ["text", *version_cols])
    )
    new_columns = {"fingerprint": comparison["marks"][0]}
    for index, name in enumerate(version_cols, 1):
        new_columns[f"{name}_fingerprint"] = comparison["marks"][index]
        new_columns[f"near_{name}"] = comparison["near"][index]
    return docs.withColumns(new_columns)


def phrase_signatures(docs: DataFrame, min_width: int = 64) -> DataFrame:
    """Return one row per phrase of at least `min_width` code points.

    The columns are `doc_id`, `level`, `start`, `width` and `signature`. Positions are zero-based
    code point offsets. Rows with the same signature cover the same text, so grouping by signature
    finds shared passages. Null or short texts produce no rows.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, slice_bytes=_SLICE_BYTES):
            for height, level in enumerate(parse(texts), 1):
                phrases = level.take(level.width >= min_width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(phrases.text),
                        "level": np.full(len(phrases.text), height, dtype=np.int32),
                        "start": phrases.start,
                        "width": phrases.width,
                        "signature": phrases.name.view(np.int64),
                    }
                )

    schema = "doc_id BIGINT, level INT, start BIGINT, width BIGINT, signature BIGINT"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        extract_phrases, schema
    )


@dataclass(frozen=True)
class Phrases:
    """One parse level of a batch of texts: each phrase's text index, span and hash, in order."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    name: np.ndarray

    @property
    def width(self) -> np.ndarray:
        return self.stop - self.start

    def take(self, selection: np.ndarray) -> Phrases:
        return Phrases(
            self.text[selection],
            self.start[selection],
            self.stop[selection],
            self.name[selection],
        )

    def merged(self, is_boundary: np.ndarray) -> Phrases:
        """Merge consecutive phrases, starting a new phrase wherever `is_boundary` is true."""
        starts = np.flatnonzero(is_boundary)
        stops = np.append(starts[1:], len(is_boundary))
        hashes = mix(
            SpanHasher(self.name)(starts, stops) + (stops - starts).view(np.uint64)
        )
        return Phrases(
            self.text[starts], self.start[starts], self.stop[stops - 1], hashes
        )


def parse(texts: Sequence[str]) -> Iterator[Phrases]:
    """Yield the parse tree levels bottom-up. A text's last level contains only its root."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.arange(offsets[-1]) - offsets[text_ids]
    level = Phrases(text_ids, starts, starts + 1, code_points("".join(texts)))
    while len(level.name):
        level = level.merged(
            (level.start == 0) | (level.name != np.roll(level.name, 1))
        )
        level = level.merged(_find_landmarks(level.name, level.start == 0))
        yield level
        is_root = (level.start == 0) & np.roll(level.start == 0, -1)
        level = level.take(~is_root) if is_root.any() else level


def _compute_fingerprints(bins: int, min_width: int, texts: Sequence[str]) -> pa.Array:
    roots = np.zeros(len(texts), dtype=">u8")
    min_hashes = np.full(len(texts) * bins, _EMPTY_BIN)
    for level in parse(texts):
        roots[level.text] = level.name
        meets_min_width = level.width >= min_width
        hashes = level.name[meets_min_width]
        bin_ids = (
            level.text[meets_min_width] * bins
            + (hashes >> np.uint64(16)).view(np.int64) % bins
        )
        np.minimum.at(min_hashes, bin_ids, hashes)
    sketches = np.where(min_hashes == _EMPTY_BIN, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    byte_arrays = [
        part.reshape(len(texts), -1).view(np.uint8) for part in (roots, sketches)
    ]
    return pa.array([row.tobytes().hex() for row in np.hstack(byte_arrays)])


def _find_landmarks(hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a phrase. Adjacent hashes must differ.

    Deterministic coin tossing (Cole and Vishkin, 1986) labels each symbol by the lowest bit in
    which it differs from its predecessor. Adjacent labels stay distinct as the alphabet shrinks,
    so the local maxima of the final labels are between two and ten symbols apart.
    """
    labels = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[is_first] = 1
        lowest_bit = diff_bits & (~diff_bits + 1)
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_first | (is_local_max & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))
