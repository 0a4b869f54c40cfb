"""Corpus-wide line deduplication, covering exact duplicates and near-duplicates by edit distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from farelens.llm.arrays import list_array, lengths_to_offsets
from farelens.llm.frames import (
    KEY_TYPE,
    document_key,
    keyed_texts,
    materialise,
    materialise_with_cleanup,
    text_slices,
    unique_column_name,
)
from farelens.llm.hashing import code_points, hash_fields
from farelens.llm.neighbourhoods import (
    deletion_variants,
    segment_keys,
    within_edit_distance,
)


@dataclass(frozen=True)
class EditThreshold:
    """The maximum edit distance at which two lines count as duplicates.

    Lines may differ by up to `edits` insertions, deletions or substitutions of a `unit`, where
    words are whitespace-delimited. Lines shorter than `units_per_edit * edits` units must match
    exactly. The threshold does not scale with line length: by default, five words need a similarity
    of 0.8, fifty need 0.98, and lines that differ by two words are both kept. The number of
    deletion variants is O(length ** edits), so even two edits are expensive on long lines.
    """

    edits: int = 1
    unit: Literal["word", "character"] = "word"
    units_per_edit: int = 5

    def __post_init__(self) -> None:
        if (
            self.edits < 0
            or self.units_per_edit < 2
            or self.unit not in ("word", "character")
        ):
            raise ValueError(f"not a usable bound: {self}")

    def units(self, line: str) -> Sequence[str]:
        """Tokenise a line into words or characters, depending on `unit`."""
        return line.split() if self.unit == "word" else line.strip()

    def symbols(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line offsets and an integer encoding of each line's `units`."""
        if self.unit == "word":
            return hash_fields(lines)
        lines = [line.strip() for line in lines]
        return (
            lengths_to_offsets([len(line) for line in lines]),
            code_points("".join(lines)) + 1,
        )


def dedup_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove `repeated_lines` from `text`, and add `lines_removed` and `near_lines_removed`.

    `near_lines_removed` counts removed lines with no earlier exact match. Every row is kept, even
    if its text becomes empty, and null text stays null. Rows with the same id and text are treated
    as one document and get the same result. Texts and lines are never truncated, empty input
    returns no rows, and existing columns with the output names are overwritten.
    """
    key_col, removed_col, lines_col = (
        unique_column_name(docs, stem) for stem in ("key", "gone", "lines")
    )
    summary = struct(
        collect_list("line").alias("lines"), count_if("near").alias("near")
    )
    removals_df = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_lines(docs, threshold)
        .groupBy("key")
        .agg(summary)
        .toDF(key_col, removed_col),
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        _as_hash_join_side(removals_df), key_col, "left"
    )

    kept_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removed_col)["lines"]
    )
    deduped_text = array_join(
        transform(kept_indices, lambda index: col(lines_col)[index]), "\n"
    )
    deduped_df = joined_df.withColumn(lines_col, split("text", "\n")).withColumns(
        {
            "text": when(col(removed_col).isNotNull(), deduped_text).otherwise(
                col("text")
            ),
            "lines_removed": coalesce(
                array_size(col(removed_col)["lines"]), lit(0)
            ).cast("long"),
            "near_lines_removed": coalesce(col(removed_col)["near"], lit(0)),
        }
    )
    return deduped_df.drop(key_col, removed_col, lines_col)


def repeated_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return `doc_id`, `line` (0-based) and `near` for lines within `threshold` of an earlier line.

    Texts are split on line feeds, lines are stripped before comparison, and blank lines are
    ignored. Lines are ordered by document id (nulls first) and then by position, so duplicates
    within a document count too. The earlier line may itself be a duplicate.

    Exact duplicates are reduced to their first occurrence by partial aggregation, regardless of
    skew. Each remaining line emits its deletion variants as hashed join keys and is joined to the
    earliest line sharing a variant, then the pair's edit distance is verified. A line that shares
    no segment with another cannot be a near-duplicate, so it is pruned before variant generation.
    """
    return _find_duplicate_lines(docs, threshold).select("key.doc_id", "line", "near")


def _find_duplicate_lines(docs: DataFrame, threshold: EditThreshold) -> DataFrame:
    texts_df = keyed_texts(docs)
    lines_df = materialise(_hash_lines(texts_df, threshold))
    first_occurrence = F.min(struct("place", "segments")).alias("first")
    distinct_df = materialise(
        lines_df.groupBy("digest").agg(first_occurrence, count("*").alias("copies"))
    )

    repeated_df = distinct_df.where("copies > 1").select(
        "digest", col("first.place").alias("earliest")
    )
    exact_duplicates_df = lines_df.join(repeated_df, "digest").where("place > earliest")
    duplicates_df = exact_duplicates_df.select("place", lit(False).alias("near"))
    if threshold.edits:
        candidates_df = _find_candidate_lines(texts_df, distinct_df.select("first.*"))
        duplicates_df = duplicates_df.union(
            _find_near_duplicate_lines(candidates_df, threshold).withColumn(
                "near", lit(True)
            )
        )
    return duplicates_df.select("place.*", "near").distinct()


def _as_hash_join_side(line_lists_df: DataFrame) -> DataFrame:
    """Hint per-document line lists as the build side of a shuffle hash join to avoid sorting text.

    They are not broadcast, as they grow with the corpus and are far larger in memory than on disk.
    """
    return line_lists_df.hint("shuffle_hash")


def _hash_lines(texts_df: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return the `place`, 128-bit `digest` and hashed `segments` of every non-blank line."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents in text_slices(batches):
            non_blank_lines = [
                (row_index, line_number, line)
                for row_index, text in enumerate(documents)
                for line_number, line in enumerate(map(str.strip, text.split("\n")))
                if line
            ]
            if not non_blank_lines:
                continue
            row_indices, line_numbers, lines = zip(*non_blank_lines)
            min_length = max(threshold.units_per_edit * threshold.edits, 1)
            line_indices, keys = segment_keys(
                *threshold.symbols(lines), threshold.edits, min_length
            )
            offsets = np.searchsorted(line_indices, np.arange(len(lines) + 1))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(pa.array(row_indices)),
                    "line": pa.array(line_numbers, pa.int32()),
                    "digest": [xxhash.xxh3_128_digest(line.encode()) for line in lines],
                    "segments": list_array(offsets, keys.view(np.int64)),
                }
            )

    schema = f"key {KEY_TYPE}, line INT, digest BINARY, segments ARRAY<BIGINT>"
    digests_df = texts_df.mapInArrow(hash_batches, schema)
    return digests_df.select(struct("key", "line").alias("place"), "digest", "segments")


def _find_candidate_lines(texts_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Return the `id`, `place` and `text` of distinct lines that share a segment with another."""
    segments_df = distinct_df.select(
        "place", explode(array_distinct("segments")).alias("segment")
    )
    shared_segments_df = materialise(
        segments_df.groupBy("segment").count().where("count > 1").select("segment")
    )
    positions_df = segments_df.join(shared_segments_df, "segment", "left_semi").select(
        "place.*"
    )
    line_numbers_df = materialise(
        positions_df.groupBy("key").agg(collect_set("line").alias("wanted"))
    )

    split_df = texts_df.join(_as_hash_join_side(line_numbers_df), "key").withColumn(
        "lines", split("text", "\n")
    )
    valid_indices = F.filter("wanted", lambda line: line < size("lines"))
    selected_lines = transform(
        valid_indices, lambda line: struct(line, col("lines")[line])
    )
    lines_df = split_df.select("key", inline(selected_lines).alias("line", "text"))
    # The ids depend on row order, so they must be materialised before use.
    line_id = monotonically_increasing_id().alias("id")
    return materialise(
        lines_df.select(line_id, struct("key", "line").alias("place"), "text")
    )


def _find_near_duplicate_lines(
    candidates_df: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Return the `place` of each line that is within `threshold` of an earlier line."""
    variants_df = _generate_variants(candidates_df, threshold)
    variant_flags_df = variants_df.groupBy("variant").agg(
        (F.min("id") < F.max("id")).alias("shared")
    )
    shared_variants_df = materialise(variant_flags_df.where("shared").select("variant"))
    matches_df = variants_df.join(shared_variants_df, "variant", "left_semi")
    matches_df = materialise(matches_df.join(candidates_df.select("id", "place"), "id"))

    # Lines that produce a variant with the same number of deletions are equidistant from any other
    # line with that variant, so the earliest one can represent the group.
    earliest = F.min(struct("place", "id", "closed")).alias("earlier")
    representatives_df = materialise(
        matches_df.groupBy("variant", "closed").agg(earliest).drop("closed")
    )
    num_edits = col("gaps") + col("closed") + col("earlier.closed")
    pairs_df = (
        matches_df.join(representatives_df, "variant")
        .where("earlier.place < place")
        .where(num_edits <= threshold.edits)
    )
    pairs_df = materialise(
        pairs_df.select("id", col("earlier.id").alias("earlier_id")).distinct()
    )

    @arrow_udf("BOOLEAN")
    def is_near_duplicate(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        unit_pairs = zip(
            map(threshold.units, lines.to_pylist()),
            map(threshold.units, earlier_lines.to_pylist()),
        )
        return pa.array(
            [within_edit_distance(*pair, threshold.edits) for pair in unit_pairs],
            pa.bool_(),
        )

    earlier_df = candidates_df.select(
        col("id").alias("earlier_id"), col("text").alias("earlier_text")
    )
    text_pairs_df = pairs_df.join(earlier_df, "earlier_id").join(candidates_df, "id")
    return text_pairs_df.where(is_near_duplicate("text", "earlier_text")).select(
        "place"
    )


def _generate_variants(candidates_df: DataFrame, threshold: EditThreshold) -> DataFrame:
    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lines in text_slices(batches):
            ids = batch["id"].to_numpy()
            for chunk in deletion_variants(*threshold.symbols(lines), threshold.edits):
                columns = [
                    ids[chunk.sequence],
                    chunk.key.view(np.int64),
                    chunk.closed,
                    chunk.gaps,
                ]
                yield pa.record_batch(columns, ["id", "variant", "closed", "gaps"])

    schema = "id BIGINT, variant BIGINT, closed TINYINT, gaps TINYINT"
    return candidates_df.select("id", "text").mapInArrow(emit_variants, schema)
