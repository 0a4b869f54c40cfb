"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny even when the document contains
the whole item, so plain MinHash misses it. As in LSH Ensemble (Zhu et al., VLDB 2016), items are
partitioned by size, and each partition converts the containment threshold to its own Jaccard
threshold. Documents are split into windows of the partition's size, which keeps the similarity
high regardless of document length.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from farelens.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    batch_by_weight,
)
from farelens.llm.frames import (
    KEY_TYPE,
    document_key,
    keyed_texts,
    materialise,
    text_slices,
    unique_column_name,
)
from farelens.llm.hashing import SpanHasher, hash_words, mix, tokenise_words
from farelens.workspace import share

# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
UNSPACED_SCRIPTS = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff"
)

_UNSPACED = re.compile(f"[{UNSPACED_SCRIPTS}]")
_FILTER_BITS = 20
_CANDIDATE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class ContainmentSearch:
    """Configuration for the leak criteria and the containment search.

    An item has leaked into a document if the document contains at least `threshold` of the item's
    distinct shingles of `shingle_words` words. A shorter item is treated as a single shingle. Words
    are case-insensitive runs of letters and digits, or single characters in `UNSPACED_SCRIPTS`.

    `miss_rate` bounds the probability of a false negative. The benchmark is sent to the executors
    in blocks of about `block_bytes` of text, and each block requires one scan of the documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and miss_rate are shares, and a shingle needs a word"
            )

    def permutations(self, min_item_size: int, window: int) -> int:
        """Return the number of MinHash permutations a partition needs to meet `miss_rate`.

        An item's minimum-hash shingle is in the document with probability `threshold`. It is then
        also its window's minimum, unless another shingle in that window hashes lower. An item with
        a single shingle is either fully present or absent, so one permutation is enough.
        """
        match_prob = self.threshold * min_item_size / (min_item_size + window - 1)
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-match_prob))
            if window > 1
            else 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return `doc_id`, `item_id` and the exact `containment` for each item found in a document.

    `benchmark` has columns `item_id` and `text`. An item shorter than a shingle, even a single
    common word, matches every document that contains its words consecutively. Null and empty texts
    match nothing. Duplicate rows in either table are reported once. Documents are never truncated,
    empty input gives an empty result, and other columns are ignored.
    """
    return (
        _search_all_blocks(docs, benchmark, config)
        .distinct()
        .select("key.doc_id", "item_id", "containment")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Aggregate the matches from `find_leaks` to one row per input row.

    The columns are `doc_id`, `contaminated`, the maximum `containment` of any leaked item (0 if
    there is none), and the sorted `item_ids`.
    """
    grouped = _search_all_blocks(docs, benchmark, config).groupBy("key")
    summary = grouped.agg(
        F.max("containment").alias("best"), collect_set("item_id").alias("items")
    )
    keys = docs.select(document_key().alias("key"))
    return keys.join(materialise(summary), "key", "left").select(
        "key.doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("best", lit(0.0)).alias("containment"),
        coalesce(array_sort("items"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    leaked_keys = _search_all_blocks(docs, benchmark, config).select(
        col("key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(leaked_keys, key_col, "left_anti")
        .drop(key_col)
    )


def extract_shingles(text: str, shingle_words: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles of a text."""
    words = tokenise_words(_segment_unspaced_scripts(text))
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


class EnsembleIndex:
    """A MinHash index of items, partitioned by shingle width and power-of-two size bucket."""

    def __init__(self, texts: Sequence[str], config: ContainmentSearch):
        self._texts, self._search = texts, config
        word_offsets, hash_span = _hash_spans(texts)
        all_widths = np.minimum(np.diff(word_offsets), config.shingle_words)
        offsets, shingles = _hash_shingles(
            word_offsets, hash_span, np.maximum(all_widths, 1)
        )
        distinct_pairs = np.unique(offsets_to_segment_ids(offsets) << 32 | shingles)
        sizes = np.bincount(distinct_pairs >> 32, minlength=len(texts))
        items = np.flatnonzero(sizes)
        widths = all_widths[items]
        windows = 1 << np.ceil(np.log2(sizes[items])).astype(np.int64)

        self._partitions = defaultdict(list)
        for width, window in sorted(set(zip(widths.tolist(), windows.tolist()))):
            members = items[(widths == width) & (windows == window)]
            num_perms = config.permutations(sizes[members].min(), window)
            lengths = np.diff(offsets)[members]
            member_shingles = shingles[concat_ranges(offsets[members], lengths)]
            signatures = _minhash_signatures(
                member_shingles, lengths_to_offsets(lengths)[:-1], num_perms
            )
            self._partitions[width].append(_Partition(window, signatures, members))

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, float]]:
        """Yield `(text index, item index, containment)` for each leak."""
        hashed_words = _hash_spans(texts)
        candidates = defaultdict(set)
        for width, partitions in self._partitions.items():
            offsets, shingles = _hash_shingles(
                *hashed_words, np.full(len(texts), width)
            )
            for partition in partitions:
                for text_idx, item_idx in partition.candidates(offsets, shingles):
                    candidates[text_idx, width].add(item_idx)
        for (text_idx, width), item_indices in candidates.items():
            doc_shingles = extract_shingles(texts[text_idx], width)
            for item_idx in item_indices:
                item_shingles = extract_shingles(self._texts[item_idx], width)
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self._search.threshold:
                    yield text_idx, item_idx, containment


class _Partition:
    """An inverted index from MinHash values to items with at most `window` distinct shingles."""

    def __init__(self, window: int, signatures: np.ndarray, items: np.ndarray):
        self._window = window
        self._permutations = len(signatures)
        keys = (np.arange(self._permutations)[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys, self._items = keys[order], np.tile(items, self._permutations)[order]
        self._maybe = np.zeros(2**_FILTER_BITS, dtype=bool)
        self._maybe[signatures & (2**_FILTER_BITS - 1)] = True

    def candidates(
        self, offsets: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield `(text index, item index)` where a text window shares a MinHash with the item."""
        window_counts = -(-np.diff(offsets) // self._window)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts = offsets[text_ids] + self._window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        signatures = _minhash_signatures(shingles, starts, self._permutations)
        perm_ids, window_ids = np.nonzero(
            self._maybe.take(signatures & (2**_FILTER_BITS - 1))
        )
        keys = perm_ids << 32 | signatures[perm_ids, window_ids]
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, "right") - match_starts
        for start, stop in batch_by_weight(match_counts, _CANDIDATE_BATCH_SIZE):
            batch = slice(start, stop)
            items = self._items[concat_ranges(match_starts[batch], match_counts[batch])]
            pairs = np.unique(
                np.repeat(text_ids[window_ids[batch]], match_counts[batch]) << 32
                | items
            )
            yield from zip((pairs >> 32).tolist(), (pairs & (2**32 - 1)).tolist())


def _segment_unspaced_scripts(text: str) -> str:
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def _hash_spans(texts: Sequence[str]) -> tuple[np.ndarray, SpanHasher]:
    """Return per-text word offsets and a hasher for spans of those words."""
    offsets, word_hashes = hash_words(list(map(_segment_unspaced_scripts, texts)))
    return offsets, SpanHasher(word_hashes)


def _hash_shingles(
    offsets: np.ndarray, hash_span: SpanHasher, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and 32-bit shingle hashes, given each text's shingle width."""
    counts = np.maximum(np.diff(offsets) - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = mix(hash_span(starts, starts + np.repeat(widths, counts)))
    return lengths_to_offsets(counts), hashes.astype(np.uint32)


def _minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, num_perms: int
) -> np.ndarray:
    """Return the MinHash matrix, with one row per permutation and one column per segment."""
    multipliers = (
        mix(np.arange(1, num_perms + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.array(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    )


def _search_all_blocks(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentSearch
) -> DataFrame:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    # Add 100 bytes per item to approximate the size of its signature.
    total_bytes = items.agg(F.sum(octet_length("text") + 100)).first()[0] or 1
    num_blocks = -(-total_bytes // config.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_leaks = [
        _search_block(docs, items.where(block_id == n), config)
        for n in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, block_leaks)


def _search_block(
    docs: DataFrame, block: DataFrame, config: ContainmentSearch
) -> DataFrame:
    items = block.toArrow()
    ensemble = EnsembleIndex(items["text"].to_pylist(), config)
    shared_index = share(
        docs.sparkSession, (items["item_id"].combine_chunks(), ensemble)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = shared_index.value
        for batch, texts in text_slices(batches):
            if leaks := list(index.search(texts)):
                row_indices, item_indices, containments = map(pa.array, zip(*leaks))
                columns = [
                    batch["key"].take(row_indices),
                    item_ids.take(item_indices),
                    containments,
                ]
                yield pa.record_batch(columns, ["key", "item_id", "containment"])

    schema = f"key {KEY_TYPE}, item_id BIGINT, containment DOUBLE"
    leaks_df = materialise(keyed_texts(docs).mapInArrow(search_partition, schema))
    shared_index.destroy()
    return leaks_df
