"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from farelens.llm.frames import (
    document_key,
    materialise,
    materialise_with_cleanup,
    make_text_udf,
    unique_column_name,
)
from farelens.llm.gray_index import GrayIndex
from farelens.names import quote_all
from farelens.operators.components import connected_components, merge_labels
from farelens.workspace import measure

# Target number of fingerprints per shard. A shard with more than `MAX_SHARD_ROWS` is split again
# before it is searched.
SHARD_ROWS = 4_096
MAX_SHARD_ROWS = 32_768

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. Null text or text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: Sequence[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_fingerprint(text, shingle_words) for text in texts), "<i8"
        )

    return make_text_udf(compute_fingerprints, "BIGINT")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their `simhash` fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, or null if all its ids are null.
    All texts without words form one group. Fingerprints are deduplicated before the search, so a
    group of duplicates is never expanded into pairs, regardless of its size. Texts are never
    truncated, empty input gives empty output, and other columns are ignored.
    """
    members = materialise_with_cleanup(
        docs.sparkSession,
        partial(_assign_components, docs, shingle_words, max_distance),
    )
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    grouped = members.join(materialise(component_ids), "component")
    return grouped.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group in `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text and then
    by the remaining columns, so the result is deterministic.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    members = materialise_with_cleanup(
        docs.sparkSession,
        partial(_assign_components, docs, shingle_words, max_distance),
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    keys_to_keep = (
        members.groupBy("component").agg(min_key.alias(key_col)).select(key_col)
    )

    tiebreaker = to_json(struct(*quote_all(docs.drop("text").columns)))
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked.where(col(rank_col) == 1)
        .join(keys_to_keep, key_col)
        .select(quote_all(docs.columns))
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`left`, `right`) that connect fingerprints within `max_distance` bits.

    The edges form the same connected components as the full set of matching pairs. A matching pair
    agrees on at least one of `max_distance + 1` bit blocks, so sharding by each block puts every
    pair together in at least one shard. Oversized shards are split again on blocks of the remaining
    free bits. Each shard is searched with a `GrayIndex` and returns a spanning forest instead of
    all its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pending = materialise(
        fingerprints.select("fingerprint", lit(0).alias("layout")).distinct()
    )
    layouts, max_size, shard_dfs = [0], pending.count(), []
    pending = pending.withColumn("shard", lit(0))
    while True:
        layouts = [
            mask
            for fixed in layouts
            for mask in _iter_block_masks(fixed, max_distance + 1)
        ]
        sharded = _shard_by_block(
            pending, layouts, max_distance + 1, -(-max_size // SHARD_ROWS) or 1
        )
        sizes = sharded.groupBy("shard").count()
        measured = measure(
            sizes.where(col("count") > MAX_SHARD_ROWS), largest=F.max("count")
        )
        oversized = measured.for_join()
        max_size = measured.metrics["largest"]
        # With this few free bits left, only a few fingerprints can share the same fixed bits.
        bits_exhausted = max(mask.bit_count() for mask in layouts) >= 64 - max_distance
        if max_size is None or bits_exhausted:
            shard_dfs.append(sharded)
            break
        shard_dfs.append(sharded.join(oversized, "shard", "left_anti"))
        pending = materialise(sharded.join(oversized, "shard", "left_semi"))

    def search_shard(shard: pa.Table) -> pa.Table:
        return _spanning_edges(
            shard["fingerprint"].to_numpy().view(np.uint64), max_distance
        )

    shards = (
        reduce(DataFrame.unionByName, shard_dfs)
        .select("shard", "fingerprint")
        .groupBy("shard")
    )
    return shards.applyInArrow(search_shard, "left BIGINT, right BIGINT")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component` (a representative fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialise(docs.select(document_key().alias("key"), fingerprint))
    components = connected_components(
        materialise(find_hamming_edges(hashed, max_distance))
    )
    joined = hashed.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    next_batch = partial(islice, hashes, _SHINGLE_BATCH_SIZE)
    bit_counts = np.zeros(64, dtype=np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(next_batch(), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_block_masks(fixed: int, num_blocks: int) -> Iterator[int]:
    """Split the bits outside the `fixed` mask into blocks, and yield each one ORed with `fixed`."""
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    return (fixed | sum(free_bits[block::num_blocks]) for block in range(num_blocks))


def _shard_by_block(
    rows: DataFrame, layouts: list[int], num_blocks: int, num_buckets: int
) -> DataFrame:
    """Replicate each row once per block, and hash its masked bits into one of `num_buckets` shards."""
    masks = lit(np.array(layouts, dtype=np.uint64).view(np.int64))
    offset = col("layout") * num_blocks
    exploded = rows.withColumn(
        "layout", explode(sequence(offset, offset + num_blocks - 1))
    )
    fixed_bits = col("fingerprint").bitwiseAND(masks[col("layout")])
    bucket = pmod(xxhash64("shard", fixed_bits), lit(num_buckets))
    return exploded.withColumn("shard", xxhash64("shard", "layout", bucket))


def _spanning_edges(codes: np.ndarray, max_distance: int) -> pa.Table:
    index = GrayIndex(codes)
    positions = np.arange(len(codes))
    labels = positions.copy()
    for left, right in index.pairs_within(max_distance):
        labels = merge_labels(labels, left, right)
    is_non_root = labels != positions
    signed_codes = index.codes.view(np.int64)
    return pa.table(
        {"left": signed_codes[labels[is_non_root]], "right": signed_codes[is_non_root]}
    )
