"""Pack documents into training sequences so that each sequence contains related text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelens.llm.arrays import from_blobs, lengths_to_offsets, to_blobs
from farelens.llm.bm25 import Vocabulary
from farelens.llm.filling import WAVES, Filling
from farelens.llm.frames import keyed_texts, materialise, text_slices
from farelens.llm.hashing import mix
from farelens.llm.tokenizing import Encoder
from farelens.session import session_settings
from farelens.workspace import IntermediateFolders, share

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
    " offset BIGINT, relevance DOUBLE, turn BIGINT, ids BINARY"
)
_ENCODED_SCHEMA = (
    "doc_id BIGINT, doc_tokens BIGINT, ids BINARY, number BIGINT, scope BIGINT, room BIGINT,"
    " unused BIGINT, wave BIGINT, postings BIGINT, terms BINARY, weights BINARY"
)
# The default codec compresses token ids and postings poorly.
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Encoded rows are sorted by wave, so small Parquet pages let a scan for one wave skip the others.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}
_SLICE_BYTES = 2**21
# Per-row overhead added to each document's size, so that shards of empty documents stay bounded.
_ROW_BYTES = 100
_SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A sequence holds `window` tokens, and each document ends with `separator_id`. A task encodes
    about `shard_bytes` of text, or searches an index of about `index_postings` postings.

    By default each seed searches the whole corpus, which takes O(seeds * documents) time. Setting
    `scope_bytes` hash-partitions the corpus into scopes of about that size and packs each one
    independently. The time is then linear, but a seed only finds neighbours in its own scope.
    """

    window: int = 2048
    separator_id: int = 1
    shard_bytes: int = 6 * 2**20
    index_postings: int = 3 * 2**20
    scope_bytes: int | None = None

    def __post_init__(self) -> None:
        sizes = self.window, self.shard_bytes, self.index_postings, self.scope_bytes
        if (
            any(size is not None and size < 1 for size in sizes)
            or self.separator_id < 0
        ):
            raise ValueError(f"not a usable packing: {self}")


def pack_documents(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents into pieces and pack them into sequences, returning one row per piece.

    A piece covers `length` of the `doc_tokens` tokens in `doc_id`, beginning at `start`, and is
    placed at `offset` in `sequence_id`. `ids` holds its tokens as little-endian uint32 values. For a
    retrieved piece, `turn` is the iteration in which it was placed and `relevance` is its BM25 score
    against all of the seed's terms. `relevance` is null if the piece matches none of them, in which
    case it may become the new seed of its sequence.

    A long document first fills complete windows of its own, and its remainder becomes a seed. Other
    documents are selected as seeds for the remaining windows. Each seed's window is then filled with
    its best unused neighbours from the whole corpus (see `filling`). A document that overflows is
    split, and its remainder can be retrieved again. Padding totals less than one window per shard.
    Per-document state stays distributed; the driver collects only a few aggregates per iteration.

    Null or empty text encodes to just the separator. Every row is packed, including duplicates and
    rows with null ids. Ties are broken by shard and then by id, so the result does not depend on
    input partitioning. Empty input yields an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    total_bytes = texts.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
    ).first()[0]
    if total_bytes is None:
        return spark.createDataFrame([], _PIECES_SCHEMA)
    num_shards = -(-total_bytes // config.shard_bytes)
    num_scopes = min(-(-total_bytes // (config.scope_bytes or total_bytes)), num_shards)
    shard_col = pmod(xxhash64("key"), lit(num_shards)).alias("shard")
    sharded = texts.select(shard_col, "key.*", "text").repartition(num_shards, "shard")
    id_dtype = np.min_scalar_type(max(encoder.size - 1, config.separator_id))

    with session_settings(spark, _ZSTD_CONF | _SMALL_PAGE_OPTIONS):
        with IntermediateFolders(spark).collecting() as vocab_folders:
            vocabulary = Vocabulary.of(sharded, num_shards)
        vocab_parts = vocabulary.parts.repartition(num_shards, "shard")
        encode_shard = _make_shard_encoder(
            vocabulary, encoder, config, num_scopes, id_dtype
        )
        cogrouped = sharded.groupBy("shard").cogroup(vocab_parts.groupBy("shard"))
        encoded = materialise(cogrouped.applyInArrow(encode_shard, _ENCODED_SCHEMA))
    vocab_folders.release()
    placements = Filling(num_scopes, config.index_postings, vocabulary.term_type).place(
        encoded
    )
    return _build_pieces(encoded, placements, config.window, id_dtype)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `length`, `ids` and ordered `doc_ids`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    return sequences.select("sequence_id", "length", ids.alias("ids"), doc_ids)


def _make_shard_encoder(
    vocabulary: Vocabulary,
    encoder: Encoder,
    config: PackingConfig,
    num_scopes: int,
    id_dtype: np.dtype,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that maps a shard and its vocabulary parts to `_ENCODED_SCHEMA` rows."""
    shared_encoder = share(vocabulary.parts.sparkSession, encoder)
    statistics = vocabulary.statistics
    term_type = vocabulary.term_type
    window = config.window

    def encode_shard(shard: pa.Table, vocab_parts: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("hash", "ascending")])
        texts, token_counts, tokens = [], [], []
        for _, batch in text_slices(shard.to_batches(), slice_bytes=_SLICE_BYTES):
            offsets, ids = shared_encoder.value.encode(batch)
            texts += batch
            token_counts.append(np.diff(offsets) + 1)
            tokens.append(
                np.insert(ids.astype(id_dtype), offsets[1:], config.separator_id)
            )
        lengths = np.concatenate(token_counts)
        shard_ids = shard["shard"].to_numpy()
        is_seed = _select_seed_documents(lengths, window)
        doc_indices, terms, weights = statistics.postings(texts, vocab_parts)
        posting_counts = np.bincount(doc_indices, minlength=len(texts))
        # A document's number is the id of the sequence it may seed. Its full windows use the preceding ids.
        doc_numbers = (
            shard_ids * _SEQUENCES_PER_SHARD + np.cumsum(lengths // window + 1) - 1
        )
        columns = {
            "doc_id": shard["doc_id"],
            "doc_tokens": lengths,
            "ids": to_blobs(lengths_to_offsets(lengths), np.concatenate(tokens)),
            "number": doc_numbers,
            "scope": shard_ids % num_scopes,
            "room": is_seed * (window - lengths % window),
            "unused": ~is_seed * (lengths % window),
            "wave": (np.cumsum(is_seed) + shard_ids) % WAVES,
            "postings": posting_counts,
            "terms": to_blobs(
                lengths_to_offsets(posting_counts), terms.astype(term_type)
            ),
            "weights": to_blobs(
                lengths_to_offsets(posting_counts * ~is_seed),
                weights[~is_seed[doc_indices]],
            ),
        }
        waves = np.where(is_seed, columns["wave"], -1)
        return pa.table(columns).take(np.argsort(waves, kind="stable"))

    return encode_shard


def _select_seed_documents(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of seed documents, selecting just enough windows to hold all the remainders.

    Remainders of long documents take priority, since nearly every search would return them. Other
    seeds are sampled in proportion to length, so each kind of text gets about the capacity it needs.
    """
    remainders = lengths % window
    crosses_boundary = np.diff(lengths_to_offsets(remainders) // window) > 0
    tie_breakers = mix(np.arange(len(lengths), dtype=np.uint64))
    order = np.lexsort(
        [tie_breakers, ~crosses_boundary, lengths < window, remainders == 0]
    )
    return np.isin(np.arange(len(lengths)), order[: -(-remainders.sum() // window)])


def _build_pieces(
    encoded: DataFrame, placements: DataFrame, window: int, id_dtype: np.dtype
) -> DataFrame:
    """Union each sequence's leading piece with the retrieved pieces. Only the latter are shuffled."""

    @arrow_udf("BINARY")
    def cast_to_uint32(blobs: pa.Array) -> pa.Array:
        offsets, ids = from_blobs(blobs, id_dtype)
        return to_blobs(offsets, ids.astype("<u4"))

    start_expr = f"explode(sequence(0L, doc_tokens - unused - 1, {window}L)) AS start"
    leading = encoded.where("doc_tokens > unused").selectExpr("*", start_expr)
    leading = leading.withColumns(
        {
            "length": expr(f"least(doc_tokens - start, {window})"),
            "sequence_id": expr(f"number - (doc_tokens - start) DIV {window}"),
            "offset": lit(0),
        }
    )
    tokens = encoded.where("unused > 0").select("number", "doc_id", "doc_tokens", "ids")
    retrieved = tokens.join(placements.hint("shuffle_hash"), "number").withColumns(
        {
            "start": expr("doc_tokens - unused"),
            "sequence_id": col("seed"),
            "offset": window - col("room"),
            "relevance": expr("nullif(double(score), 0D)"),
        }
    )
    pieces = retrieved.unionByName(leading, allowMissingColumns=True)
    id_bytes = id_dtype.itemsize
    ids = cast_to_uint32(
        expr(f"substring(ids, int(start * {id_bytes} + 1), int(length * {id_bytes}))")
    )
    return pieces.withColumn("ids", ids).select(
        StructType.fromDDL(_PIECES_SCHEMA).names
    )
