"""Token totals maintained incrementally from a change feed, without double counting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    raise_error,
    struct,
    when,
)

from farelens.filesystem import exists, join_path, list_names
from farelens.llm.frames import materialise, make_text_udf
from farelens.llm.tokenizing import Encoder
from farelens.sources.results import create_dataframe_from_dicts, write_table
from farelens.workspace import share, transient

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_MEASURES = ["documents", "characters", "tokens"]
_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING,"
    " documents BIGINT, characters BIGINT, tokens BIGINT"
)
_DELTAS_SCHEMA = f"doc_id BIGINT, {_TOTALS_SCHEMA}"
_ATTEMPT_PATTERN = re.compile(r"batch-(\d+)-[0-9a-f]{32}(-compacted)?")
_SLICE_BYTES = 2**21


class _BatchAttempt(NamedTuple):
    """A write attempt for a batch. If `compacted`, it also stores a snapshot of per-document counts."""

    id: int
    folder: str
    compacted: bool

    def table(self, name: str) -> str:
        return join_path(self.folder, name)


class TokenRollup:
    """Document, character and token counts by source, language and tokenizer version, in `folder`.

    Each batch writes its signed per-document deltas, followed by the updated totals. Only the texts
    in the batch are tokenized: a changed document's previous counts are the sum of its earlier
    deltas. A batch is committed once its totals are fully written. Each attempt writes to its own
    directory, so partial output from a failed attempt is never read. Concurrent writers are not
    supported.

    After `compact_after` batches have accumulated, the next one also writes a snapshot of the
    per-document counts, and later batches read nothing older. A batch only reads the id range that
    it modifies, so a batch of new, increasing ids skips all stored rows.

    A rollup can be reopened with different `encoders`. Each tokenizer version then covers only the
    documents whose current state it has counted, as reported in `documents`. A changed document is
    removed from the totals of any version that is no longer in use, since its count would be stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoders: Sequence[Encoder],
        compact_after: int = 32,
    ):
        if not encoders or compact_after < 1:
            raise ValueError(
                "a rollup needs a tokenizer, and at least one batch to compact"
            )
        self._spark = spark
        self._folder = folder
        self._compact_after = compact_after
        self._encoders = {
            encoder.version: share(spark, encoder) for encoder in encoders
        }

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return the latest committed totals, or the totals as of batch `as_of`.

        A null source or language forms its own group. Groups that become empty are dropped.
        """
        latest = next(self._committed(as_of), None)
        return self._read([latest.table("totals")] if latest else [], _TOTALS_SCHEMA)

    def document_counts(self) -> DataFrame:
        """Return counts per active document and tokenizer. Documents with null ids are summed."""
        return _sum_measures(self._ledger(self._recent()), ["doc_id", *_GROUP_KEYS])

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit a batch of changes. Idempotent per `batch_id`, so suitable for `foreachBatch`.

        `changes` has `op`, `doc_id`, `text`, `source` and `lang`. `insert`, `revise` and a null
        `op` all upsert the document, and `delete` removes it if it exists. Rows are deduplicated by
        id: a delete takes precedence, otherwise the longest text is kept. Rows with a null id are
        each counted and cannot be updated later. Null text has no tokens, long text is never
        truncated, an empty batch leaves the totals unchanged, and other columns are ignored. New
        batch ids must be increasing. Returns False if the batch was already committed, else True.
        """
        if (
            existing := next(self._committed(batch_id), None)
        ) and existing.id == batch_id:
            return False
        recent = self._recent()
        if batch_id < (recent[0].id if recent else 0):
            raise ValueError(f"batch {batch_id} is not after the last committed batch")
        should_compact = len(recent) >= self._compact_after
        delta_log = self._ledger(recent)
        name = f"batch-{batch_id}-{uuid.uuid4().hex}{'-compacted' if should_compact else ''}"
        batch = _BatchAttempt(batch_id, join_path(self._folder, name), should_compact)

        with transient(self._spark):
            batch_counts = materialise(self._count(changes))
            raw_deltas = _current_states(batch_counts).unionByName(
                _build_retractions(delta_log, batch_counts)
            )
            deltas = _write_document_deltas(raw_deltas, batch.table("deltas"))
        if should_compact:
            _write_document_deltas(
                delta_log.unionByName(deltas), batch.table("balances")
            )
        new_totals = _sum_measures(
            self.totals().unionByName(deltas.drop("doc_id")), _GROUP_KEYS
        )
        write_table(new_totals, batch.table("totals"))
        return True

    def _count(self, changes: DataFrame) -> DataFrame:
        op = coalesce("op", lit("insert"))
        op_error = raise_error(concat(lit("unknown op: "), op))
        is_delete = when(
            op.isin("insert", "revise", "delete"), op == "delete"
        ).otherwise(op_error)
        text = when(~is_delete, col("text"))
        counts = []
        for version, encoder in self._encoders.items():
            count_tokens = make_text_udf(
                lambda texts, encoder=encoder: encoder.value.count(texts),
                "BIGINT",
                _SLICE_BYTES,
            )
            counts.append(
                struct(
                    lit(version).alias("tokenizer"), count_tokens(text).alias("tokens")
                )
            )
        state = struct(
            is_delete.alias("deleted"),
            coalesce(length(text), lit(0)).cast("long").alias("characters"),
            array(*counts).alias("counts"),
            col("source").cast("string").alias("source"),
            col("lang").cast("string").alias("lang"),
        )
        return changes.select(col("doc_id").cast("long"), state.alias("state"))

    def _committed(self, max_batch_id: int | None = None) -> Iterator[_BatchAttempt]:
        """Yield committed batches, newest first, checking each `_SUCCESS` marker lazily."""
        matches = filter(
            None, map(_ATTEMPT_PATTERN.fullmatch, list_names(self._spark, self._folder))
        )
        attempts = [
            _BatchAttempt(int(m[1]), join_path(self._folder, m[0]), bool(m[2]))
            for m in matches
        ]
        for batch in sorted(attempts, reverse=True):
            in_range = max_batch_id is None or batch.id <= max_batch_id
            if in_range and exists(
                self._spark, join_path(batch.table("totals"), "_SUCCESS")
            ):
                yield batch

    def _recent(self) -> list[_BatchAttempt]:
        """Return committed batches from the newest back to the last compacted one, inclusive."""
        batches = []
        for batch in self._committed():
            batches.append(batch)
            if batch.compacted:
                break
        return batches

    def _ledger(self, batches: Sequence[_BatchAttempt]) -> DataFrame:
        """Read the signed deltas that sum to each document's current counts."""
        paths = [
            batch.table("balances" if batch.compacted else "deltas")
            for batch in batches
        ]
        return self._read(paths, _DELTAS_SCHEMA)

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            return create_dataframe_from_dicts(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)


def _build_retractions(delta_log: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return negated deltas that cancel the previous counts of the documents in a batch."""
    min_id, max_id = batch_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
    pruned = delta_log.where(col("doc_id").between(lit(min_id), lit(max_id)))
    history = pruned.join(batch_counts, "doc_id", "left_semi")
    return history.withColumns({name: -col(name) for name in _MEASURES})


def _write_document_deltas(deltas: DataFrame, path: str) -> DataFrame:
    """Write the net deltas per document. Files are sorted by id to enable Parquet page skipping."""
    net_deltas = _sum_measures(deltas, ["doc_id", *_GROUP_KEYS])
    return write_table(net_deltas.sortWithinPartitions("doc_id"), path)


def _current_states(batch_counts: DataFrame) -> DataFrame:
    """Return the new counts of each non-deleted document in a batch, one row per tokenizer."""
    deduplicated = (
        batch_counts.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("state"))
    )
    states = (
        batch_counts.where("doc_id IS NULL")
        .union(deduplicated)
        .select("doc_id", "state.*")
    )
    doc_count = lit(1).cast("long").alias("documents")
    active = states.where("NOT deleted")
    return active.select(
        "doc_id", "source", "lang", doc_count, "characters", inline("counts")
    )


def _sum_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))
    return sums.where(" OR ".join(f"{name} != 0" for name in _MEASURES))
