"""Check the incremental token rollup against a full recount of the latest document state."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from farelens.llm.token_counts import TokenRollup
from farelens.llm.tokenizing import load_encoder
from tests.llm.corpus import TextGenerator, make_edge_case_rows
from tests.support.compare import assert_same_rows

CHANGES_SCHEMA = "op STRING, doc_id BIGINT, text STRING, source STRING, lang STRING"


def compute_expected_token_counts(documents, encoders) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for text, source, lang in documents:
        for encoder in encoders:
            totals[source, lang, encoder.version] += [
                1,
                len(text),
                encoder.count([text])[0],
            ]
    return [(*group_key, *counts.tolist()) for group_key, counts in totals.items()]


def test_totals_reflect_inserts_updates_and_deletes(spark, table, encoder, tmp_path):
    rng = random.Random(1)
    text_gen = TextGenerator(1)
    current_docs = {}
    encoders = [encoder, load_encoder("piece_bpe_32k.model")]
    rollup = TokenRollup(spark, str(tmp_path), encoders)
    for batch_id in (0, 1, 5):
        changes = []
        for doc_id in rng.sample(range(40), 25):
            op = rng.choice(["insert", "revise", "delete"])
            doc = (
                text_gen.text(2),
                rng.choice(["web", "books", None]),
                rng.choice(["en", "de"]),
            )
            changes.append((op, doc_id, *doc))
            current_docs[doc_id] = None if op == "delete" else doc
        assert rollup.apply(table(changes, CHANGES_SCHEMA).coalesce(2), batch_id)
        assert_same_rows(
            rollup.totals(),
            compute_expected_token_counts(
                filter(None, current_docs.values()), encoders
            ),
        )

    delete_all_df = table(
        [("delete", doc_id, None, None, None) for doc_id in current_docs],
        CHANGES_SCHEMA,
    )
    rollup.apply(delete_all_df.coalesce(1), 6)
    assert rollup.totals().isEmpty()


def test_batch_is_applied_exactly_once_across_replays_and_failed_commits(
    spark, table, encoder, tmp_path
):
    def open_rollup() -> TokenRollup:
        return TokenRollup(spark, str(tmp_path), [encoder])

    first = ("one two", "web", "en")
    second = ("three", "web", "en")
    assert open_rollup().totals().isEmpty()
    assert open_rollup().apply(table([("insert", None, *first)], CHANGES_SCHEMA), 2)
    assert open_rollup().apply(table([("insert", None, *second)], CHANGES_SCHEMA), 10)
    (success_marker,) = tmp_path.glob("batch-10-*/totals/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(
        open_rollup().totals(), compute_expected_token_counts([first], [encoder])
    )

    replay_df = table([("insert", None, *second)], CHANGES_SCHEMA)
    assert [open_rollup().apply(replay_df, batch_id) for batch_id in (10, 10, 2)] == [
        True,
        False,
        False,
    ]
    assert_same_rows(
        open_rollup().totals(),
        compute_expected_token_counts([first, second], [encoder]),
    )
    with pytest.raises(ValueError, match="not after the last"):
        open_rollup().apply(replay_df, 3)
    with pytest.raises(PySparkException, match="unknown op: merge"):
        open_rollup().apply(replay_df.withColumn("op", lit("merge")), 11)


def test_older_deltas_are_not_read_after_compaction(spark, table, encoder, tmp_path):
    text_gen, current_docs, expected_by_batch = TextGenerator(2), {}, []
    for batch_id in range(5):
        rollup = TokenRollup(spark, str(tmp_path), [encoder], compact_after=3)
        upserts = {
            doc_id: (text_gen.text(2), "web", "en")
            for doc_id in (batch_id, batch_id + 2, 99)
        }
        changes = [("revise", doc_id, *doc) for doc_id, doc in upserts.items()]
        changes.append(("delete", batch_id - 3, None, None, None))
        assert rollup.apply(table(changes, CHANGES_SCHEMA).coalesce(1), batch_id)
        current_docs = current_docs | upserts | {batch_id - 3: None}
        expected_by_batch.append(
            compute_expected_token_counts(
                filter(None, current_docs.values()), [encoder]
            )
        )

    counts_df = rollup.document_counts()
    scanned_dirs = {
        re.search(r"batch-(\d+)-[^/]+/(\w+)", file).groups()
        for file in counts_df.inputFiles()
    }
    assert scanned_dirs == {("3", "balances"), ("4", "deltas")}
    active_doc_lengths = [
        (doc_id, len(doc[0])) for doc_id, doc in current_docs.items() if doc
    ]
    assert_same_rows(counts_df.select("doc_id", "characters"), active_doc_lengths)
    for batch_id, expected in enumerate(expected_by_batch):
        assert not rollup.apply(table([], CHANGES_SCHEMA), batch_id)
        assert_same_rows(rollup.totals(as_of=batch_id), expected)


def test_handles_edge_case_rows_and_empty_batch(
    spark, table, odd_docs, encoder, tmp_path
):
    null_string = lit(None).cast("string")
    changes_df = odd_docs.withColumns(
        {"op": null_string, "source": null_string, "lang": null_string}
    )
    rollup = TokenRollup(spark, str(tmp_path), [encoder])
    rollup.apply(changes_df.coalesce(2), 0)
    rollup.apply(table([], CHANGES_SCHEMA), 1)
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    rows.sort(key=lambda row: len(row[1]))
    longest_text_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    texts = [
        *longest_text_by_id.values(),
        *(text for doc_id, text in rows if doc_id is None),
    ]
    assert_same_rows(
        rollup.totals(),
        compute_expected_token_counts(
            [(text, None, None) for text in texts], [encoder]
        ),
    )


def test_tokenizer_totals_include_only_current_document_versions_it_counted(
    spark, table, encoder, tmp_path
):
    new_encoder = load_encoder("piece_bpe_32k.model")
    docs = [(text, "web", "en") for text in ("left alone", "first draft", "final")]
    inserts_df = table(
        [("insert", 1, *docs[0]), ("insert", 2, *docs[1])], CHANGES_SCHEMA
    )
    TokenRollup(spark, str(tmp_path), [encoder]).apply(inserts_df.coalesce(1), 0)
    reopened_rollup = TokenRollup(spark, str(tmp_path), [new_encoder])
    reopened_rollup.apply(
        table([("revise", 2, *docs[2])], CHANGES_SCHEMA).coalesce(1), 1
    )
    expected = compute_expected_token_counts(
        docs[:1], [encoder]
    ) + compute_expected_token_counts(docs[2:], [new_encoder])
    assert_same_rows(reopened_rollup.totals(), expected)
