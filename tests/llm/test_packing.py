"""Tests for retrieval-based packing: lossless round trip, BM25 scores and neighbour relevance."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from farelens.llm.hashing import hash_words
from farelens.llm.packing import PackingConfig, assemble_sequences, pack_documents
from farelens.llm.queries import TRAINING_VOCABULARY, packed_pieces
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator, make_edge_case_rows
from tests.support import dense
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_packed_without_gaps(chunks: pd.DataFrame, window: int) -> None:
    ordered = chunks.sort_values(["sequence_id", "offset"])
    assert (
        ordered.groupby("sequence_id").length.cumsum()
        == ordered.offset + ordered.length
    ).all()
    sequence_lengths = ordered.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= window and ordered.length.min() > 0
    assert (window - sequence_lengths).sum() < window * (
        chunks.sequence_id // 2**32
    ).nunique()
    assert chunks.length.sum() == chunks.doc_tokens[chunks.start == 0].sum()


def compute_reference_bm25_scores(corpus: list[list[str]]) -> np.ndarray:
    """Return standard BM25 scores of each document (column) for each document's terms (row)."""
    tf = pd.DataFrame(map(Counter, corpus)).fillna(0).to_numpy()
    doc_freq = (tf > 0).sum(axis=0)
    doc_lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )
    return (tf > 0) @ weights.T


@pytest.fixture(scope="module")
def corpus() -> list[list[str]]:
    """Generate documents up to several windows long, many overlapping with the previous one."""
    text_gen, documents = TextGenerator(3), []
    for index in range(300):
        words = text_gen.words(
            text_gen.choice([40, 100, 200, 300, 400, 1500]) + text_gen.randrange(50)
        )
        documents.append(
            words if index % 3 else words[:50] + documents[-1][:200] if index else words
        )
    return documents


def get_retrieved_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    seeds = chunks[chunks.offset == 0].set_index("sequence_id").doc_id
    retrieved = chunks[chunks.offset > 0].sort_values(["turn", "sequence_id", "offset"])
    return retrieved.assign(seed=retrieved.sequence_id.map(seeds))


def test_chunks_cover_every_document_exactly_once(spark, datasets, ids_of):
    chunks = packed_pieces(spark, datasets["small"]).toPandas()
    text_by_id = dense.load(datasets["small"], "documents").set_index("doc_id").text
    assert_packed_without_gaps(chunks, 2048)
    assert set(chunks.doc_id) == set(text_by_id.index)
    for doc_id, doc_chunks in chunks.sort_values("start").groupby("doc_id"):
        token_ids = np.array(ids_of(text_by_id[doc_id]), dtype="<u4")
        assert [*doc_chunks.start, len(token_ids)] == [0, *doc_chunks.length.cumsum()]
        assert set(doc_chunks.doc_tokens) == {len(token_ids)}
        assert list(doc_chunks.ids_crc32) == list(
            map(zlib.crc32, np.split(token_ids, list(doc_chunks.start[1:])))
        )


def test_seed_retrieves_top_scoring_unused_document_using_all_terms(
    table, encoder, corpus
):
    docs_df = table(enumerate(map(" ".join, corpus)), DOCS_SCHEMA)
    chunks = pack_documents(
        docs_df, encoder, PackingConfig(shard_bytes=100_000)
    ).toPandas()
    assert_packed_without_gaps(chunks, 2048)
    scores = compute_reference_bm25_scores(corpus)
    retrieved = get_retrieved_chunks(chunks)
    remaining_tokens = retrieved.groupby("doc_id").length.sum()
    assert (
        len(retrieved) > 200
        and max(len(corpus[seed]) for seed in retrieved.seed) > 1500
    )
    for chunk in retrieved.itertuples():
        best_score = pytest.approx(
            scores[chunk.seed, remaining_tokens.index[remaining_tokens > 0]].max(),
            rel=1e-4,
        )
        assert (
            scores[chunk.seed, chunk.doc_id] == best_score
            and chunk.relevance == best_score
        )
        remaining_tokens[chunk.doc_id] -= chunk.length


def test_concurrent_seeds_get_top_match_unless_another_seed_scores_higher(
    table, encoder, corpus
):
    docs_df = table(enumerate(map(" ".join, corpus)), DOCS_SCHEMA)
    config = PackingConfig(shard_bytes=400_000, index_postings=9000)
    chunks = pack_documents(docs_df, encoder, config).toPandas()
    assert_packed_without_gaps(chunks, 2048)
    scores = compute_reference_bm25_scores(corpus)
    retrieved = get_retrieved_chunks(chunks)
    expected_scores = scores[retrieved.seed, retrieved.doc_id]
    assert retrieved.relevance.to_numpy() == pytest.approx(expected_scores, rel=1e-4)
    assert retrieved.turn.nunique() > 3

    # A seed gets its top match from any shard, unless another seed in that round scores it higher.
    mutual_matches = 0
    for turn, turn_chunks in list(retrieved.groupby("turn"))[:-1]:
        remaining = retrieved[retrieved.turn >= turn]
        unused_docs = remaining.doc_id.unique()
        competing_seeds = remaining.seed.unique()
        for seed, seed_chunks in turn_chunks.groupby("seed"):
            best_doc = unused_docs[scores[seed, unused_docs].argmax()]
            if competing_seeds[scores[competing_seeds, best_doc].argmax()] == seed:
                assert seed_chunks.doc_id.iloc[0] == best_doc
                mutual_matches += 1
    assert mutual_matches >= 10

    sequential_chunks = pack_documents(
        docs_df, encoder, PackingConfig(shard_bytes=400_000)
    ).toPandas()
    total_relevance = [
        (result.relevance * result.length).sum()
        for result in (chunks, sequential_chunks)
    ]
    assert total_relevance[0] > 0.95 * total_relevance[1]


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_words_colliding_in_low_32_hash_bits_do_not_match(table, encoder):
    words = pd.Series([f"word{i}" for i in range(400_000)])
    low_bits = pd.Series(hash_words(list(words))[1].astype(np.uint32))
    word_a, word_b = words[low_bits == low_bits[low_bits.duplicated()].iloc[0]]
    chunks = pack_documents(
        table(enumerate([word_a, word_b, word_a]), DOCS_SCHEMA), encoder
    ).toPandas()
    relevance = chunks.set_index("doc_id").relevance.dropna().to_dict()
    assert relevance == pytest.approx({2: math.log(4 / 2.5)}, rel=1e-4)


def test_sequences_group_documents_by_topic(table, encoder):
    topics = [TextGenerator(seed, vocabulary=15) for seed in range(20)]
    docs_df = table(
        [(index, topics[index % 20].line(30)) for index in range(600)], DOCS_SCHEMA
    )
    config = PackingConfig(window=512, shard_bytes=60_000)
    packed_df = pack_documents(docs_df, encoder, config)
    chunks = packed_df.toPandas()
    assert_packed_without_gaps(chunks, 512)
    assert (chunks.sequence_id // 2**32).nunique() == 4
    assert (chunks.doc_id % 20).groupby(chunks.sequence_id).nunique().mean() < 1.7
    assert chunks.relevance.notna().sum() > 450
    assert_same_rows(pack_documents(docs_df.repartition(7), encoder, config), packed_df)


@pytest.mark.parametrize("scope_bytes", [None, 120_000])
def test_large_duplicate_group_is_packed_without_skew_in_few_rounds(
    spark, encoder, scope_bytes
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'same text', '') AS text"
    )
    config = PackingConfig(
        16, shard_bytes=36_000, index_postings=10_000, scope_bytes=scope_bytes
    )
    chunks = pack_documents(docs_df, encoder, config).toPandas()
    assert_packed_without_gaps(chunks, 16)
    assert chunks.doc_id.nunique() == 3000 and 2 <= chunks.turn.max() <= 7
    assert (chunks.sequence_id // 2**32).value_counts().max() < 700


def test_edge_case_rows_round_trip_through_sequences(
    odd_docs, no_docs, encoder, ids_of
):
    packed_df = pack_documents(odd_docs, encoder, PackingConfig(window=1000))
    chunks = packed_df.toPandas()
    sequences = assemble_sequences(packed_df).toPandas()
    assert_packed_without_gaps(chunks, 1000)
    ids_by_sequence, documents = sequences.set_index("sequence_id").ids, []
    for chunk in chunks.fillna({"doc_id": 0}).sort_values("start").itertuples():
        doc_key = (chunk.doc_id, chunk.doc_tokens)
        documents += [] if chunk.start else [(doc_key, [])]
        token_ids = next(
            ids for key, ids in documents if key == doc_key and len(ids) == chunk.start
        )
        sequence = np.frombuffer(ids_by_sequence[chunk.sequence_id], "<u4")
        token_ids += sequence[chunk.offset :][: chunk.length].tolist()
    assert sorted(ids for _, ids in documents) == sorted(
        ids_of(text) for _, text in make_edge_case_rows()
    )
    assert pack_documents(no_docs, encoder).dtypes == packed_df.dtypes
    assert pack_documents(no_docs, encoder).isEmpty()
    assert pack_documents(odd_docs.where("text IS NULL"), encoder).count() == 2
