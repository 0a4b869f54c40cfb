"""Tests for locally consistent parsing and the document fingerprints built on it."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    parse,
    phrase_signatures,
)
from farelens.llm.queries import version_similarity
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator
from tests.support.compare import assert_same_rows


def find_phrase_boundaries_naive(symbols: list[int]) -> list[int]:
    """Find phrase starts by non-vectorized deterministic coin tossing. Adjacent symbols must differ."""
    labels = symbols
    for _ in range(4):
        bit_positions = [
            0,
            *(((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)),
        ]
        labels = [
            2 * bit + (label >> bit & 1) for bit, label in zip(bit_positions, labels)
        ]
    assert max(labels) < 6
    interior_indices = range(2, len(labels) - 1)
    return [
        0,
        *(i for i in interior_indices if labels[i - 1] < labels[i] > labels[i + 1]),
    ]


@settings(derandomize=True, deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("ab\x00é\U0001f600", max_size=120), max_size=4))
def test_levels_partition_each_text_and_signatures_identify_phrases(texts):
    phrase_by_signature, last_levels = {}, {}
    for level in parse(texts):
        for text_index in set(level.text.tolist()):
            text_level = last_levels[text_index] = level.take(level.text == text_index)
            assert [*text_level.start, len(texts[text_index])] == [0, *text_level.stop]
            for signature, start, stop in zip(
                text_level.name, text_level.start, text_level.stop
            ):
                phrase = texts[text_index][start:stop]
                assert phrase_by_signature.setdefault(signature, phrase) == phrase
    for text_index, text in enumerate(texts):
        if text:
            assert (
                last_levels[text_index].name.tolist()
                == list(parse([text]))[-1].name.tolist()
            )
            assert len(last_levels[text_index].name) == 1


def test_phrase_boundaries_match_naive_coin_tossing():
    text = "".join(map(chr, np.random.default_rng(1).permutation(np.arange(300, 3000))))
    for child_level, parent_level in pairwise(parse([text])):
        symbols = child_level.merged(
            np.ones(len(child_level.name), dtype=bool)
        ).name.tolist()
        assert (
            parent_level.start.tolist()
            == child_level.start[find_phrase_boundaries_naive(symbols)].tolist()
        )


def test_interior_phrases_are_shift_invariant(table):
    generator = TextGenerator(1)
    passage = generator.text(60)
    prefixes = ["", "x", "xy", generator.text(7)]
    docs_df = table(
        [
            (i, prefix + passage + generator.text(i))
            for i, prefix in enumerate(prefixes)
        ],
        DOCS_SCHEMA,
    )
    phrases = phrase_signatures(docs_df, min_width=1).where("level <= 3").toPandas()
    phrases["start"] -= phrases.doc_id.map(lambda doc_id: len(prefixes[doc_id]))
    interior_phrases = phrases[phrases.start.between(300, len(passage) - 300)]
    assert len(interior_phrases) > 1000
    assert set(
        interior_phrases.groupby(["level", "start", "width", "signature"]).size()
    ) == {4}


def test_similarity_reflects_text_overlap(table):
    generator = TextGenerator(2)
    text = generator.text(150)
    other_text = TextGenerator(3).text(150)
    midpoint = len(text) // 2
    head, tail = text[:midpoint], text[midpoint:]
    variants = [
        text,
        f"New start. {text}",
        tail + head,
        head + other_text[:midpoint],
        other_text,
    ]
    pairs_df = table(
        [(i, text, variant) for i, variant in enumerate(variants)],
        f"{DOCS_SCHEMA}, other STRING",
    )
    scores_df = pairs_df.orderBy("doc_id").select(
        fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    )
    identical, shifted, swapped, half_overlap, unrelated = (
        row[0] for row in scores_df.collect()
    )
    assert (
        identical == 1
        and min(shifted, swapped) > 0.9
        and 0.2 < half_overlap < 0.5
        and unrelated < 0.05
    )


def test_fingerprinting_handles_edge_case_rows(odd_docs, no_docs):
    fingerprinted_df = fingerprint_documents(odd_docs)
    assert fingerprinted_df.columns == odd_docs.columns
    rows = fingerprinted_df.withColumn(
        "self", fingerprint_similarity("fingerprint", "fingerprint")
    ).toPandas()
    texts = rows.text.fillna("")
    assert (
        len(set(zip(texts, rows.fingerprint)))
        == texts.nunique()
        == rows.fingerprint.nunique()
    )
    assert set(rows.fingerprint[texts == ""]) == {"0" * 528} and set(rows["self"]) == {
        1
    }
    assert (
        fingerprint_documents(no_docs).isEmpty()
        and phrase_signatures(no_docs).isEmpty()
    )
    assert phrase_signatures(odd_docs).where("doc_id IN (1, 2, 3)").isEmpty()


def test_similarity_approximates_exact_phrase_jaccard(table):
    def extract_phrases(text: str) -> set[tuple[int, str]]:
        """Return (level, substring) pairs, independent of the signatures a fingerprint uses."""
        return {
            (level_index, text[start:stop])
            for level_index, level in enumerate(parse([text]))
            for start, stop in zip(level.start, level.stop)
            if stop - start >= 8
        }

    generator, rows = TextGenerator(7), []
    for doc_id in range(60):
        text, other_text = generator.text(40), generator.text(40)
        edited_text = (
            text[: len(text) * doc_id // 59] + other_text[: 50 * (59 - doc_id)]
        )
        rows.append((doc_id, text, edited_text, other_text))
    versions_df = table(rows, f"{DOCS_SCHEMA}, edited STRING, next STRING")
    estimates = version_similarity(versions_df).orderBy("doc_id").toPandas()
    for column, position in [("near_edited", 2), ("near_next", 3)]:
        pairs = [
            (extract_phrases(row[1]), extract_phrases(row[position])) for row in rows
        ]
        jaccard = np.array(
            [len(left & right) / len(left | right) for left, right in pairs]
        )
        errors = estimates[column] - jaccard
        std_error = np.sqrt(jaccard * (1 - jaccard) / 128)
        assert (errors.abs() <= 4 * std_error + 1 / 128).all() and abs(
            errors.mean()
        ) < 0.015


def test_compare_versions_handles_edge_case_rows(odd_docs, no_docs):
    docs_df = odd_docs.selectExpr(
        "*", "text AS same", "NULL AS nothing", "1 AS near_same"
    )
    actual_df = compare_versions(docs_df, ["same", "nothing"])
    expected_df = fingerprint_documents(docs_df).selectExpr(
        "fingerprint", "fingerprint AS again", "1D", "double(coalesce(text, '') = '')"
    )
    columns = ["fingerprint", "same_fingerprint", "near_same", "near_nothing"]
    assert_same_rows(actual_df.select(columns), expected_df)
    assert compare_versions(no_docs, ["text"]).isEmpty()
