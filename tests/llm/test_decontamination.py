"""Test containment search against a brute-force comparison of all document-item pairs."""

import functools
import unicodedata

import pyarrow.parquet as pq
import pytest

from farelens.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    extract_shingles,
)
from farelens.llm.equivalent_sql import BENCHMARK_CONTAMINATION_SQL
from farelens.llm.queries import benchmark_contamination
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator, make_edge_case_rows
from tests.support import dense
from tests.support.compare import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@functools.cache
def pieces_of(character: str) -> str:
    """Normalize a character for whitespace tokenization.

    Non-alphanumeric characters become spaces. Characters from scripts written without spaces,
    detected by Unicode name, are padded so that each becomes its own token.
    """
    if not character.isalnum():
        return " "
    is_unspaced_script = unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA", "THAI")
    )
    return f" {character} " if is_unspaced_script else character


def compute_expected_leaks(docs, items, threshold: float = 0.8) -> list[tuple]:
    @functools.cache
    def tokenize(text: str) -> list[str]:
        return "".join(map(pieces_of, text.lower())).split()

    @functools.cache
    def get_ngrams(text: str, n: int) -> set[tuple]:
        return {
            tuple(tokenize(text)[i : i + n]) for i in range(len(tokenize(text)) - n + 1)
        }

    nonempty_items = [
        (item_id, text, min(len(tokenize(text)), 5))
        for item_id, text in items
        if tokenize(text)
    ]
    scored_pairs = [
        (
            doc_id,
            item_id,
            len(get_ngrams(item, n) & get_ngrams(text, n)) / len(get_ngrams(item, n)),
        )
        for doc_id, text in docs
        for item_id, item, n in nonempty_items
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def test_finds_short_and_unspaced_items_in_long_documents(spark, table, tmp_path):
    generator = TextGenerator(2)
    # These questions are synthetic test data.
    items = ["Ishmael", "Moby Dick", "the white whale", "Who wrote Moby Dick?"]
    items += ["日本で一番高い山は何ですか", "首都", "เมืองหลวงของประเทศไทยคืออะไร"]
    injected_texts = [
        *items,
        "white the whale",
        "Who wrote Ishmaels",
        "日本で一番長い川は何ですか",
        "Moby",
    ]
    docs = [
        f"{generator.text(200)}次の問題です{item}答えは{generator.text(200)}"
        for item in injected_texts
    ]
    docs = list(enumerate(docs + injected_texts))
    items = list(enumerate(items))
    expected = compute_expected_leaks(docs, items)
    assert {leak[:2] for leak in expected if leak[0] < 11} == {
        (3, 1),
        *zip(range(7), range(7)),
    }
    assert_same_rows(
        find_leaks(table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA)), expected
    )

    pq.write_table(table(docs, DOCS_SCHEMA).toArrow(), tmp_path / "documents.parquet")
    pq.write_table(table(items, ITEMS_SCHEMA).toArrow(), tmp_path / "benchmark.parquet")
    flagged_df = benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(flagged_df, BENCHMARK_CONTAMINATION_SQL, str(tmp_path))


def test_shingles_ignore_case_and_punctuation():
    assert extract_shingles("A, b—C d\ne_f", 5) == {tuple("abcde"), tuple("bcdef")}
    assert extract_shingles("a b", 5) == {("a", "b")} and not extract_shingles("?!", 5)


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(0.5, block_bytes=9000)]
)
def test_finds_full_partial_and_split_items_of_varying_length(
    table, many_tasks, search
):
    generator = TextGenerator(1)
    items = [
        generator.words(size)
        for size in [2, 5, 6, 7, 9, 14, 20, 21, 37, 70, 150, 700] * 2
    ]

    def make_document(index: int) -> str:
        item = generator.choice(items)
        split_index = generator.randint(len(item) // 2, len(item))
        parts = generator.choice(
            [[item], [item[:split_index]], [item[split_index:], item[:split_index]], []]
        )
        num_filler_words = generator.choice([0, 30, 3000 if index % 10 == 0 else 5])
        return "\n".join(
            f"{generator.line(num_filler_words)} {', '.join(part).upper()}"
            for part in parts
        )

    docs = [(index, make_document(index)) for index in range(400)]
    benchmark = [
        (index, " ".join(item)) for index, item in enumerate([*items, items[8]])
    ]
    expected = compute_expected_leaks(docs, benchmark, search.threshold)
    assert (
        len(expected) > 100
        and min(containment for *_, containment in expected) < search.threshold + 0.02
    )
    assert_same_rows(
        find_leaks(table(docs, DOCS_SCHEMA), table(benchmark, ITEMS_SCHEMA), search),
        expected,
    )


def test_sample_documents_match_reference(spark, datasets):
    docs, items = (
        dense.load(datasets["medium"], name) for name in ("documents", "benchmark")
    )
    expected = compute_expected_leaks(
        zip(docs.doc_id, docs.text), zip(items.item_id, items.text)
    )
    flags = benchmark_contamination(spark, datasets["medium"]).toPandas()
    assert expected and len(flags) == len(docs)
    actual = flags[flags.contaminated].explode("item_ids")
    assert_same_rows(actual[["doc_id", "item_ids"]], [leak[:2] for leak in expected])


def test_handles_edge_cases_in_documents_and_benchmark(table, odd_docs, no_docs):
    texts = [text for _, text in make_edge_case_rows()]
    long_text_suffix = " ".join(texts[3].split()[-20:])
    items = [(1, long_text_suffix), (2, texts[5]), (2, texts[5]), (None, texts[11])]
    benchmark_df = table([*items, (4, None), (5, ""), (6, "?")], ITEMS_SCHEMA)
    flagged_df = flag_contamination(odd_docs, benchmark_df)
    expected_leaks = [
        (4, True, 1.0, [1]),
        (6, True, 1.0, [2]),
        (6, True, 1.0, [2]),
        (None, True, 1.0, []),
    ]
    clean_rows = [
        row
        for index, row in enumerate(make_edge_case_rows())
        if index not in (3, 5, 6, 11)
    ]
    assert_same_rows(
        flagged_df,
        expected_leaks + [(doc_id, False, 0.0, []) for doc_id, _ in clean_rows],
    )

    decontaminated_df = drop_contaminated(odd_docs, benchmark_df)
    assert decontaminated_df.columns == odd_docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(odd_docs, table([], ITEMS_SCHEMA)).count() == len(texts)
    assert flag_contamination(no_docs, benchmark_df).isEmpty()
