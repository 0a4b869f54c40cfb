"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from string import ascii_lowercase

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key _key Place gone lines line score predicted clauses label weight hash words size host path
    rule verdict fingerprint component shard ids item_id state tokens n_chars a.b
""".split()


class TextGenerator(random.Random):
    """Generates synthetic sentences from a random vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, vocabulary: int = 2000):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(ascii_lowercase, k=self.randint(5, 9)))
            for _ in range(vocabulary)
        ]

    def words(self, num_words: int) -> list[str]:
        vocab_size = len(self.vocabulary)
        return [
            self.vocabulary[int(vocab_size ** self.random()) - 1]
            for _ in range(num_words)
        ]

    def line(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def text(self, num_sentences: int) -> str:
        sentences = (
            f"{self.line(self.randint(6, 14)).capitalize()}."
            for _ in range(num_sentences)
        )
        return "".join(
            sentence + self.choice("  \n") for sentence in sentences
        ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Null ids and texts, empty, blank and very long texts, repeated rows and a repeated id."""
    generator = TextGenerator(99)
    duplicate_row_text = generator.text(3)
    shared_text = generator.text(4)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, generator.text(9000)),
        (5, "x" * 30_000),
        (6, duplicate_row_text),
        (6, duplicate_row_text),
        (7, shared_text),
        (8, shared_text),
        (8, generator.text(2)),
        (
            -(2**63),
            "İstanbul ΟΔΟΣ 東京 \U0001f600\x00 e\u0301\r\nnext\u00a0line\u2028end",
        ),
        (None, generator.text(2)),
        (None, None),
    ]
