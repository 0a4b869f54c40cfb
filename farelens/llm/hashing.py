"""Vectorised hashing of words and arbitrary spans over a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from farelens.llm.arrays import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WORD = re.compile(r"[^\W_]+")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Computes the polynomial hash of any span of a symbol sequence in constant time per span."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self.powers = np.full(self._size + 1, BASE, dtype=np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self._sums = np.zeros(self._size + 1, dtype=np.uint64)
        np.multiply(symbols, self.powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._undo_last_power = np.uint64(pow(BASE, -self._size, 2**64))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the sum of `symbols[start + i] * BASE**i` over each span, modulo 2**64."""
        shifted = (self._sums[stops] - self._sums[starts]) * self.powers[
            self._size - starts
        ]
        return shifted * self._undo_last_power


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def tokenise_words(text: str) -> list[str]:
    """Split a text into lowercase words, defined as runs of letters and digits."""
    return _WORD.findall(text.lower())


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a hash of each word, as split by `tokenise_words`."""
    return _hash_tokens([text.lower() for text in texts], np.strings.isalnum)


def hash_fields(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a hash of each field, as split by `str.split`."""
    return _hash_tokens(texts, lambda characters: ~np.strings.isspace(characters))


def _hash_tokens(
    texts: Sequence[str], is_token_char: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    char_codes = code_points(f" {' '.join(texts)} ")
    alphabet = np.arange(char_codes.max() + 1, dtype="<u4").view("<U1")
    in_token = is_token_char(alphabet).take(char_codes)
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return offsets, mix(SpanHasher(char_codes)(starts, stops))
