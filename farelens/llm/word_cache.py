"""Word-level token ID cache for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from farelens.llm.arrays import from_blobs, lengths_to_offsets, to_blobs
from farelens.llm.hashing import SpanHasher

# Each Python worker clears its cache once it exceeds this size.
CACHE_BYTES = 64 * 2**20

_LETTERS = [letter for letter in map(chr, range(256)) if letter.isalpha()]
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?]'))
_PROBE_TEXT = (
    "It's 12.5 km,  ISN'T it?\nÉté,\tl'été... e.g. (a, b). 東京 x.y, Z. Größe!'s"
)


class WordCache:
    """Cache of token IDs by word, stored in Arrow arrays for batch lookups."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling = _normalised_letter_map(tokenizer)
        self._is_plain = re.compile(
            f"[a{''.join(map(chr, self._spelling))}]+"
        ).fullmatch
        self._forget()

    @classmethod
    def if_exact(cls, tokenizer: tokenizers.Tokenizer) -> WordCache | None:
        """Return a cache for the tokenizer, or None if it cannot be cached by word.

        The model must use an end-of-word suffix, and the cache must reproduce the tokenizer's
        output on a probe text.
        """
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
            return None
        cache = cls(tokenizer)
        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        return cache if cache.encode([_PROBE_TEXT])[1].tolist() == expected else None

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return per-text offsets and a flat uint32 array of token IDs."""
        cached_arrays = (self._words, self._ids, self._hashes, self._rows)
        if sum(array.nbytes for array in cached_arrays) > CACHE_BYTES:
            self._forget()
        first_word_indices, words = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_ids = self._look_up(dict_encoded.dictionary)
        offsets, ids = from_blobs(distinct_ids.take(dict_encoded.indices), np.uint32)
        return offsets[first_word_indices], ids

    def _forget(self) -> None:
        """Clear the cache, leaving an empty max-hash sentinel that keeps searches in bounds."""
        self._words = self._ids = pa.array([b""])
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, tokenizing and caching any misses.

        Words are located by hash, then compared in full to guard against collisions.
        """
        offsets, data = from_blobs(words, np.uint8)
        hashes = SpanHasher(data)(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )[order]

        misses = order[is_miss]
        positions = positions[is_miss]
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        id_lists = list(
            map(self._word_ids, new_words.cast(pa.string()).to_numpy(False))
        )
        ids = to_blobs(
            lengths_to_offsets(list(map(len, id_lists))),
            np.fromiter(chain(*id_lists), np.uint32),
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        return self._ids.take(rows)

    def _word_ids(self, word: str) -> list[int]:
        """Tokenize one word. Plain-letter words run only the BPE merges, at a quarter of the cost."""
        word = word.lstrip(" ")
        if self._is_plain(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _normalised_letter_map(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Map each letter that does not split a word to its normalised, pre-tokenized form."""
    letter_map = {}
    for letter in _LETTERS:
        normalised = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (pre_token, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        if not rest:
            letter_map[ord(letter)] = pre_token[1:-1]
    return letter_map


def _split_words(texts: Sequence[str]) -> tuple[np.ndarray, pa.Array]:
    """Split the texts and return the index of each text's first word, and all words as UTF-8.

    A word starts at a space, a line feed, or punctuation that follows a Latin letter.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded]).replace(b"\n", b" "), np.uint8)
    punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(data))
    # Setting bit 5 of a letter's last byte lowercases it. Letters à to ÿ have lead byte 0xC3.
    lower = data[punct_indices - 1] | 0x20
    lead_byte = data[punct_indices - 2]
    after_letter = (lower >= ord("a")) & (lower <= ord("z")) | (lead_byte == 0xC3) & (
        lower != 0xB7
    )
    is_word_start = data == ord(" ")
    is_word_start[punct_indices[after_letter]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
    first_word_indices = np.searchsorted(
        word_offsets, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return first_word_indices, to_blobs(word_offsets, data)
