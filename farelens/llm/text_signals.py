"""Exact word, symbol and repetition counts for rule-based text quality filters."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from farelens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, to_blobs
from farelens.llm.frames import make_text_udf
from farelens.names import ColumnOrName

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_sentence_ends": "words that end in . ! or ?",
    "n_letters": "ASCII letters, and all code points beyond ASCII",
    "n_capitals": "characters from A to Z",
    "n_digits": "characters from 0 to 9",
}


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _byte_mask(string.whitespace)
_ENDS_SENTENCE = _byte_mask(".!?")
# In UTF-8, bytes >= 0xC0 start a non-ASCII code point, and 0x80 to 0xBF are continuation bytes.
_IS_MULTIBYTE_START = np.arange(256) >= 0xC0
_SIGNAL_BYTE_MASKS = {
    "word_chars": (np.arange(256) < 0x80) & ~_IS_SPACE | _IS_MULTIBYTE_START,
    "n_symbols": _byte_mask("#*$%&|<>"),
    "n_letters": _byte_mask(string.ascii_letters) | _IS_MULTIBYTE_START,
    "n_capitals": _byte_mask(string.ascii_uppercase),
    "n_digits": _byte_mask(string.digits),
}


def text_signals(text: ColumnOrName) -> Column:
    """Compute a struct of `SIGNALS` over the full text. Lines split on LF; null counts as empty."""
    return make_text_udf(_count, ", ".join(f"{name} BIGINT" for name in SIGNALS))(text)


def _count(texts: Sequence[str]) -> pa.Array:
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    byte_counts = np.bincount(
        offsets_to_segment_ids(offsets) * 256 + data[:-1], minlength=256 * len(texts)
    )
    counts = {
        name: byte_counts.reshape(-1, 256) @ mask
        for name, mask in _SIGNAL_BYTE_MASKS.items()
    }

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    in_word = ~_IS_SPACE.take(data)
    starts, stops = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    word_codes = _encode_pairs(
        text_ids, _codes(to_blobs(lengths_to_offsets(stops - starts), data[in_word]))
    )
    counts["n_words"] = count_per_text(text_ids)
    counts["n_distinct_words"] = count_per_text(
        text_ids[_is_first_occurrence(word_codes)]
    )
    counts["n_sentence_ends"] = count_per_text(
        text_ids[_ENDS_SENTENCE.take(data[stops - 1])]
    )
    counts["n_repeat_words"] = count_per_text(text_ids[_in_repeated_ngram(word_codes)])
    counts["n_top_word"] = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(counts["n_top_word"], text_ids, np.bincount(word_codes)[word_codes])

    newlines = np.flatnonzero(data == ord("\n"))
    has_words = np.diff(np.searchsorted(starts, newlines)) > 0
    text_ids = offsets_to_segment_ids(np.searchsorted(newlines, offsets))[has_words]
    line_codes = _encode_pairs(text_ids, _codes(to_blobs(newlines, data))[has_words])
    counts["n_lines"], counts["n_dup_lines"] = count_per_text(text_ids), count_per_text(
        text_ids[~_is_first_occurrence(line_codes)]
    )
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], list(SIGNALS))


def _codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first occurrence."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of codes, as `_codes` does for single values."""
    return _codes(pa.array(first * (second.max(initial=0) + 1) + second))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_ngram(word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Codes are per text, so cross-text trigrams never repeat."""
    trigrams = _encode_pairs(
        _encode_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeated_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), dtype=bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
