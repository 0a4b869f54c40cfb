"""Tokenizers loaded from vocabulary files that can be serialized to executors."""

from __future__ import annotations

import base64
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from farelens.llm.arrays import lengths_to_offsets
from farelens.llm.word_cache import WordCache

# Pre-tokenization pattern for GPT-2 style byte-level BPE vocabularies.
_BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"
# The pattern above splits before the last character of a whitespace run, but overflows the regex
# stack on very long runs. Pre-splitting long texts at that position gives the same pieces.
_LONG_WHITESPACE_END = re.compile(r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])(?<=\s{100})")
_LONG_TEXT_CHARS = 100_000


class Encoder(ABC):
    """Encodes texts as token ids without adding special tokens.

    The vocabulary content is serialized with the encoder, so executors do not need the file.
    """

    def __init__(self, name: str, content: bytes):
        self._content = content
        self.version = f"{name}@{sha256(content).hexdigest()[:8]}"

    def __getstate__(self) -> dict:
        return {"_content": self._content, "version": self.version}

    @property
    @abstractmethod
    def size(self) -> int:
        """Vocabulary size, defined as the largest token id plus one."""

    @abstractmethod
    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]: ...

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat uint32 array of token ids."""
        id_lists = self._id_lists(texts)
        return lengths_to_offsets([len(ids) for ids in id_lists]), np.fromiter(
            chain(*id_lists), np.uint32
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(texts)[0])


def load_encoder(file: str, folder: str | None = None) -> Encoder:
    """Load a `.json` (tokenizers), `.tiktoken` or `.model` (SentencePiece) vocabulary.

    A relative `file` is resolved against `folder`, which defaults to the `TOKENIZER_DIR`
    environment variable.
    """
    path = Path(file)
    if not path.is_absolute():
        path = Path(folder or os.environ["TOKENIZER_DIR"], path)
    encoder_types = {
        ".json": _HuggingFaceEncoder,
        ".tiktoken": _TiktokenEncoder,
        ".model": _SentencePieceEncoder,
    }
    if path.suffix not in encoder_types:
        raise ValueError(
            f"a vocabulary file ends in one of {', '.join(encoder_types)}; got {path.name}"
        )
    return encoder_types[path.suffix](path.stem, path.read_bytes())


class _TiktokenEncoder(Encoder):
    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        rows = map(bytes.split, self._content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        return tiktoken.Encoding(
            self.version,
            pat_str=_BYTE_BPE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @property
    def size(self) -> int:
        return self._encoding.n_vocab

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._ids(text) for text in texts]

    def _ids(self, text: str) -> list[int]:
        if len(text) < _LONG_TEXT_CHARS:
            return self._encoding.encode_ordinary(text)
        return list(
            chain(
                *map(self._encoding.encode_ordinary, _LONG_WHITESPACE_END.split(text))
            )
        )


class _SentencePieceEncoder(Encoder):
    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @property
    def size(self) -> int:
        return self._processor.vocab_size()

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [self._processor.encode(text) for text in texts]


class _HuggingFaceEncoder(Encoder):
    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache | None:
        return WordCache.if_exact(self._tokenizer)

    @property
    def size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def _id_lists(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._words.encode(texts) if self._words else super().encode(texts)
