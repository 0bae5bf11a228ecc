"""Encode texts as token ids with the `tokenizers` library, caching the ids of each distinct word.

Ids are passed between operators as binary values of little-endian unsigned 32-bit integers, which
`numpy.frombuffer(ids, ID_DTYPE)` reads without copying.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterloom.llm.hashing import iter_utf8_bytes

ID_DTYPE = np.dtype("<u4")

TEXTS_PER_BATCH = 1024
CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 64

# Latin, Greek and Cyrillic letters, whose normalisation does not depend on adjacent characters.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = '.,;:!?")*#$%&'

# Splitting off the most common punctuation first greatly reduces the number of distinct words.
PERIOD_AFTER_LETTER = re.compile(rb"\.(?<=[A-Za-z]\.)")
COMMA_AFTER_LETTER = re.compile(rb",(?<=[A-Za-z],)")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class DocumentEncoder:
    """Encodes full texts as `tokenizers` does, without adding special tokens, and appends `eos_id`.

    The encoder is as large as its vocabulary. Broadcast it so that each worker reuses its word
    cache across tasks.
    """

    def __init__(self, tokenizer_file: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pack_ids([eos_id])
        self._words = _WordCache.if_faithful(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, treating nulls as empty strings."""
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = iter_utf8_bytes(texts[start : start + TEXTS_PER_BATCH])
            if self._words is None:
                encoded = (
                    _encode(self._tokenizer, text.decode(errors="replace"))
                    for text in batch
                )
            else:
                encoded = self._words.encode(batch)
            yield from (ids + self._end for ids in encoded)


class _WordCache(dict):
    """Cache of token ids by word, for tokenizers that split on whitespace and discard it."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {}
        for letter in LETTERS:
            normalised = tokenizer.normalizer.normalize_str(letter)
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalised))
                == 1
            ):
                self._spelling[ord(letter)] = pre_tokens[0][0]
        letters = "".join(map(chr, self._spelling))
        self._plain_word = re.compile(f"([{letters}]+)([{re.escape(PUNCTUATION)}]*)")

    @classmethod
    def if_faithful(cls, tokenizer: Tokenizer) -> _WordCache | None:
        """Return a cache if its output matches the tokenizer's on a probe text, otherwise None.

        The probe covers every supported letter, punctuation mark and whitespace character.
        """
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return None
        cache = cls(tokenizer)
        words = [f"a{letter}s" for letter in LETTERS] + [
            f"Word{mark}" for mark in PUNCTUATION
        ]
        words += [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = (
            f"  {' '.join(words)} it's\n\n12\tof\r\nthe\x0bfew\x0c  left{PUNCTUATION} "
        )
        return (
            cache
            if cache.encode([probe.encode()]) == [_encode(tokenizer, probe)]
            else None
        )

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        spaced_texts = [
            COMMA_AFTER_LETTER.sub(b" ,", PERIOD_AFTER_LETTER.sub(b" .", t))
            for t in texts
        ]
        words = pc.ascii_split_whitespace(
            pa.array(spaced_texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, unique_words)), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def __missing__(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode("utf-8", "replace")
        match = self._plain_word.fullmatch(word)
        if not match:
            ids = _encode(self._tokenizer, word)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            # A run of letters is a single pre-token, so pass it directly to the tokenizer's model.
            tokens = self._model.tokenize(word.translate(self._spelling))
            ids = pack_ids([token.id for token in tokens])
        if len(self) >= CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the most recently added half.
            for _ in range(len(self) // 2):
                self.popitem()
        if len(word_bytes) <= MAX_CACHED_WORD_LENGTH:
            self[word_bytes] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
