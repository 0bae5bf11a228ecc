"""64-bit hashes of words and word n-grams that are stable across processes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text's UTF-8 bytes without decoding them. Nulls become empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def hash_words(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return one hash per word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per window of `n` consecutive hashes, or an empty array if fewer than `n`."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = combined * GOLDEN_RATIO + hashes[offset : offset + count]
    return mix64(combined)
