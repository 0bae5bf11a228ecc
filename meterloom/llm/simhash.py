"""Sliding-window SimHash fingerprints and an index for Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np

# Bit width of each block of a 64-bit fingerprint.
BLOCK_BITS = (21, 21, 22)


def iter_window_fingerprints(
    hashes: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the fingerprints of all sliding windows over the feature hashes.

    A fingerprint is the bitwise majority of its window's hashes. The 64 bit counters are packed
    into lanes of machine words, and a window's counts are the difference of two prefix sums.
    Carries between counters cancel in that difference, provided each count fits in its lane.
    """
    window_sizes = list(window_sizes)
    lane_dtype = np.min_scalar_type(max(window_sizes))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
    lanes = (
        bits.astype(lane_dtype, copy=False)
        .view(np.uint64)
        .reshape(len(hashes), 8 * lane_dtype.itemsize)
    )
    prefix_sums = np.zeros((len(hashes) + 1, lanes.shape[1]), np.uint64)
    np.cumsum(lanes, axis=0, out=prefix_sums[1:])
    for size in window_sizes:
        counts = (prefix_sums[size:] - prefix_sums[:-size]).ravel().view(lane_dtype)
        yield np.packbits(counts > size // 2, bitorder="little").view("<u8")


class HammingIndex:
    """Multi-index hashing for Hamming distance search (Norouzi et al., CVPR 2012).

    Finds every indexed fingerprint within `radius` bits of a query. Such a pair differs by at most
    `radius // 3` bits in at least one of its three blocks. Each block is indexed under all values
    within that distance, so a search takes three lookups. The lookups also find many, but not all,
    fingerprints slightly outside the radius; these are returned if they are within `reach`.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, reach: int = 0) -> None:
        self._fingerprints = fingerprints
        self._reach = max(radius, reach)
        neighbour_keys = [
            key_offset
            + (block[:, None] ^ _bit_flip_masks(width, radius // len(BLOCK_BITS)))
            for key_offset, width, block in _split_into_blocks(fingerprints)
        ]
        fingerprint_idx = np.arange(len(fingerprints))[:, None]
        keys = np.hstack(neighbour_keys)
        self._in_use = np.zeros(sum(2**width for width in BLOCK_BITS), bool)
        self._in_use[keys] = True
        self._entries = np.sort(keys << 32 | fingerprint_idx, axis=None)

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        flip_counts = range(radius // len(BLOCK_BITS) + 1)
        return sum(comb(width, count) for width in BLOCK_BITS for count in flip_counts)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of matching pairs, possibly with duplicates."""
        pairs = []
        for key_offset, _, block in _split_into_blocks(queries):
            hits = np.flatnonzero(self._in_use[key_offset:].take(block))
            keys = key_offset + block[hits]
            starts, ends = (
                self._entries.searchsorted(key << 32) for key in (keys, keys + 1)
            )
            sizes = ends - starts
            entry_idx = np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
            query_idx = np.repeat(hits, sizes)
            candidate_idx = self._entries[entry_idx] & 2**32 - 1
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
                <= self._reach
            )
            pairs.append(np.stack([query_idx[is_match], candidate_idx[is_match]]))
        return tuple(np.hstack(pairs))


def _split_into_blocks(
    fingerprints: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each block's key offset, bit width and per-fingerprint values."""
    key_offset = 0
    remaining_bits = fingerprints.view(np.int64)
    for width in BLOCK_BITS:
        yield key_offset, width, remaining_bits & 2**width - 1
        key_offset = key_offset + 2**width
        remaining_bits = remaining_bits >> width


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    single_bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(masks)
            for n in range(max_flips + 1)
            for masks in combinations(single_bit_masks, n)
        ]
    )
