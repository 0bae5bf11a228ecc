"""Shingle sets, circulant MinHash signatures, and exact Jaccard comparison within a block."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterloom.llm.hashing import hash_ngrams, hash_words, mix64

# Batch sizes for shingle lookups and matrix multiplication, which bound memory use per task.
SHINGLES_PER_BATCH = 1024
COLUMNS_PER_BATCH = 8192


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Two sets match if their Jaccard similarity is at least `percent`%.

    A pair with similarity s shares no band with probability (1 - s**band_rows)**bands: 2.5e-7 at
    the default threshold. `block_documents` and `block_shingles` control the size of the blocks
    that a task compares at a time, and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4
    universe_bits: int = 21
    seed: int = 1
    block_documents: int = 128
    block_shingles: int = 500_000


def compute_shingle_set(utf8: bytes, settings: MinHashSettings) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text shorter than the shingle size yields one shingle, and a text without words yields none.
    """
    word_hashes = hash_words(utf8.lower())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(
        hash_ngrams(word_hashes, min(len(word_hashes), settings.shingle_words))
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class CirculantMinHash:
    """C-MinHash (Li and Li, ICML 2022), which derives a full signature from two permutations.

    The first permutation removes any structure in the sets. Coordinate k is the minimum under the
    second, circularly shifted by k, so a shingle's values for all coordinates are contiguous.
    The permutations are generated from the seed, lazily on first use.
    """

    def __init__(self, settings: MinHashSettings) -> None:
        self._settings = settings
        self._first = self._shifts = None

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        if self._first is None:
            self._first, second = self.permutations()
            num_hashes = self._settings.bands * self._settings.band_rows
            wrapped = np.resize(second, len(second) + num_hashes - 1)
            self._shifts = sliding_window_view(wrapped, num_hashes)
        indices = self._first.take(shingles.view(np.int64) & len(self._first) - 1)
        starts = range(0, len(indices), SHINGLES_PER_BATCH)
        minima = [
            self._shifts[indices[i : i + SHINGLES_PER_BATCH]].min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit LSH key per band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        rows = self._settings.band_rows
        band_hashes = hash_ngrams(self.signature(shingles).astype(np.uint64), rows)[
            ::rows
        ]
        return mix64(band_hashes + np.arange(len(band_hashes), dtype=np.uint64)).view(
            np.int64
        )

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self._settings.seed)
        universe = np.arange(2**self._settings.universe_bits, dtype=np.int32)
        return rng.permutation(universe), rng.permutation(universe)


def find_component_roots(
    nodes: np.ndarray, shingle_sets: list[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """For each set in a block, return the minimum node id in its connected component."""
    intersections = _count_intersections(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    while True:
        min_nodes = np.where(adjacency, nodes, nodes[:, None]).min(axis=1)
        if np.array_equal(min_nodes, nodes):
            return min_nodes
        nodes = min_nodes


def select_prefix_shingles(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    min_candidate_size: int,
    threshold_pct: int,
) -> np.ndarray:
    """Return a prefix of the rarest shingles, long enough to overlap any matching set's prefix.

    This is the prefix filter used in exact similarity joins. It holds for any global ordering of
    the shingles, so errors in the hashed `frequencies` cost time but never cause a missed match.
    """
    size = len(shingles)
    min_match_size = max(min_candidate_size, threshold_pct * size // 100)
    min_overlap = math.ceil(
        Fraction(threshold_pct * (size + min_match_size), 100 + threshold_pct)
    )
    order = frequencies[(shingles % len(frequencies)).astype(np.intp)].argsort(
        kind="stable"
    )
    return shingles[order[: size - min_overlap + 1]].view(np.int64)


def _count_intersections(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as an incidence matrix product."""
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort(kind="stable")
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(s) for s in shingle_sets]
    )[order]
    is_first = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_indices = set_indices[is_shared]
    columns = is_first[:-1][is_shared].cumsum() - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    width = columns[-1] + 1 if len(columns) else 0
    for start in range(0, width, COLUMNS_PER_BATCH):
        batch_slice = slice(*columns.searchsorted([start, start + COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(shingle_sets), min(COLUMNS_PER_BATCH, width - start)), np.float32
        )
        incidence[set_indices[batch_slice], columns[batch_slice] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
