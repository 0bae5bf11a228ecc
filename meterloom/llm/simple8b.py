"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorised across blocks.

The low four bits of a 64-bit word are a selector that specifies how many equal-width values are
packed into the other 60 bits. Words never span blocks, so decoding can start at any block.

Large ids are escaped to avoid forcing neighbouring values into wide slots: the slot holds 0, and
the residual `id - ESCAPE_THRESHOLD` is appended to the block. Other ids are stored as `id + 1`.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
SELECTOR_BITS = 4

ESCAPE_THRESHOLD = 2**15 - 1


def encode(ids: np.ndarray, ids_per_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids in blocks of the given sizes, which must be non-zero.

    Returns the encoded words and the number of words per block.
    """
    is_escaped = ids >= ESCAPE_THRESHOLD
    escapes_per_block = np.add.reduceat(
        is_escaped, np.cumsum(ids_per_block) - ids_per_block, dtype=np.int64
    )
    is_slot = _slot_mask(ids_per_block, escapes_per_block)
    values = np.empty(len(is_slot), np.uint32)
    values[is_slot] = (ids + 1) * ~is_escaped
    values[~is_slot] = ids[is_escaped] - ESCAPE_THRESHOLD
    return pack(values, ids_per_block + escapes_per_block)


def decode(
    words: np.ndarray, words_per_block: np.ndarray, ids_per_block: np.ndarray
) -> np.ndarray:
    """Decode consecutive blocks into ids, given each block's word count and id count."""
    values, value_counts = unpack(words)
    values_per_block = np.add.reduceat(
        value_counts, np.cumsum(words_per_block) - words_per_block
    )
    is_slot = _slot_mask(ids_per_block, values_per_block - ids_per_block)
    slots = values[is_slot]
    ids = slots - 1
    ids[slots == 0] = values[~is_slot] + ESCAPE_THRESHOLD
    return ids


def pack(
    values: np.ndarray, values_per_block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into words, and return the words and the number of words per block."""
    block_ends = np.cumsum(values_per_block)
    best_selectors = _find_densest_selectors(values)
    selector_by_remaining = np.searchsorted(
        -VALUES_PER_WORD, -np.arange(VALUES_PER_WORD[0] + 1)
    )

    # Each word's start depends on the previous word, so vectorise across blocks.
    is_start = np.zeros(len(values), bool)
    position = block_ends - values_per_block
    end = block_ends
    while len(position):
        selector = np.maximum(
            best_selectors[position],
            selector_by_remaining.take(end - position, mode="clip"),
        )
        is_start[position], best_selectors[position] = True, selector
        position = position + VALUES_PER_WORD[selector]
        is_active = position < end
        position = position[is_active]
        end = end[is_active]

    starts = np.flatnonzero(is_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64)
    for selector, word_idx in _group_by_selector(selectors):
        group_starts = starts[word_idx]
        packed = words[word_idx]
        for slot, shift in _slot_offsets(selector):
            packed |= values[slot:].take(group_starts).astype(np.uint64) << shift
        words[word_idx] = packed
    return words, np.diff(np.searchsorted(starts, block_ends), prepend=0)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the number of values in each word."""
    selectors = (words & 2**SELECTOR_BITS - 1).astype(np.uint8)
    counts = VALUES_PER_WORD.take(selectors)
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint32)
    for selector, word_idx in _group_by_selector(selectors):
        group_starts = starts[word_idx]
        packed = words[word_idx]
        for slot, shift in _slot_offsets(selector):
            values[slot:][group_starts] = (packed >> shift) & 2 ** BIT_WIDTHS[
                selector
            ] - 1
    return values, counts


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    bits_used, window_size = values, 1
    for count, width in zip(VALUES_PER_WORD[-2::-1].tolist(), BIT_WIDTHS[-2::-1]):
        step, window_size = count - window_size, count
        bits_used = bits_used[:-step] | bits_used[step:]
        fits = bits_used < 2**width
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-run selectors, which have no payload."""
    unique_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (s, np.flatnonzero(selectors == s)) for s in unique_selectors if BIT_WIDTHS[s]
    ]


def _slot_offsets(selector: int) -> list[tuple[int, int]]:
    return [
        (slot, SELECTOR_BITS + slot * BIT_WIDTHS[selector])
        for slot in range(VALUES_PER_WORD[selector])
    ]


def _slot_mask(ids_per_block: np.ndarray, escapes_per_block: np.ndarray) -> np.ndarray:
    """Return a mask that is True for id slots and False for the residuals of escaped ids."""
    lengths = np.column_stack([ids_per_block, escapes_per_block]).ravel()
    return np.repeat(np.tile([True, False], len(ids_per_block)), lengths)
