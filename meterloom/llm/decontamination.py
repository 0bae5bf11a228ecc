"""Detection of verbatim or lightly edited benchmark items in documents.

A window of about an item's size slides over every document, one word at a time. Its SimHash is
looked up in an index that returns all item fingerprints within a Hamming radius. Each candidate is
then verified exactly: a span of the item's length must contain enough of the item's shingles,
weighted by their IDF in the benchmark so that shared instructions are down-weighted.

Matching ignores case, punctuation, whitespace and Unicode compatibility forms. Documents are never
shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from meterloom.execution import materialize
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.hashing import hash_ngrams, hash_words, iter_utf8_bytes
from meterloom.llm.sharing import broadcast, limit_arrow_batch_size
from meterloom.llm.simhash import HammingIndex, iter_window_fingerprints
from meterloom.operators.joins import join_groups

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)

# In scripts without spaces each character is a word. Non-ASCII punctuation and symbols split words.
NON_ASCII_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
ASCII_SEPARATORS = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)

# Process texts and windows in batches small enough to keep the counters in the CPU cache.
TEXTS_PER_BATCH = 256
WINDOWS_PER_BATCH = 8192


@dataclass(frozen=True)
class MatchSettings:
    """Settings for candidate generation and verification.

    Every window within `radius` bits of an item is a candidate, as is any within `reach` bits that
    the same lookups return. `similarity` is the threshold for accepting a candidate.

    Window sizes grow by a factor of `size_step`, and an item uses the largest that does not exceed
    its length; 1 gives every item its exact size, but each distinct size adds cost. One index holds
    about `index_entries` 8-byte entries, which bounds the data collected and broadcast. A larger
    benchmark is searched in several passes, with the same result; a smaller radius needs far fewer
    entries.
    """

    shingle_words: int = 2
    similarity: float = 0.75
    radius: int = 8
    reach: int = 14
    size_step: float = 1.3
    index_entries: int = 12_000_000

    def window_size(self, n_shingles: int) -> int:
        size = 1
        while (next_size := max(size + 1, int(size * self.size_step))) <= n_shingles:
            size = next_size
        return size


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item's ordered shingle hashes and their weights."""

    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, span: np.ndarray) -> float:
        """Return the weighted multiset containment of the item's shingles in `span`."""
        unique_shingles, item_counts, weights = self._tally
        span = np.sort(span)
        span_counts = span.searchsorted(unique_shingles, "right") - span.searchsorted(
            unique_shingles
        )
        return float(
            weights @ np.minimum(span_counts, item_counts) / (weights @ item_counts)
        )

    @cached_property
    def _tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unique_shingles, first_indices, counts = np.unique(
            self.shingles, return_index=True, return_counts=True
        )
        return unique_shingles, counts, self.weights[first_indices]


class BenchmarkMatcher:
    """Searches texts for benchmark items. Indexes are built lazily in the process using them."""

    def __init__(self, items: Sequence[BenchmarkItem], settings: MatchSettings) -> None:
        self._items, self._settings = items, settings
        self._by_size: dict[int, tuple[HammingIndex, np.ndarray]] = {}

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match for every item it contains."""
        results = []
        for batch_start in range(0, len(texts), TEXTS_PER_BATCH):
            shingles = shingle_texts(
                texts[batch_start : batch_start + TEXTS_PER_BATCH], self._settings
            )
            results += map(self._verify, shingles, self._candidates(shingles))
        return pa.array(results, pa.list_(MATCH_TYPE))

    def _candidates(
        self, text_shingles: list[np.ndarray]
    ) -> list[set[tuple[int, int]]]:
        """Return the candidate (item index, start offset in the text) pairs for each text."""
        indexes = self._indexes()
        all_shingles = np.concatenate(text_shingles)
        bounds = np.cumsum([0, *map(len, text_shingles)])
        candidates = [set() for _ in text_shingles]
        for batch_start in range(
            0, len(all_shingles) if indexes else 0, WINDOWS_PER_BATCH
        ):
            batch = all_shingles[
                batch_start : batch_start + WINDOWS_PER_BATCH + max(indexes) - 1
            ]
            for size, fingerprints in zip(
                indexes, iter_window_fingerprints(batch, indexes)
            ):
                index, origins = indexes[size]
                window_indices, hit_indices = index.search(
                    fingerprints[:WINDOWS_PER_BATCH]
                )
                for start, (item_idx, offset) in zip(
                    batch_start + window_indices, origins[hit_indices].tolist()
                ):
                    text_idx = bounds.searchsorted(start, "right") - 1
                    if start + size <= bounds[text_idx + 1]:
                        candidates[text_idx].add(
                            (item_idx, max(int(start - bounds[text_idx]) - offset, 0))
                        )
        return candidates

    def _verify(
        self, shingles: np.ndarray, candidates: set[tuple[int, int]]
    ) -> list[tuple]:
        best_matches: dict[int, tuple] = {}
        for item_idx, start in sorted(candidates):
            item = self._items[item_idx]
            best_similarity = (
                best_matches[item_idx][-1] if item_idx in best_matches else 0.0
            )
            span = shingles[start : start + len(item.shingles)]
            if (
                best_similarity < 1
                and (similarity := item.similarity(span)) > best_similarity
            ):
                n_words = len(span) + self._settings.shingle_words - 1
                best_matches[item_idx] = (item.item_id, start, n_words, similarity)
        return [
            match
            for match in best_matches.values()
            if match[-1] >= self._settings.similarity
        ]

    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray]]:
        """Map each window size to an index of item windows and their (item index, offset) pairs."""
        if not self._by_size:
            fingerprints = defaultdict(list)
            origins = defaultdict(list)
            for item_idx, item in enumerate(self._items):
                size = self._settings.window_size(len(item.shingles))
                (windows,) = iter_window_fingerprints(item.shingles, [size])
                fingerprints[size].append(windows)
                origins[size] += [(item_idx, offset) for offset in range(len(windows))]
            radius = self._settings.radius
            max_distance = self._settings.reach
            for size, windows in fingerprints.items():
                index = HammingIndex(np.concatenate(windows), radius, max_distance)
                self._by_size[size] = index, np.array(origins[size])
        return self._by_size


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair. Clean documents are omitted.

    `first_word` (0-based), `n_words` and `similarity` describe the best match, with ties going to
    the earliest. Whole texts are searched, and a verbatim copy is always found. Null texts, and
    items with fewer words than a shingle, match nothing. Null ids are reported as null. Duplicate
    documents are each reported, while benchmark items are deduplicated.
    """
    texts = select_id_and_text(documents)
    match_dfs = []
    for matches in _iter_match_columns(benchmark, settings):
        match_dfs.append(materialize(texts.select("doc_id", F.inline(matches))))
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would report, preserving all columns."""
    for matches in _iter_match_columns(benchmark, settings):
        documents = materialize(documents.where(F.size(matches) == 0))
    return documents


def shingle_texts(texts: pa.Array, settings: MatchSettings) -> list[np.ndarray]:
    """Return each text's shingle hashes, in order. Words are runs of letters and digits."""
    normalized = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    segmented = pc.replace_substring_regex(
        pa.array(normalized, pa.large_string()), NON_ASCII_BOUNDARY_PATTERN, r" \1 "
    )
    word_hashes = (
        hash_words(text.translate(ASCII_SEPARATORS))
        for text in iter_utf8_bytes(segmented)
    )
    return [hash_ngrams(hashes, settings.shingle_words) for hashes in word_hashes]


def _iter_match_columns(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Column]:
    """Yield a column of matches against `text` for each batch of benchmark items.

    Evaluate each column before advancing the iterator, which destroys its broadcast.
    """
    limit_arrow_batch_size(benchmark.sparkSession)
    for items in _batch_items(_compute_item_weights(benchmark, settings), settings):
        broadcast_matcher = broadcast(
            benchmark.sparkSession, BenchmarkMatcher(items, settings)
        )
        yield _build_match_column(broadcast_matcher)
        broadcast_matcher.destroy()


def _build_match_column(broadcast_matcher: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(MATCH_TYPE)))
    def find_matches(texts: pa.Array) -> pa.Array:
        matches = broadcast_matcher.value.matches(texts)
        # Workers are reused across tasks, and Arrow would retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()
        return matches

    return find_matches("text")


def _batch_items(
    items: DataFrame, settings: MatchSettings
) -> Iterator[list[BenchmarkItem]]:
    """Yield the items in batches that each fit in one index. Always yields at least one batch."""
    entries_per_window = HammingIndex.entries_per_fingerprint(settings.radius)
    batch, batch_entries = [], 0
    for item_id, shingles, weights in items.toLocalIterator():
        n_windows = len(shingles) - settings.window_size(len(shingles)) + 1
        item_entries = n_windows * entries_per_window + len(shingles) + len(weights)
        if batch and batch_entries + item_entries > settings.index_entries:
            yield batch
            batch, batch_entries = [], 0
        batch.append(
            BenchmarkItem(
                item_id, np.array(shingles, np.int64).view(np.uint64), np.array(weights)
            )
        )
        batch_entries += item_entries
    yield batch


def _compute_item_weights(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the id, shingles and IDF weights of each item that has at least one shingle."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        signed_hashes = [
            hashes.view(np.int64) for hashes in shingle_texts(texts, settings)
        ]
        return pa.array(signed_hashes, pa.list_(pa.int64()))

    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    items = materialize(
        items.select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            hash_shingles("text").alias("hashes"),
        )
    )
    shingles = items.select(
        "item", "item_id", F.posexplode("hashes").alias("place", "shingle")
    )
    distinct_item_shingles = items.select(
        F.explode(F.array_distinct("hashes")).alias("shingle")
    )
    item_freqs = materialize(
        distinct_item_shingles.groupBy("shingle").agg(F.count("*").alias("items"))
    )
    weight = F.log1p(items.count() / F.col("items")).alias("weight")
    return materialize(
        join_groups(shingles, item_freqs, "shingle", size="items", spread_by="item")
        .groupBy("item", "item_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "shingle", weight))).alias(
                "in_order"
            )
        )
        .select("item_id", "in_order.shingle", "in_order.weight")
    )
