"""Sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., JACM 2006).

Documents are hash-partitioned into shards, and each shard is packed into training windows online,
in one pass. A histogram counts the open windows at each fill level. Each document goes to the level
that minimizes the sum of squared counts, keeping gaps of every size available for later documents.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.execution import get_shuffle_partitions
from meterloom.llm.corpus import select_id_and_text
from meterloom.llm.sharing import broadcast, limit_arrow_batch_size
from meterloom.llm.tokenizing import ID_DTYPE, DocumentEncoder, pack_ids
from meterloom.llm.vectors import Batches

NUMBER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
PIECES_PER_BATCH = 2048
SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. `shard_bytes` is the target text size per shard. `open_windows`
    bounds task memory: all windows are flushed at that limit. With `top_up`, flushed windows are
    filled by splitting documents from the emptiest ones; otherwise one that fits is never split.
    """

    window: int = 2048
    top_up: bool = True
    shard_bytes: int = 16 * 1024**2
    open_windows: int = 8192
    seed: int = 1


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * ID_DTYPE.itemsize : end * ID_DTYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and assign every token to exactly one piece.

    Returns one row per piece: `doc_id`, `start` (in its document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (in its sequence, without gaps) and `ids`. A document longer than a
    window fills whole windows, and its remainder is packed normally. Sequence ids have gaps.

    A null or empty text yields only the EOS token. Null ids and duplicate rows are packed like any
    other row, and an empty table yields no pieces. The result is independent of row order and
    partitioning, so a retried task produces the same sequences.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    encoder = broadcast(spark, DocumentEncoder(tokenizer_file, eos_id))
    texts = select_id_and_text(documents)
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    num_shards = math.ceil((text_bytes or 1) / settings.shard_bytes)
    row_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    sharded = (
        texts.withColumn("shard", F.pmod(row_hash, F.lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .sortWithinPartitions("shard", row_hash, "doc_id")
    )
    schema = ", ".join(f"{name} bigint" for name in NUMBER_COLUMNS) + ", ids binary"
    return sharded.mapInArrow(partial(_pack_shards, encoder, settings), schema)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, the `offsets` of its pieces, and `ids`.

    The token ids are padded to `window`, unless the sequence length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, padded_length * ID_DTYPE.itemsize, F.lit(pack_ids([pad_id]))).alias(
            "ids"
        ),
    )


def find_best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level where adding a piece of `size` minimizes the sum of squared counts.

    `counts[level]` is the number of open windows filled to that level, up to the window capacity.
    Level 0 opens a new window. Ties resolve to the highest level.
    """
    max_level = len(counts) - 1 - size
    source_counts = counts[: max_level + 1]
    source_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
    target_delta = 1.0 + 2 * counts[size:]
    source_delta[0] = target_delta[-1] = 0
    return max_level - int((source_delta + target_delta)[::-1].argmin())


def pack_online(
    documents: Iterable[Piece], settings: PackingSettings
) -> Iterator[list[Piece]]:
    """Pack documents in one pass, yielding each window as soon as it is full or flushed."""
    capacity = settings.window
    counts = np.zeros(capacity + 1, np.int32)
    windows_by_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def flush_windows() -> Iterable[list[Piece]]:
        sorted_windows = deque()
        for windows in reversed(windows_by_level):
            sorted_windows += windows
            windows.clear()
        counts[:] = 0
        return (
            _top_up_windows(sorted_windows, capacity)
            if settings.top_up
            else sorted_windows
        )

    for document in documents:
        for start in range(0, len(document), capacity):
            piece = document.part(start, start + capacity)
            window = []
            if level := find_best_fill_level(counts, len(piece)):
                window = windows_by_level[level].pop()
                counts[level] -= 1
            window.append(piece)
            level += len(piece)
            if level == capacity:
                yield window
            else:
                windows_by_level[level].append(window)
                counts[level] += 1
        if counts.sum() >= settings.open_windows:
            yield from flush_windows()
    yield from flush_windows()


def _top_up_windows(
    sorted_windows: deque[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill windows (sorted fullest first) from the emptiest, until at most one is not full."""
    while sorted_windows:
        window = sorted_windows.popleft()
        free_space = capacity - sum(map(len, window))
        while free_space and sorted_windows:
            source_window = sorted_windows[-1]
            piece = source_window.pop()
            if len(piece) > free_space:
                source_window.append(piece.part(free_space, len(piece)))
            elif not source_window:
                sorted_windows.pop()
            window.append(piece.part(0, free_space))
            free_space -= len(window[-1])
        yield window


def _pack_shards(
    encoder: Broadcast, settings: PackingSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[tuple[int, Piece]]:
        for batch in batches:
            shards = batch["shard"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            for shard, doc_id, ids in zip(
                shards, doc_ids, encoder.value.encode(batch["text"])
            ):
                yield shard, Piece(doc_id, len(ids) // ID_DTYPE.itemsize, 0, ids)
            pa.default_memory_pool().release_unused()

    def iter_packed_rows() -> Iterator[tuple]:
        for shard, shard_docs in groupby(iter_documents(), itemgetter(0)):
            windows = pack_online(map(itemgetter(1), shard_docs), settings)
            for sequence_id, window in enumerate(windows, shard * SEQUENCES_PER_SHARD):
                offset = 0
                for piece in window:
                    source_fields = (
                        piece.doc_id,
                        piece.start,
                        len(piece),
                        piece.doc_tokens,
                    )
                    yield *source_fields, sequence_id, offset, piece.ids
                    offset += len(piece)

    rows = iter_packed_rows()
    while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
        *numeric_columns, ids = zip(*batch_rows)
        columns = [pa.array(column, pa.int64()) for column in numeric_columns]
        yield pa.record_batch(
            [*columns, pa.array(ids, pa.binary())], [*NUMBER_COLUMNS, "ids"]
        )
