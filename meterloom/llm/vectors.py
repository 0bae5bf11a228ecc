"""Sum fixed-size vectors across partitions, for counting and model averaging."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

SEGMENT_SIZE = 1024
SEGMENT_SCHEMA = "segment bigint, cells binary"


def sum_vectors(
    df: DataFrame, vector_of: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of `vector_of(partition)` over all partitions of `df`.

    Vectors are split into segments and aggregated on the executors, so the driver collects only
    `size` values regardless of the number of partitions.
    """
    segments_df = df.mapInArrow(
        partial(_split_into_segments, vector_of), SEGMENT_SCHEMA
    )
    segment_sums = (
        segments_df.repartition("segment").mapInArrow(_add, SEGMENT_SCHEMA).toArrow()
    )
    total = np.zeros((-(-size // SEGMENT_SIZE), SEGMENT_SIZE))
    for segment, values in _iter_segments(segment_sums.to_batches()):
        total[segment] = values
    return total.ravel()[:size]


def count_hashes(
    df: DataFrame, hash_fn: Callable[[str], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the hashes of the `text` column modulo `num_buckets`, treating null texts as empty."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_buckets)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(
                    counts,
                    (hash_fn(text.as_py() or "") % num_buckets).astype(np.intp),
                    1.0,
                )
        return counts

    return sum_vectors(df.select("text"), count_partition, num_buckets)


def _split_into_segments(
    vector_of: Callable[[Batches], np.ndarray], batches: Batches
) -> Iterator[pa.RecordBatch]:
    vector = np.asarray(vector_of(batches), np.float64)
    values = np.pad(vector, (0, -len(vector) % SEGMENT_SIZE)).reshape(-1, SEGMENT_SIZE)
    yield _segments_to_batch(
        {segment: values[segment] for segment in np.flatnonzero(values.any(axis=1))}
    )


def _add(batches: Batches) -> Iterator[pa.RecordBatch]:
    segment_sums: dict[int, np.ndarray] = defaultdict(partial(np.zeros, SEGMENT_SIZE))
    for segment, values in _iter_segments(batches):
        segment_sums[segment] += values
    yield _segments_to_batch(segment_sums)


def _segments_to_batch(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = pa.array([values.tobytes() for values in segments.values()], pa.binary())
    return pa.record_batch(
        {"segment": pa.array(list(segments), pa.int64()), "cells": packed}
    )


def _iter_segments(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch["segment"].to_pylist(), map(np.frombuffer, batch["cells"].to_pylist())
        )
