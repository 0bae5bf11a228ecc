"""NumPy kernels that run inside Spark tasks on Arrow batches and groups of bounded size.

This module is pickled by value with each task and must not import the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series whose value range is below this threshold is treated as constant.
FLAT_SPAN = 1e-6

READING_KEY = ("timestamp", "tag_id")
DAY_MICROSECONDS = 86_400 * 10**6

# Approximate number of readings per sort, and maximum number of readings per output block.
SORT_BATCH_ROWS = 250_000
READINGS_PER_BLOCK = 10_000


def pack_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's consecutive readings with the same tag and day into one row of arrays."""
    for batch in filter(len, batches):
        tags = batch["tag_id"].to_numpy()
        days = batch["timestamp"].to_numpy().astype("datetime64[D]")
        starts = np.flatnonzero(
            np.r_[True, (tags[1:] != tags[:-1]) | (days[1:] != days[:-1])]
        )
        offsets = pa.array(np.r_[starts, len(batch)], pa.int32())
        arrays = {
            c: pa.ListArray.from_arrays(offsets, batch[c])
            for c in ("timestamp", "value")
        }
        yield pa.record_batch({"tag_id": tags[starts], "day": days[starts]} | arrays)


def pack_latest(
    width: timedelta, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep each batch's latest reading per tag and time bucket, then apply `pack_series`."""

    def select_latest(batch: pa.RecordBatch) -> pa.RecordBatch:
        timestamps, tags = (
            batch[column].cast("int64").to_numpy() for column in READING_KEY
        )
        order = np.lexsort([timestamps, tags])
        buckets = timestamps[order] // (width // timedelta.resolution)
        return batch.take(
            order[np.r_[(np.diff(tags[order]) != 0) | (np.diff(buckets) != 0), True]]
        )

    return pack_series(map(select_latest, filter(len, batches)))


def pack_ranges(
    bounds: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack readings into rows of arrays, each in one range partition (`part`) set by `bounds`.

    The sort order is day, tag and descending timestamp. Neither input needs to be presorted.
    """
    boundary_keys = _build_sort_keys(bounds)
    for rows in _coalesce_batches(batches):
        order = np.lexsort(np.hstack([boundary_keys, _build_sort_keys(rows)]))
        is_reading = order >= len(bounds)
        partition_ids = np.cumsum(~is_reading, dtype=np.int32)[is_reading]
        rows = rows.take(order[is_reading] - len(bounds))
        starts = np.union1d(
            np.flatnonzero(np.diff(partition_ids)) + 1,
            range(0, len(rows), READINGS_PER_BLOCK),
        )
        offsets = pa.array(np.r_[starts, len(rows)], pa.int32())
        arrays = {
            c: pa.ListArray.from_arrays(offsets, rows[c]) for c in rows.column_names
        }
        yield pa.record_batch({"part": partition_ids[starts]} | arrays)


def _build_sort_keys(readings: pa.Table | pa.RecordBatch) -> np.ndarray:
    int64_min = np.iinfo(np.int64).min
    timestamps, tags = (
        np.asarray(readings[c].cast("int64").fill_null(int64_min)) for c in READING_KEY
    )
    return np.stack([~timestamps, tags, timestamps // DAY_MICROSECONDS])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= SORT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def find_spikes(
    history: int, deviations: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spikes and boundary rows of a partition sorted by tag and time, with a `role`.

    "spike" rows include their baseline statistics. "head" marks the first `history` rows, which
    lack the history to be evaluated here. "tail" marks the last `history` rows, excluding the head.
    """

    def with_role(
        rows: pa.RecordBatch, role: str, *baseline: np.ndarray
    ) -> pa.RecordBatch:
        mean, stddev = baseline or (pa.nulls(len(rows), pa.float64()),) * 2
        return pa.record_batch(
            [*rows.columns, pa.repeat(role, len(rows)), mean, stddev],
            [*rows.column_names, "role", "baseline_mean", "baseline_stddev"],
        )

    lookback, rows_seen = [], 0
    for batch in batches:
        if rows_seen < history:
            yield with_role(batch[: history - rows_seen], "head")
        rows = pa.concat_batches([*lookback, batch])
        lookback = [rows[-history:]]
        rows_seen = rows_seen + len(batch)
        if len(rows) > history:
            tags = rows["tag_id"].to_numpy()
            values = rows["value"].to_numpy()
            # Subtract each window's first value so constant windows have a stddev of exactly zero.
            first_values = values[:-history]
            windows = sliding_window_view(values[:-1], history) - first_values[:, None]
            mean, stddev = first_values + windows.mean(axis=1), windows.std(
                axis=1, ddof=1
            )
            has_baseline = (tags[:-history] == tags[history:]) & (stddev > 0)
            is_spike = has_baseline & (
                np.abs(values[history:] - mean) > deviations * stddev
            )
            yield with_role(
                rows[history:].filter(is_spike),
                "spike",
                mean[is_spike],
                stddev[is_spike],
            )
    if rows_seen > history:
        yield with_role(lookback[0][history - rows_seen :], "tail")


def _build_series_matrix(tile: pa.Table) -> np.ndarray:
    """Build a tag-by-hour matrix over all hours present in the tile, with NaN for missing values."""
    hours, col_idx = np.unique(
        pc.list_flatten(tile["hours"]).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(tile.num_rows), pc.list_value_length(tile["hours"]).to_numpy()
    )
    matrix = np.full((tile.num_rows, len(hours)), np.nan)
    matrix[row_idx, col_idx] = pc.list_flatten(tile["means"]).to_numpy()
    return matrix


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both_present], y[both_present]
    return np.nan if min(np.ptp(x), np.ptp(y)) < FLAT_SPAN else np.corrcoef(x, y)[0, 1]


def correlate_tile(min_hours: int, tile: pa.Table) -> pa.Table:
    """Correlate the tags of a tile's two blocks over overlapping hours, using matrix products."""
    tags = tile["tag_id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    series = _build_series_matrix(tile)
    present = (~np.isnan(series)).astype(float)
    centred = np.nan_to_num(series - np.nanmean(series, axis=1, keepdims=True))

    overlap_counts = present[left] @ present[right].T
    is_unique_pair = (low_block != high_block) | (tags[left, None] < tags[right])
    i, j = np.nonzero((overlap_counts >= min_hours) & is_unique_pair)
    a = left[i]
    b = right[j]
    count = overlap_counts[i, j]

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[left] @ y[right].T)[i, j]

    sums = np.array([pairwise_dot(centred, present), pairwise_dot(present, centred)])
    sum_squares = np.array(
        [pairwise_dot(centred**2, present), pairwise_dot(present, centred**2)]
    )
    variation = sum_squares - sums**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        covariation = pairwise_dot(centred, centred) - sums.prod(axis=0) / count
        correlation = np.clip(covariation / np.sqrt(variation).prod(axis=0), -1, 1)
    # Near-constant overlaps cause catastrophic cancellation, so recompute those pairs individually.
    is_stable = variation > np.maximum(sum_squares * 1e-4, count * FLAT_SPAN**2)
    for pair in np.flatnonzero(~is_stable.all(axis=0)):
        correlation[pair] = _pearson(series[a[pair]], series[b[pair]])
    return pa.table(
        {
            "tag_a": np.minimum(tags[a], tags[b]),
            "tag_b": np.maximum(tags[a], tags[b]),
            "building_id": tile["building_id"].to_numpy()[a],
            "hour_count": count.astype(np.int64),
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


def link_correlated_tags(min_hours: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Link each correlated tag in the tile to the lowest tag id in its connected component."""
    edges = correlate_tile(min_hours, tile).filter(pc.field("correlation") >= threshold)
    tags = np.sort(tile["tag_id"].to_numpy())
    a, b = (
        np.searchsorted(tags, edges[endpoint].to_numpy())
        for endpoint in ("tag_a", "tag_b")
    )
    roots = np.arange(len(tags))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    is_non_root = tags[roots] != tags
    return pa.table({"high": tags[is_non_root], "low": tags[roots][is_non_root]})
