"""Compare operators that partition their groups with unpartitioned references, on synthetic data."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.domain import TEMPERATURE
from meterloom.functions.time import DAY, HOUR
from meterloom.operators import correlation, quality, series
from meterloom.operators.components import connected_components
from meterloom.operators.joins import split_by_key_bitmap
from tests.builders import (
    ts,
    configured,
    dimensions,
    make_df,
    tag,
    collect_sorted_tuples,
)

START = ts("2026-03-07 22:00")


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "limit, most_possible", [("-1", 1001), ("64", 250), ("1m", 26)]
)
def test_bitmap_split_preserves_rows_and_has_no_false_negatives(
    spark, limit, most_possible
):
    df = make_df(spark, "id bigint", [(n,) for n in (None, *range(-500, 500))])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates_df, unmatched_df = split_by_key_bitmap(
            df, spark.range(-90, 90, 7), "id"
        )
        assert collect_sorted_tuples(
            candidates_df.union(unmatched_df)
        ) == collect_sorted_tuples(df)
        ids = {row.id for row in candidates_df.collect()}
    assert ids >= set(range(-90, 90, 7)) and len(ids) <= most_possible


@pytest.fixture(scope="module")
def uneven() -> dict[int, list[tuple]]:
    """Return an irregular (time, value) series per tag, with bursts, gaps and repeated values."""
    rng, result = random.Random(5), {}
    for tag_id, length in enumerate((1, 2, 7, 60, 600)):
        time, value, result[tag_id] = START, 0.1, []
        for _ in range(length):
            time += timedelta(
                seconds=rng.choice([0.5, 1, 2, 5, 5, 5, 60, 60, 3600, 90_000])
            )
            value = rng.choice([value] * 12 + [0.1, 0.1, 0.3, 0.7, rng.uniform(5, 500)])
            result[tag_id].append((time, value))
    return result


def make_readings_df(spark, points_by_tag):
    rows = [
        (time, tag_id, value)
        for tag_id, points in points_by_tag.items()
        for time, value in points
    ]
    return make_df(spark, schemas.MEASUREMENTS, rows)


@pytest.mark.parametrize("width", (DAY, 6 * HOUR, *series.SLICE_WIDTHS), ids=str)
def test_slice_width_does_not_affect_runs_or_reading_intervals(
    spark, uneven, monkeypatch, width
):
    monkeypatch.setattr(series, "SLICE_WIDTHS", (width,))
    readings_df = make_readings_df(spark, uneven)
    runs_df = series.runs(readings_df, F.col("value"), F.col("sample_count") >= 4)
    reference_runs = [
        (i, list(run))
        for i, s in uneven.items()
        for _, run in groupby(s, lambda p: p[1])
    ]
    assert collect_sorted_tuples(
        runs_df, "tag_id", "started", "ended", "sample_count"
    ) == [
        (i, run[0][0], run[-1][0], len(run))
        for i, run in reference_runs
        if len(run) >= 4
    ]
    assert collect_sorted_tuples(series.compute_reading_intervals(readings_df)[0]) == [
        (i, b[0], b[0] - a[0])
        for i, points in uneven.items()
        for a, b in pairwise(points)
    ]


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(6).sample(range(-50, 1000), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    components_df = connected_components(
        make_df(spark, "high long, low long", edges * 2)
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


@pytest.mark.parametrize("tags_per_block", [3, 100])
def test_blockwise_correlation_returns_each_pair_once(spark, tags_per_block):
    rng = np.random.default_rng(7)
    hours = np.arange(120)
    # Only signals with nearby phases correlate strongly, so zones are connected transitively.
    phases = dict(
        zip(rng.permutation(12).tolist(), [0.3 * n + (n > 7) for n in range(12)])
    )
    signals = {i: 1e6 + np.sin(hours / 3 + phase) for i, phase in phases.items()}
    points = {
        i: {h: s[h] for h in hours if rng.random() < 0.9} for i, s in signals.items()
    }
    points[12] = dict.fromkeys(hours, 21.1) | {500: 90.0}
    points[13] = dict(zip(hours[:47], signals[0]))
    points[14] = dict(zip(hours, 1e-4 * rng.random(120))) | {500: 1e7}
    readings_by_tag = {
        i: [(START + int(h) * HOUR, v) for h, v in p.items()] for i, p in points.items()
    }
    inputs = make_readings_df(spark, readings_by_tag), dimensions(
        spark, *(tag(i, TEMPERATURE) for i in points)
    )

    expected = []
    for a, b in combinations(sorted(points), 2):
        x, y = np.array(
            [(points[a][h], points[b][h]) for h in points[a].keys() & points[b]]
        ).T
        if len(x) >= 48:
            has_variance = min(np.ptp(x), np.ptp(y)) >= 1e-6
            pearson = pytest.approx(np.corrcoef(x, y)[0, 1]) if has_variance else None
            expected.append((a, b, len(x), pearson))
    pairs_df = correlation.compute_correlations(*inputs, tags_per_block=tags_per_block)
    assert collect_sorted_tuples(pairs_df.drop("building_id")) == expected

    expected_zones = [list(phases)[:8], list(phases)[8:], [12, 14], [13]]
    zones_df = correlation.assign_thermal_zones(
        *inputs, tags_per_block=tags_per_block
    ).drop("building_id")
    assert collect_sorted_tuples(zones_df) == sorted(
        (i, min(zone), len(zone)) for zone in expected_zones for i in zone
    )
