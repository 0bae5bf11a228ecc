"""Tests for rollups against hand-calculated results, and for refreshing stored rollups."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest

from meterloom.domain import ENERGY, TEMP_1MIN, TEMP_5MIN, TEMPERATURE
from meterloom.jobs.masters import reload_dimensions
from meterloom.jobs.refresh import refresh_rollups
from meterloom.jobs.setup import bulk_load
from meterloom.operators import meter_days, rollups
from meterloom.store import tables, views
from tests.builders import (
    ts,
    dimensions,
    make_measurements_df,
    tag,
    collect_sorted_tuples,
)
from tests.compare import assert_results_equal

AS_OF = date(2026, 8, 1)
TAGS = (
    tag(1, TEMPERATURE),
    tag(2, TEMPERATURE),
    tag(3, TEMPERATURE, active=False),
    tag(4, ENERGY),
)
READINGS = {
    1: {"00:00:10": 20, "00:00:59": 24, "00:01:00": 30, "00:05:00": 10},
    2: {"00:00:40": 22},
    3: {"00:00:20": 99},
    99: {"00:00:30": 99},
    4: {"00:10": 100, "00:29:59": 110, "00:30": 120, "01:40": 120}
    | {"02:05": 5, "02:35": 1, "02:50": 9},
}


@pytest.fixture
def worked(spark):
    rows = [
        (f"2025-08-01 {t}", i, v)
        for i, series in READINGS.items()
        for t, v in series.items()
    ]
    return make_measurements_df(spark, *rows), dimensions(spark, *TAGS), AS_OF


def collect_by_time_of_day(df, *columns) -> dict:
    return {
        f"{time:%H:%M}": tuple(values)
        for time, *values in collect_sorted_tuples(df, df.columns[0], *columns)
    }


def test_statistics_rollup_aggregates_across_active_tags(worked):
    columns = ("avg_value", "min_value", "max_value", "sample_count", "stddev_value")
    assert collect_by_time_of_day(
        rollups.build_statistics_rollup(*worked, TEMP_1MIN), *columns
    ) == {
        "00:00": (22, 20, 24, 3, 2),
        "00:01": (30, 30, 30, 1, None),
        "00:05": (10, 10, 10, 1, None),
    }
    assert collect_by_time_of_day(
        rollups.build_statistics_rollup(*worked, TEMP_5MIN), *columns
    ) == {
        "00:00": (24, 20, 30, 4, pytest.approx(math.sqrt(56 / 3))),
        "00:05": (10, 10, 10, 1, None),
    }


def test_counter_rollup_flags_reset_when_last_value_decreases(worked):
    assert collect_by_time_of_day(
        rollups.build_counter_rollup(*worked), "last_value", "monthly_reset"
    ) == {
        "00:00": (110, False),
        "00:30": (120, False),
        "01:30": (120, False),
        "02:00": (5, True),
        "02:30": (9, False),
    }


def test_dashboard_unions_all_rollups(worked):
    counts_df = (
        rollups.build_dashboard_from_readings(*worked).groupBy("data_type").count()
    )
    assert dict(collect_sorted_tuples(counts_df)) == {
        "温度_1分": 3,
        "温度_5分": 2,
        "積算電力": 5,
    }


def test_lookback_includes_lower_bound_and_future_timestamps(spark):
    timestamps = ("2024-07-31 23:59:59.999999", "2024-08-01", "2040-01-01")
    filtered_df = rollups.filter_to_lookback(
        make_measurements_df(spark, *((t, 1, 0) for t in timestamps)), AS_OF
    )
    assert collect_sorted_tuples(filtered_df, "timestamp") == [
        (ts(t),) for t in timestamps[1:]
    ]


def assert_matches_full_rebuild(store, as_of: date) -> None:
    release = store.latest()
    inputs = (release.read(tables.MEASUREMENTS), release.dimensions(), as_of)
    assert_results_equal(
        views.read_statistics_rollups(release),
        rollups.build_statistics_rollups(*inputs),
    )
    assert_results_equal(
        release.read(tables.COUNTER_ROLLUP), rollups.build_counter_rollup(*inputs)
    )


@pytest.fixture
def metered(spark, store):
    history = [("2024-08-01", 4, 50), ("2024-09-01", 4, 10), ("2026-01-01", 4, 20)]
    history += [("2026-06-01", 4, 30), ("2024-08-01", 1, 21), ("2026-06-01", 3, 22)]
    bulk_load(store, make_measurements_df(spark, *history), dimensions(spark, *TAGS))
    refresh_rollups(store, AS_OF)
    return store


def get_rewritten_partitions(old_release, new_release, table) -> set[str]:
    old_folders = old_release.folders(table)
    new_folders = new_release.folders(table)
    return {
        day
        for day in old_folders | new_folders
        if old_folders.get(day) != new_folders.get(day)
    }


def test_refresh_handles_lookback_moving_forward_and_backward(metered):
    old_release = metered.latest()
    refresh_rollups(metered, AS_OF + timedelta(days=1))
    assert get_rewritten_partitions(
        old_release, metered.latest(), tables.COUNTER_ROLLUP
    ) == {"2024-08-01", "2024-09-01"}
    assert not get_rewritten_partitions(
        old_release, metered.latest(), tables.MEASUREMENTS
    )
    assert_matches_full_rebuild(metered, AS_OF + timedelta(days=1))
    refresh_rollups(metered, AS_OF)
    assert_matches_full_rebuild(metered, AS_OF)


def test_dimension_reload_removes_stale_rows(spark, metered):
    reload_dimensions(
        metered, dimensions(spark, tag(3, TEMPERATURE, building=2)), AS_OF
    )
    dashboard_df = views.dashboard(metered.latest())
    assert (
        collect_sorted_tuples(dashboard_df, "building_name", "value")
        == [("Hall 2", 22)] * 2
    )


def test_failed_refresh_does_not_publish_release(metered, monkeypatch):
    def raise_error(*_):
        raise OSError("made-up failure after most tables were written")

    old_release = metered.latest()
    monkeypatch.setattr(meter_days, "summarise", raise_error)
    with pytest.raises(OSError, match="made-up"):
        refresh_rollups(metered, date(2028, 1, 1), full=True)
    assert metered.latest().number == old_release.number
    assert_matches_full_rebuild(metered, AS_OF)
