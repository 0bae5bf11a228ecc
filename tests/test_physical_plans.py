"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest

from meterloom.jobs.refresh import refresh_rollups
from meterloom.jobs.setup import create_store
from meterloom.operators import joins, series
from meterloom.plans import browse, climate, energy, quality, rollups, sheets, storage
from meterloom.plans.common import AS_OF, store_with_history
from tests.builders import configured

READING_TRANSFORMS = [
    rollups.temp_1min,
    rollups.bucket_stats,
    rollups.bi_dashboard,
    browse.enrich_measurements,
    climate.climate_asof_pairs,
    climate.temperature_excursions,
    climate.resample_interpolate,
    energy.meter_power_reconciliation,
    energy.peak_demand_monthly,
    quality.stuck_sensors,
    quality.daily_completeness,
    sheets.accepted_readings,
    storage.upsert_change_log,
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_indent_width(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def get_broadcast_subtrees(physical_plan: str) -> str:
    """Return the plan lines nested under any BroadcastExchange node."""
    subtree_lines, broadcast_indent = [], None
    for line in physical_plan.splitlines():
        if broadcast_indent is not None and get_indent_width(line) > broadcast_indent:
            subtree_lines.append(line)
        else:
            broadcast_indent = (
                get_indent_width(line) if "BroadcastExchange" in line else None
            )
    return "\n".join(subtree_lines)


@pytest.mark.parametrize("plan", READING_TRANSFORMS, ids=lambda plan: plan.__name__)
def test_plan_avoids_python_udfs_cross_joins_and_broadcasting_readings(
    spark, small_exports, plan
):
    physical_plan = get_physical_plan(plan(spark, small_exports))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", physical_plan
    )
    assert not re.search(
        r"FileScan parquet \[[^]]*\b(timestamp|cells)#",
        get_broadcast_subtrees(physical_plan),
    )


def test_statistics_rollup_uses_one_pruned_scan_and_one_shuffle(spark, small_exports):
    physical_plan = get_physical_plan(rollups.power_1min(spark, small_exports))
    shuffle_node = "Exchange hashpartitioning"
    assert (
        physical_plan.count(shuffle_node)
        - get_broadcast_subtrees(physical_plan).count(shuffle_node)
        == 1
    )
    assert "partial_avg" in physical_plan
    assert physical_plan.count("GreaterThanOrEqual(timestamp,2024-03-02") == 1
    assert "tag_code" not in physical_plan


def test_dashboard_uses_two_scans_and_no_window(spark, small_exports):
    physical_plan = get_physical_plan(rollups.bi_dashboard(spark, small_exports))
    assert (
        physical_plan.count("FileScan parquet [timestamp#") == 2
        and "Window" not in physical_plan
    )


def test_filtered_dashboard_view_scans_one_rollup(spark, awkward, tmp_path):
    create_store(spark, str(tmp_path))
    refresh_rollups(store_with_history(spark, awkward, str(tmp_path)), AS_OF)
    physical_plan = get_physical_plan(
        spark.sql("SELECT * FROM bi_dashboard WHERE data_type = '湿度'")
    )
    assert physical_plan.count("FileScan") == 1 and "Exchange" not in physical_plan


def test_slice_width_decreases_with_input_size(spark):
    widths = [
        series.choose_slice_width(spark.range(10**exponent))
        for exponent in range(3, 14)
    ]
    assert widths == sorted(widths, reverse=True) and set(widths) == set(
        series.SLICE_WIDTHS
    )


def test_rollup_slice_filters_tags_before_aggregation(
    spark, small_exports, monkeypatch
):
    monkeypatch.setattr(browse.browse, "rollup_slice", lambda df, *_: df)
    lines = get_physical_plan(browse.rollup_slice(spark, small_exports)).splitlines()
    agg_index = next(n for n, line in enumerate(lines) if "partial_avg" in line)
    subtree_lines = takewhile(
        lambda line: get_indent_width(line) > get_indent_width(lines[agg_index]),
        lines[agg_index + 1 :],
    )
    assert any("EqualTo(floor,1F)" in line for line in subtree_lines)


def test_readings_are_prefiltered_before_shuffle_when_tags_exceed_broadcast_threshold(
    spark, small_exports
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "640"}):
        physical_plan = get_physical_plan(rollups.humid_5min(spark, small_exports))
        filtered_df = joins.prefilter_by_keys(
            spark.range(-500, 500), spark.range(-90, 90, 7), "id"
        )
        assert filtered_df.collect() == spark.range(-90, 90, 7).collect()
    assert "ShuffledHashJoin" in physical_plan
    assert (
        "LeftSemi"
        in physical_plan.partition("FileScan parquet [timestamp#")[0].rpartition(
            "Exchange"
        )[2]
    )
