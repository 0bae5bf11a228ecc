"""Tests for approximations and models against exact results, holdout data and injected faults."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.domain import HUMIDITY, POWER, TEMPERATURE
from meterloom.functions.time import timestamp_literal
from meterloom.models import baselines, faults, load_shapes, power
from meterloom.operators import inventory
from meterloom.plans import models, quality
from meterloom.plans.common_sql import finite_readings_sql
from meterloom.sources.exports import read_telemetry
from tests.builders import (
    ts,
    configured,
    dimensions,
    make_df,
    tag,
    collect_sorted_tuples,
)
from tests.compare import assert_results_equal, connect_duckdb

MONDAY = ts("2026-01-26")
HOURLY_POWER_SQL = f"""(
    SELECT tag_id, date_trunc('hour', timestamp) AS hour_start, avg(value) AS mean
    FROM {finite_readings_sql(POWER)} GROUP BY ALL)"""


def make_hourly_readings_df(spark, values_by_tag: dict[int, list[float]]):
    rows = [
        (MONDAY + timedelta(hours=hour), tag_id, float(value))
        for tag_id, values in values_by_tag.items()
        for hour, value in enumerate(values)
        if value is not None
    ]
    return make_df(spark, schemas.MEASUREMENTS, rows)


def test_clipping_stops_at_convergence_or_after_ten_iterations(spark):
    noise = np.random.default_rng(8).normal(20, 1, 300).tolist()
    with_outliers = noise + [10.0**n for n in range(3, 17)]
    readings_df = make_hourly_readings_df(
        spark, {1: [5], 2: [0.1] * 50, 3: [0.1] * 50 + [9], 4: noise, 5: with_outliers}
    )
    baselines_df = baselines.compute_clipped_baselines(readings_df)
    actual = collect_sorted_tuples(
        baselines_df, "tag_id", "rounds", "discarded_count", "stddev_value"
    )
    assert actual[:3] == [(1, 0, 0, None), (2, 0, 0, 0), (3, 1, 1, 0)]
    assert actual[4][:3] == (5, 10, 10)


def test_rare_load_shape_gets_its_own_cluster(spark):
    day_expr = "if(h BETWEEN 8 AND 17, 1.7, 0.5)"
    night_expr = "if(h < 6, 3.4, 0.2)"
    noise_expr = "pmod(xxhash64(id, h), 1000) / 1e5"
    shape_expr = f"transform(sequence(0, 23), h -> if(id % 2000 = 7, {night_expr}, {day_expr}) + {noise_expr})"
    shapes_df = spark.range(60_000).selectExpr(
        "id tag_id", "0 reading_date", f"{shape_expr} shape"
    )
    cluster_sizes_df = (
        load_shapes.cluster_shapes(shapes_df, 2).groupBy("cluster").count()
    )
    assert collect_sorted_tuples(cluster_sizes_df, "count") == [(30,), (59_970,)]


def test_forecast_is_robust_to_single_recent_outlier(spark):
    history = [10] * 22 * 168 + [None] * 9 * 168 + [500]
    start = MONDAY + timedelta(weeks=32)
    forecast_df = power.forecast(
        make_hourly_readings_df(spark, {1: history}),
        dimensions(spark, tag(1, POWER)),
        start,
    )
    assert set(collect_sorted_tuples(forecast_df, "forecast")) == {(10,)}


def test_load_shape_clusters_are_compact_and_deterministic(spark, exports):
    rows = collect_sorted_tuples(models.load_shape_clusters(spark, exports))
    expected = connect_duckdb(exports).sql(f"""
        SELECT tag_id, hour_start::DATE, list(mean ORDER BY hour_start) FROM {HOURLY_POWER_SQL}
        GROUP BY ALL HAVING count(*) = 24 AND avg(mean) > 0 ORDER BY ALL""").fetchall()
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    shapes, labels, reported_distances = (
        np.array([row[n] for row in rows]) for n in (2, 3, 4)
    )
    np.testing.assert_allclose(
        shapes, [np.array(row[2]) / np.mean(row[2]) for row in expected]
    )

    centroids = np.array([shapes[labels == c].mean(axis=0) for c in range(4)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        reported_distances, distances[np.arange(len(rows)), labels], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert np.sum(reported_distances**2) <= 0.35 * np.sum(
        (shapes - shapes.mean(axis=0)) ** 2
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rerun_rows = collect_sorted_tuples(models.load_shape_clusters(spark, exports))
    assert [row[3] for row in rerun_rows] == labels.tolist()


def test_clustering_runs_until_assignments_converge(spark):
    daily_loads = np.random.default_rng(9).uniform(1, 2, (60, 24))
    shapes_df = load_shapes.compute_daily_shapes(
        make_hourly_readings_df(spark, {1: daily_loads.ravel().tolist()})
    )
    rows = load_shapes.cluster_shapes(shapes_df).collect()
    points = np.array([r.shape for r in rows])
    labels = np.array([r.cluster for r in rows])
    centroids = np.array([points[labels == c].mean(axis=0) for c in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_clustering_handles_invalid_days_and_identical_shapes(spark):
    invalid_series = {2: [0] * 24, 3: [-1] * 24, 4: [1] * 23}
    for series, expected in (
        (invalid_series, []),
        (invalid_series | {1: [2] * 48}, [(1, 0, 0)] * 2),
    ):
        clustered_df = load_shapes.cluster_shapes(
            load_shapes.compute_daily_shapes(make_hourly_readings_df(spark, series))
        )
        assert (
            collect_sorted_tuples(clustered_df, "tag_id", "cluster", "distance")
            == expected
        )


def test_forecast_beats_mean_baseline_on_holdout_week(spark, exports):
    result = models.forecast_hourly_power(spark, exports).toArrow()
    expected = connect_duckdb(exports).sql(f"""
        SELECT tag_id, hour_start, mean AS actual, baseline
        FROM (
            SELECT tag_id, avg(mean) AS baseline,
                TIMESTAMP '2026-02-23' + to_hours(unnest(range(168))) AS hour_start
            FROM {HOURLY_POWER_SQL} h WHERE h.hour_start < TIMESTAMP '2026-02-23'
            GROUP BY tag_id HAVING count(*) >= 336)
        LEFT JOIN {HOURLY_POWER_SQL} USING (tag_id, hour_start)""")
    assert_results_equal(result.drop_columns("forecast"), expected)
    result_pdf = result.to_pandas()
    assert np.isfinite(result_pdf.forecast).all()
    abs_errors = (
        result_pdf[["forecast", "baseline"]].sub(result_pdf.actual, axis=0).abs().sum()
    )
    assert abs_errors.forecast <= 0.4 * abs_errors.baseline


def test_forecast_does_not_leak_future_data(spark, small_exports):
    readings_df, dims = read_telemetry(spark, small_exports)
    start = ts("2026-02-23")
    history_df = readings_df.where(F.col("timestamp") < timestamp_literal(start))
    with_future_df, without_future_df = (
        power.forecast(df, dims, start).drop("actual")
        for df in (readings_df, history_df)
    )
    assert not without_future_df.isEmpty()
    assert_results_equal(with_future_df, without_future_df)


def test_forecast_covers_unobserved_hours_and_stale_tags(spark):
    morning_values = [
        6 + hour % 24 if hour % 24 < 12 else None for hour in range(28 * 24)
    ]
    readings_df = make_hourly_readings_df(
        spark, {1: morning_values, 2: morning_values[:-24]}
    )
    dims = dimensions(spark, tag(1, POWER), tag(2, POWER))
    forecast_df = power.forecast(readings_df, dims, ts("2027-01-04"))
    rows = collect_sorted_tuples(forecast_df, "hour_start", "tag_id", "forecast")
    assert [row[1:] for row in rows] == [
        (1, value) for value in [*range(6, 18), *[11.5] * 12] * 7
    ]


def test_injected_faults_rank_above_real_events(spark):
    rng = np.random.default_rng(10)
    hours = np.arange(35 * 24)
    daily_cycle = np.sin(hours * 2 * math.pi / 24)
    weather = np.repeat(rng.normal(0, 1, 35), 24)
    # Day 20 simulates a heat wave. It affects all four sensors and is not a fault.
    weather[20 * 24 : 21 * 24] = 8
    params_by_tag = {1: (22, 2, 1), 2: (23, 2, 1), 3: (50, -5, -3), 4: (40, 10, 4)}
    series = {
        i: level
        + amplitude * daily_cycle
        + sensitivity * (weather + rng.normal(0, 0.2, len(hours)))
        for i, (level, amplitude, sensitivity) in params_by_tag.items()
    }
    series[1][5 * 24 : 6 * 24] += 6
    series[3][9 * 24 + 4 : 9 * 24 + 14] = series[3][9 * 24 + 4]
    series[4][30 * 24 + 7] += 90
    dims = dimensions(
        spark, *map(tag, series, (TEMPERATURE, TEMPERATURE, HUMIDITY, POWER))
    )

    scores_df = faults.compute_fault_scores(
        make_hourly_readings_df(spark, series), dims
    )
    ranked = collect_sorted_tuples(
        scores_df, "fault_rank", "tag_id", "reading_date", "symptom"
    )
    assert [row[0] for row in ranked] == list(range(1, 141))
    flagged = [
        (i, (day - MONDAY.date()).days, s) for _, i, day, s in ranked if s != "none"
    ]
    assert sorted(flagged) == [(1, 5, "offset"), (3, 9, "stuck"), (4, 30, "spike")]


def test_rounding_errors_are_not_flagged_as_faults(spark):
    # Floating-point rounding can make the mean of three equal readings differ from their value.
    rows = [(MONDAY + timedelta(hours=hour), 1, 0.1) for hour in range(240)]
    rows += [
        (row[0] + timedelta(minutes=m), 1, 0.1) for row in rows[:24] for m in (20, 40)
    ]
    readings_df = make_df(spark, schemas.MEASUREMENTS, rows)
    dims = dimensions(spark, tag(1, POWER))
    assert set(
        collect_sorted_tuples(faults.compute_fault_scores(readings_df, dims), "symptom")
    ) == {("none",)}


def test_only_drifting_sensor_is_flagged(spark):
    rng = np.random.default_rng(11)
    days = np.arange(40 * 24) / 24
    room_temperature = 22 + 0.1 * days + np.repeat(rng.normal(0, 1, 40), 24)
    series = {i: room_temperature + rng.normal(0, 0.2, len(days)) for i in (1, 2, 3)}
    series[2] += 0.4 * np.maximum(days - 20, 0)
    dims = dimensions(spark, *(tag(i, TEMPERATURE) for i in series))
    flagged_df = faults.compute_fault_scores(
        make_hourly_readings_df(spark, series), dims
    ).where("symptom != 'none'")
    assert set(collect_sorted_tuples(flagged_df, "tag_id", "symptom")) == {(2, "drift")}
    assert (
        min(collect_sorted_tuples(flagged_df, "reading_date"))[0]
        > (MONDAY + timedelta(days=20)).date()
    )


@pytest.mark.parametrize("data", ["exports", "awkward"])
def test_approx_percentile_rank_error_is_within_one_percent(spark, request, data):
    export_dir = request.getfixturevalue(data)
    groups = connect_duckdb(export_dir).sql("""
        SELECT building_id, measure_type_id, date_trunc('month', timestamp)::DATE, count(*),
            list(value ORDER BY value)
        FROM measurements JOIN tags USING (tag_id) WHERE is_active AND isfinite(value)
        GROUP BY ALL ORDER BY ALL""").fetchall()
    rows = collect_sorted_tuples(quality.approx_value_percentiles(spark, export_dir))
    assert [row[:4] for row in rows] == [group[:4] for group in groups]
    for row, (*_, size, values) in zip(rows, groups):
        for estimate, q in zip(row[4:], (0.05, 0.5, 0.95)):
            min_rank = math.floor((q - 0.01) * size)
            max_rank = math.ceil((q + 0.01) * size) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, size) - 1]
            )


@pytest.mark.parametrize("data", ["exports", "awkward"])
def test_approx_reporting_tag_counts_are_close_to_exact(spark, request, data):
    export_dir = request.getfixturevalue(data)
    exact_counts = connect_duckdb(export_dir).sql("""
        WITH seen AS (
            SELECT timestamp::DATE AS d, tag_id, count(*) AS n FROM measurements GROUP BY ALL)
        SELECT d, sum(n), count(*),
            (SELECT count(DISTINCT tag_id) FROM seen w WHERE w.d BETWEEN s.d - 6 AND s.d)
        FROM seen s GROUP BY d ORDER BY d""").fetchall()
    assert collect_sorted_tuples(quality.approx_reporting_tags(spark, export_dir)) == [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in exact_counts
    ]


def test_weekly_estimate_counts_distinct_tags_at_high_cardinality(spark):
    # Each day 50,000 tags report, 10,000 of them for the first time.
    readings_df = spark.range(500_000).selectExpr(
        "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(int(id div 50000)) AS timestamp",
        "id % 50000 + id div 50000 * 10000 AS tag_id",
    )
    assert collect_sorted_tuples(
        inventory.estimate_reporting_tags(readings_df),
        "reading_date",
        "tags_day",
        "tags_week",
    ) == [
        (
            ts("2026-03-01").date() + timedelta(days=n),
            pytest.approx(50_000, rel=0.03),
            pytest.approx(50_000 + 10_000 * min(n, 6), rel=0.03),
        )
        for n in range(10)
    ]
