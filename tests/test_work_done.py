"""Tests for how much data jobs read, shuffle and write, using synthetic readings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from meterloom import execution
from meterloom.domain import ENERGY, HUMIDITY, POWER, STATISTICS_ROLLUPS, TEMPERATURE
from meterloom.jobs import refresh
from meterloom.jobs.setup import bulk_load
from meterloom.operators import (
    deliveries,
    joins,
    layout,
    quality,
    rollup_changes,
    rollups,
    series,
)
from meterloom.plans import refreshes, storage
from meterloom.store import drill_down, releases, tables, views
from tests.builders import configured, dimensions, make_measurements_df, tag
from tests.compare import assert_results_equal

AS_OF = date(2026, 3, 2)
MEASURES = (TEMPERATURE, HUMIDITY, POWER, ENERGY)
TAGS = [tag(n, MEASURES[n % 4], building=n // 8, location=n // 8) for n in range(20)]
READING_COUNT = len(TAGS) * 3 * 144


def make_history_df(spark):
    """Build three days of readings at ten-minute intervals for each tag."""
    timestamp_expr = (
        "timestamp_ntz'2026-02-01' + id div 20 * interval 10 minutes AS timestamp"
    )
    return spark.range(READING_COUNT).selectExpr(
        timestamp_expr, "id % 20 AS tag_id", "double(id) AS value"
    )


@contextmanager
def recorded_stages(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def get_max_avg_rows_per_task(stages: list) -> float:
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def assert_rollups_match_full_rebuild(release) -> None:
    inputs = (views.read_measurements(release), release.dimensions(), AS_OF)
    assert_results_equal(
        views.read_statistics_rollups(release),
        rollups.build_statistics_rollups(*inputs),
    )
    assert_results_equal(
        release.read(tables.COUNTER_ROLLUP), rollups.build_counter_rollup(*inputs)
    )


@pytest.fixture
def loaded(spark, store):
    bulk_load(store, make_history_df(spark), dimensions(spark, *TAGS))
    return store


@pytest.fixture
def exported(spark, tmp_path) -> str:
    for name, df in (
        vars(dimensions(spark, *TAGS)) | {"measurements": make_history_df(spark)}
    ).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_small_files_in_large_partition_are_eventually_compacted(
    spark, store, monkeypatch
):
    monkeypatch.setattr(releases, "CHEAP_MERGE_BYTES", 0)
    monkeypatch.setattr(releases, "UNMERGED_WRITES", 2)
    folder_counts = []
    for tag_id in range(3):
        with store.publish() as draft:
            draft.upsert(
                tables.OUT_OF_RANGE,
                make_measurements_df(spark, ("2000-01-01", tag_id, 1)),
            )
        folder_counts.append(len(store.latest().paths(tables.OUT_OF_RANGE)))
    assert folder_counts == [1, 2, 1] and store.read(tables.OUT_OF_RANGE).count() == 3


def test_master_reload_does_not_shuffle_old_or_new_statistics(
    spark, exported, monkeypatch
):
    monkeypatch.setattr(rollups, "ARRANGE_FROM_BYTES", 0, raising=False)
    updated_dims = dimensions(
        spark, *TAGS[:18], tag(18, POWER, building=2, location=9), TAGS[19]
    )
    with recorded_stages(spark) as stages:
        changes = refreshes.reload_impact(spark, exported, updated_dims).collect()
    assert [(row.location_id, row.count_before) for row in changes] == [
        (9, 0)
    ] * 3 * 144
    assert count_shuffled_rows(stages) < 2.5 * READING_COUNT


def test_fixed_interval_readings_compress_well(spark, store):
    timestamp_expr = "timestamp_ntz'2026-02-01' + id * interval 1 second AS timestamp"
    bulk_load(
        store,
        spark.range(80_000).selectExpr(
            timestamp_expr, "1L tag_id", "double(id % 7) AS value"
        ),
    )
    (folder,) = store.latest().paths(tables.MEASUREMENTS)
    assert sum(store.root.file_sizes(f"{folder}/part-*").values()) < 80_000


def test_clustered_statistics_are_written_without_extra_shuffle(
    spark, exported, monkeypatch
):
    monkeypatch.setattr(rollups, "ARRANGE_FROM_BYTES", 0, raising=False)
    with recorded_stages(spark) as stages:
        storage.write_clustered(spark, exported, location=f"{exported}/copy")
    assert count_shuffled_rows(stages) < 1.5 * READING_COUNT
    expected_df = rollups.build_statistics_rollups(
        make_history_df(spark), dimensions(spark, *TAGS), AS_OF
    )
    written_df = spark.read.parquet(f"{exported}/copy/statistics")
    assert_results_equal(written_df.select(*expected_df.columns), expected_df)


def test_duplicate_key_detection_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_ROWS", 500, raising=False)
    source_exprs = (
        "'a' AS path",
        "timestamp AS modified",
        "1 AS row_no",
        "1 AS col_no",
    )
    cells_df = make_history_df(spark).selectExpr("*", *source_exprs)
    with recorded_stages(spark) as stages:
        duplicates = deliveries.find_duplicate_keys(
            cells_df.union(cells_df.filter("value = 7"))
        ).collect()
    assert [row[1:] for row in duplicates] == [(7, 2, 1, 1, 1, 7.0, 7.0, False)]
    assert 0 < get_max_avg_rows_per_task(stages) <= 500


def test_stuck_sensor_detection_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_ROWS", 500, raising=False)
    monkeypatch.setattr(series, "UNCOUNTED_BELOW_BYTES", 0)
    readings_df = make_history_df(spark).selectExpr(
        "timestamp", "tag_id", "if(tag_id = 4, 1, value) AS value"
    )
    with recorded_stages(spark) as stages:
        (stuck_run,) = quality.find_stuck_runs(readings_df).collect()
    assert (stuck_run.tag_id, stuck_run.sample_count) == (4, 3 * 144)
    assert 0 < get_max_avg_rows_per_task(stages) <= 500


def test_bulk_load_shuffles_blocks_regardless_of_input_order(spark, store, monkeypatch):
    monkeypatch.setattr(rollups, "ARRANGE_FROM_BYTES", 0)
    unordered_df = execution.materialize(
        make_history_df(spark).sortWithinPartitions(F.hash("value"))
    )
    with recorded_stages(spark) as stages:
        bulk_load(store, unordered_df.coalesce(2))
    assert 0 < count_shuffled_rows(stages) < READING_COUNT / 20
    assert_results_equal(
        views.read_measurements(store.latest()), make_history_df(spark)
    )


def test_range_partitioning_limits_size_and_preserves_nulls_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "RANGE_READINGS", 400)
    null_exprs = (
        f"if(value % 97 = {n}, NULL, {c}) AS {c}"
        for n, c in enumerate(layout.READING_TYPES)
    )
    readings_df = (
        make_history_df(spark)
        .selectExpr(*null_exprs)
        .union(make_history_df(spark).filter("value < 9"))
    )
    partitioned_df = layout.repartition_by_day_and_tag(readings_df)
    assert Counter(partitioned_df.collect()) == Counter(readings_df.collect())
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 600
    )
    assert layout.repartition_by_day_and_tag(readings_df.filter("value < 0")).isEmpty()


def test_deduplication_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_ROWS", 500)
    monkeypatch.setattr(deliveries, "SORTED_IN_PLACE", 500)
    source_exprs = (
        "timestamp modified",
        "1 row_no",
        "1 col_no",
        "string(NULL) reject_reason",
    )
    cells_df = make_history_df(spark).selectExpr(
        "*", "explode(array('b', 'a')) AS path", *source_exprs
    )
    with recorded_stages(spark) as stages:
        deduplicated = deliveries.deduplicate_readings(
            cells_df, 2 * READING_COUNT
        ).collect()
    assert sorted((r.value, r.source_path) for r in deduplicated) == [
        (n, "b") for n in range(READING_COUNT)
    ]
    assert 0 < get_max_avg_rows_per_task(stages) <= 500
    assert not any(
        stage.peakExecutionMemory() for stage in stages if stage.inputRecords()
    )


@pytest.fixture
def small_filters(spark, monkeypatch) -> Iterator[None]:
    """Limit Bloom filter capacity to 64 keys and prevent the join keys from being broadcast."""
    monkeypatch.setattr(joins, "BLOOM_MAX_WORDS", 16)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "640"}):
        yield


@pytest.fixture
def passed(monkeypatch) -> list[int]:
    """Record how many readings from before February 3 pass each Bloom filter."""
    possibly_matching = joins.possibly_matching
    counts = []

    def spy_possibly_matching(*args):
        candidates_df = possibly_matching(*args)
        counts.append(candidates_df.filter("day(timestamp) < 3").count())
        return candidates_df

    for module in (joins, releases):
        monkeypatch.setattr(module, "possibly_matching", spy_possibly_matching)
    return counts


def test_refresh_bloom_filter_stays_selective_when_changes_skew_to_one_day(
    spark, loaded, small_filters, passed
):
    changed_df = make_history_df(spark).filter(
        "tag_id % 4 < 3 AND (day(timestamp) = 3 OR value % 2880 < 20)"
    )
    bucket_readings_df = refresh.get_readings_in_changed_buckets(
        loaded.latest(), changed_df, STATISTICS_ROLLUPS
    )
    assert_results_equal(bucket_readings_df.select(*changed_df.columns), changed_df)
    assert 0 < sum(passed) < READING_COUNT / 20


def test_cleared_flags_are_counted_without_shuffling_the_rollup(spark, small_filters):
    name_expr = f"'{tables.COUNTER_ROLLUP.name}' rollup_name"
    key_exprs = (
        name_expr,
        "timestamp time_bucket",
        "1L building_id",
        "1L location_id",
        "tag_id series_id",
    )
    before_df, after_df = (
        make_history_df(spark).selectExpr(*key_exprs, f"value < {n} AS reset")
        for n in (5, 2)
    )
    with recorded_stages(spark) as stages:
        (row,) = rollup_changes.summarize_expired_rows(before_df, after_df).collect()
    assert (row.rows_before, row.rows_after, row.flags_cleared) == (
        READING_COUNT,
        READING_COUNT,
        3,
    )
    assert count_shuffled_rows(stages) < READING_COUNT / 20


def test_counter_rollup_is_shuffled_only_on_write(spark, loaded, monkeypatch):
    monkeypatch.setattr(rollups, "ARRANGE_FROM_BYTES", 0)
    with recorded_stages(spark) as stages:
        refresh.refresh_rollups(loaded, AS_OF, update=refresh.update_counter)
    expected_df = rollups.build_counter_rollup(
        make_history_df(spark), dimensions(spark, *TAGS), AS_OF
    )
    assert_results_equal(loaded.read(tables.COUNTER_ROLLUP), expected_df)
    assert count_shuffled_rows(stages) < 1.5 * expected_df.count()


def test_drill_down_ranks_only_peak_candidates_per_floor(spark, loaded, monkeypatch):
    refresh.refresh_rollups(loaded, AS_OF, update=refresh.update_statistics)
    candidate_dfs = []

    def spy_possibly_matching(*args):
        candidate_dfs.append(joins.possibly_matching(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(
        drill_down, "possibly_matching", spy_possibly_matching, raising=False
    )
    peaks = (
        drill_down.get_readings_around_peaks(loaded.latest())
        .filter("value = peak_value")
        .collect()
    )
    assert sorted(row.tag_id for row in peaks) == [4, 5, 6, 12, 13, 14, 16, 17, 18]
    assert [df.count() for df in candidate_dfs] == [len(peaks)]


def test_upsert_bloom_filter_stays_selective_when_changes_skew_to_one_day(
    spark, loaded, small_filters, passed
):
    is_corrected = F.expr("day(timestamp) = 3 OR value % 2880 < 20")
    with loaded.publish() as draft:
        updates_df = draft.read(tables.MEASUREMENTS).filter(is_corrected)
        draft.upsert(tables.MEASUREMENTS, updates_df.withColumn("value", F.lit(-1.0)))
    assert 0 < sum(passed) < READING_COUNT / 20
    expected_df = make_history_df(spark).withColumn(
        "value", F.when(is_corrected, -1.0).otherwise(F.col("value"))
    )
    assert_results_equal(views.read_measurements(loaded.latest()), expected_df)
