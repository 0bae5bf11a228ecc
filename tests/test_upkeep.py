"""Tests for incremental updates, the dashboard view, concurrent jobs and storage cleanup."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from meterloom.domain import ENERGY, HUMIDITY, POWER, TEMPERATURE, Period
from meterloom.jobs import refresh
from meterloom.jobs.setup import bulk_load, create_store
from meterloom.operators import rollups
from meterloom.plans import browse
from meterloom.sources.exports import SCHEMAS
from meterloom.store import Store, tables, views
from tests.builders import (
    ts,
    make_delivery_df,
    dimensions,
    make_df,
    make_logger_workbook,
    make_measurements_df,
    tag,
    collect_sorted_tuples,
)
from tests.compare import assert_results_equal

AS_OF = date(2026, 3, 2)
MEASURES = (TEMPERATURE, HUMIDITY, POWER, ENERGY)
TAGS = [tag(n, MEASURES[n % 4], building=n // 8, location=n // 8) for n in range(32)]
HISTORY = [
    (f"2026-03-01 {hour:02}:00", n, hour + n) for n in range(32) for hour in range(12)
]


@pytest.fixture
def running(spark, tmp_path):
    store = create_store(spark, str(tmp_path / "計測 store"))
    bulk_load(store, make_measurements_df(spark, *HISTORY), dimensions(spark, *TAGS))
    refresh.refresh_rollups(store, AS_OF)
    return store


def get_files_by_table(store: Store) -> dict[str, set[str]]:
    return {
        t.name: set(store.read(t).inputFiles())
        for t in (tables.MEASUREMENTS, *tables.ROLLUPS)
    }


def assert_view_matches_full_rebuild(store: Store) -> None:
    release = store.latest()
    expected_df = rollups.build_dashboard_from_readings(
        views.read_measurements(release), release.dimensions(), AS_OF
    )
    assert_results_equal(
        store.spark.newSession().sql("SELECT * FROM bi_dashboard"), expected_df
    )


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    with store.publish() as draft:
        draft.replace(
            tables.OUT_OF_RANGE, make_measurements_df(spark, ("2000-01-01", 1, 1))
        )
        bulk_load(store, dimensions=dimensions(spark, *TAGS))
    assert (
        store.read(tables.OUT_OF_RANGE).count(),
        store.read(tables.TAGS).count(),
    ) == (1, 32)


def test_reclaim_removes_only_unreferenced_files_from_current_run(
    spark, store, tmp_path
):
    def load_reading(target_store: Store, value: float) -> None:
        bulk_load(
            target_store,
            make_measurements_df(spark, ("2026-03-01", 1, value)),
            storable=Period(),
        )

    def collect_values_on_disk() -> list[tuple]:
        paths = map(store.root.path, store.data_files(tables.MEASUREMENTS))
        return collect_sorted_tuples(spark.read.parquet(*paths), "value")

    load_reading(Store(spark, store.root.location), 1)
    load_reading(store, 2)
    unmanaged_file = Path(
        tmp_path, "store", *store.latest().paths(tables.MEASUREMENTS), "notes.txt"
    )
    load_reading(store, 3)
    unmanaged_file.write_text("not the store's")
    with pytest.raises(OSError, match="made-up"), store.publish() as aborted_draft:
        aborted_draft.append(
            tables.MEASUREMENTS, aborted_draft.read(tables.MEASUREMENTS)
        )
        raise OSError("made-up failure")
    store.reclaim(timedelta(hours=1))
    assert collect_values_on_disk() == [(1,), (2,), (3,), (3,)]
    for _ in range(2):
        store.reclaim(timedelta(0))
        assert collect_values_on_disk() == [(1,), (3,)] and unmanaged_file.exists()
    assert collect_sorted_tuples(store.read(tables.MEASUREMENTS), "value") == [(3,)]


def test_browse_queries_read_only_from_store(spark, running):
    period = Period(date(2026, 3, 1), AS_OF)
    building_filter = {"building_id": [0]}
    page_df = browse.dashboard_page(spark, "", store=running, limit=3)
    assert (
        collect_sorted_tuples(page_df, "time_bucket") == [(ts("2026-03-01 11:00"),)] * 3
    )
    history_df = browse.tag_history(
        spark, "", store=running, tag_code="T5", period=period, limit=2
    )
    assert collect_sorted_tuples(history_df, "position", "value") == [(1, 16), (2, 15)]
    assert (
        browse.rollup_slice(spark, "", store=running, filters=building_filter).count()
        == 12
    )
    drill_down_df = browse.drill_down_peaks(
        spark, "", store=running, filters=building_filter
    )
    power_df = drill_down_df.filter("rollup_name = 'power_1min'")
    assert collect_sorted_tuples(
        power_df, "peak_value", "tag_id", "value", "in_bucket"
    ) == [
        (17, 2, 12, False),
        (17, 2, 13, True),
        (17, 6, 16, False),
        (17, 6, 17, True),
    ]


@pytest.fixture
def one_sensor(spark, tmp_path) -> str:
    workbook = make_logger_workbook(["T1"], [["2026-03-01", "9:00", 20]])
    exports = vars(dimensions(spark, tag(1, POWER))) | {
        "measurements": make_measurements_df(spark, ("2026-03-01 08:00", 1, 1)),
        "incoming_readings": make_delivery_df(
            spark, "older", "2026-03-02", ("2026-03-01 09:00", 1, 300.0)
        ),
        "logger_files": make_df(
            spark,
            SCHEMAS["logger_files"],
            [("inbox/a.xlsx", ts("2026-03-03"), workbook)],
        ),
    }
    for name, df in exports.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
