"""Tests for store publishing, partitioning and merging."""

from __future__ import annotations

import math
from datetime import date
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from meterloom import execution
from meterloom.domain import POWER, Period
from meterloom.jobs.refresh import refresh_rollups
from meterloom.jobs.setup import bulk_load, create_store
from meterloom.store import Store, tables, views
from tests.builders import (
    ts,
    configured,
    dimensions,
    make_measurements_df,
    tag,
    collect_sorted_tuples,
)

HISTORY = [
    ("2026-01-31 23:59:59.999999", 1, 1),
    ("2026-02-01", 1, 2),
    ("2026-02-02 12:00", 7, 3),
]


@pytest.fixture
def filled(spark, store):
    tags = (tag(1, POWER, bounds=("0", "25.3")), tag(2, POWER, active=False))
    bulk_load(store, make_measurements_df(spark, *HISTORY), dimensions(spark, *tags))
    return store


def values(store) -> list[float]:
    return [
        row[2] for row in collect_sorted_tuples(views.read_measurements(store.latest()))
    ]


def test_new_store_has_empty_tables_with_expected_schemas(spark, filled):
    refresh_rollups(filled, date(2026, 3, 2))
    release = create_store(spark, filled.root.location).latest()
    assert len(release.table_names()) == 10 and not release.notes
    for table in tables.TABLES_BY_NAME.values():
        df = release.read(table)
        assert df.isEmpty() and df.schema.simpleString() == table.schema.simpleString()
    assert spark.sql("SELECT data_type, value FROM bi_dashboard").isEmpty()


def test_store_path_supports_special_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "計測 100% #1"))
    bulk_load(store, make_measurements_df(spark, *HISTORY))
    assert values(store) == [1, 2, 3]


def test_readings_outside_supported_years_are_quarantined(spark, store):
    timestamps = (
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2030-12-31 23:59:59",
        "2031-01-01",
    )
    bulk_load(
        store,
        make_measurements_df(
            spark, *((timestamp, 1, n) for n, timestamp in enumerate(timestamps))
        ),
    )
    assert values(store) == [1, 2]
    assert collect_sorted_tuples(store.read(tables.OUT_OF_RANGE), "value") == [
        (0,),
        (3,),
    ]


def test_period_filter_prunes_day_partitions(filled):
    df = views.read_measurements(
        filled.latest(), Period(ts("2026-02-01"), date(2026, 2, 2))
    )
    assert collect_sorted_tuples(df, "value") == [(2,)]
    assert all("/month=2026-02-01/day=2026-02-01/" in file for file in df.inputFiles())


def test_write_conflict_rejects_later_commit(filled):
    with pytest.raises(FileExistsError), filled.publish() as stale_draft:
        stale_draft.drop_days(tables.MEASUREMENTS, [date(2026, 1, 31)])
        with filled.publish() as concurrent_draft:
            concurrent_draft.drop_days(tables.MEASUREMENTS, [date(2026, 2, 1)])
    assert values(filled) == [1, 3]


def test_replace_rejects_rows_outside_target_partitions(filled):
    with pytest.raises(ValueError, match="outside the days"), filled.publish() as draft:
        draft.replace(
            tables.MEASUREMENTS, draft.read(tables.MEASUREMENTS), [date(2026, 2, 1)]
        )


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, settings), configured(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        df = execution.materialize(spark.range(3))
    assert df.count() == 3 and all(str(tmp_path) in file for file in df.inputFiles())


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_folder() -> Path:
        return Path(urlparse(execution.create_scratch_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with execution.scratch_scope():
        scoped_folders = [
            create_folder(),
            *execution.run_concurrently(spark, create_folder, create_folder),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
