"""Full and incremental refreshes of the stored rollups as data arrives and the window advances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import Dimensions
from meterloom.execution import materialize
from meterloom.functions.values import STATISTICS
from meterloom.jobs import refresh
from meterloom.jobs.masters import reload_dimensions
from meterloom.jobs.readings import load_readings
from meterloom.operators import rollup_changes
from meterloom.operators.joins import possibly_matching
from meterloom.operators.sensors import TAG_FOREIGN_KEYS, find_affected_locations
from meterloom.plans.common import AS_OF, store_with_history
from meterloom.sources.exports import read_export
from meterloom.store import Store, tables, views


def _create_refreshed_store(
    spark: SparkSession,
    folder: str,
    as_of: date,
    location: str | None,
    update: refresh.RollupUpdate = refresh.update_rollups,
) -> Store:
    store = store_with_history(spark, folder, location)
    refresh.refresh_rollups(store, as_of, full=True, update=update)
    return store


def _read_rollup_series(store: Store) -> DataFrame:
    snapshot = store.latest()
    return rollup_changes.union_as_series(
        views.read_statistics_rollups(snapshot), snapshot.read(tables.COUNTER_ROLLUP)
    )


def refresh_rollups(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Compute and publish all five rollups, and return control totals per building and day."""
    return rollup_changes.compute_daily_totals(
        _read_rollup_series(_create_refreshed_store(spark, folder, as_of, location))
    )


def late_data_stats(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Load late-arriving readings and return the four refreshed statistics rollups."""
    store = _create_refreshed_store(
        spark, folder, as_of, location, refresh.update_statistics
    )
    load_readings(store, read_export(spark, folder, "incoming_readings"))
    refresh.refresh_rollups(store, as_of, update=refresh.update_statistics)
    updated_df = views.read_statistics_rollups(store.latest())
    return updated_df.select(
        "rollup_name", "time_bucket", *TAG_FOREIGN_KEYS, *STATISTICS
    )


def late_data_counter(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Load late-arriving readings and return the energy rollup with each row's change type."""
    store = _create_refreshed_store(
        spark, folder, as_of, location, refresh.update_counter
    )
    before_df = store.read(tables.COUNTER_ROLLUP)
    load_readings(store, read_export(spark, folder, "incoming_readings"))
    refresh.refresh_rollups(store, as_of, update=refresh.update_counter)
    return rollup_changes.classify_counter_changes(
        before_df, store.read(tables.COUNTER_ROLLUP)
    )


def advance_lookback(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = date(2026, 2, 28),
    later_as_of: date = date(2026, 3, 1),
    location: str | None = None,
) -> DataFrame:
    """Advance the lookback window and report expired rollup rows. All measurements are retained."""
    store = _create_refreshed_store(spark, folder, as_of, location)
    before_df = _read_rollup_series(store)
    refresh.refresh_rollups(store, later_as_of)
    return rollup_changes.summarize_expired_rows(before_df, _read_rollup_series(store))


def reload_impact(
    spark: SparkSession,
    folder: str,
    new_dimensions: Dimensions,
    *,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Load `new_dimensions` and return rollup rows that are new or whose sample count changed."""
    store = _create_refreshed_store(spark, folder, as_of, location)
    before_df = _read_rollup_series(store)
    old_dimensions = store.latest().dimensions()
    reload_dimensions(store, new_dimensions, as_of)
    # Readings are unchanged, so counts can differ only where the contributing tags changed.
    affected_locations_df = materialize(
        find_affected_locations(old_dimensions, store.latest().dimensions())
    )
    pruned_dfs = (
        possibly_matching(df, affected_locations_df, ["location_id"])
        for df in (before_df, _read_rollup_series(store))
    )
    return rollup_changes.find_sample_count_changes(*pruned_dfs)
