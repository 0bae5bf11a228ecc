"""Plans for store initialization, partitioning, clustering, scans and upserts."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.domain import STORABLE_PERIOD, Period
from meterloom.execution import create_scratch_folder
from meterloom.jobs.clustered import export_clustered, read_clustered_measurements
from meterloom.jobs.readings import load_readings
from meterloom.jobs.setup import bulk_load
from meterloom.operators import deliveries, inventory
from meterloom.plans.common import AS_OF, new_store, open_store, store_with_history
from meterloom.sources.exports import read_export, read_telemetry
from meterloom.store import Release, dashboard_view, tables, views


def _count_rows(release: Release, count_column: str) -> DataFrame:
    """Return the row count of each table, rollup and view in a release as `count_column`."""
    tables_by_kind = {
        "table": (*tables.DIMENSIONS, tables.MEASUREMENTS),
        "rollup": tables.ROLLUPS,
    }
    objects = [
        (t.name, kind, release.read(t))
        for kind, group in tables_by_kind.items()
        for t in group
    ]
    objects += [
        (
            dashboard_view.DEFAULT_VIEW_NAME,
            "view",
            release.spark.table(dashboard_view.get_qualified_name(release)),
        )
    ]
    counts = (
        df.agg(F.lit(object_name), F.lit(kind), F.count("*")).toDF(
            "object_name", "object_kind", count_column
        )
        for object_name, kind, df in objects
    )
    return reduce(DataFrame.unionByName, counts)


def init_store(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Initialize a store, load the exports and return each object's row count after each step.

    The rollups and dashboard view stay empty until the first refresh.
    """
    store = new_store(spark, location)
    counts_after_init = _count_rows(store.latest(), "rows_after_init")
    bulk_load(store, *read_telemetry(spark, folder))
    counts_after_load = _count_rows(store.latest(), "rows_after_load")
    return counts_after_init.join(counts_after_load, ["object_name", "object_kind"])


def write_partitioned(
    spark: SparkSession,
    folder: str,
    *,
    storable: Period = STORABLE_PERIOD,
    location: str | None = None,
) -> DataFrame:
    """Write readings partitioned by calendar month and summarize each month in `storable`."""
    store = open_store(spark, location)
    bulk_load(store, read_export(spark, folder, "measurements"), storable=storable)
    return inventory.summarize_monthly_partitions(
        store.read(tables.MEASUREMENTS), storable
    )


def write_clustered(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Export readings and rollups clustered for fast lookups by tag or building.

    Returns a summary of the exported readings by tag and month.
    """
    location = location or create_scratch_folder(spark, "clustered")
    export_clustered(*read_telemetry(spark, folder), as_of, location)
    return inventory.summarize_tags_by_month(
        read_clustered_measurements(spark, location)
    )


def scan_measurements(
    spark: SparkSession,
    folder: str,
    *,
    since: datetime = datetime(2026, 2, 22, 12),
    location: str | None = None,
) -> DataFrame:
    """Load the readings, then return those at or after `since`, pruning earlier days."""
    store = open_store(spark, location)
    bulk_load(store, read_export(spark, folder, "measurements"), storable=Period())
    return views.read_measurements(store.latest(), Period(since))


def upsert_measurements(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Upsert valid incoming readings into the stored history and return all measurements."""
    store = store_with_history(spark, folder, location)
    load_readings(store, read_export(spark, folder, "incoming_readings"))
    return views.read_measurements(store.latest())


def upsert_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run `upsert_measurements`, classifying each key as insert, update or unchanged."""
    incoming, tags, measurements = (
        read_export(spark, folder, name)
        for name in ("incoming_readings", "tags", "measurements")
    )
    deduplicated = deliveries.deduplicate_readings(
        deliveries.validate_readings(incoming, tags)
    )
    return deliveries.build_change_log(deduplicated, measurements)


def conflicting_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate reading keys, distinguishing harmless replays from conflicting values."""
    return deliveries.find_duplicate_keys(
        read_export(spark, folder, "incoming_readings")
    )
