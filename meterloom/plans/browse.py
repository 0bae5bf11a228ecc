"""Lookup queries for tags, reading history, latest values and rollup slices.

When given a `store`, a plan reads it as is instead of reading the exports.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import (
    COUNTER_30MIN,
    HUMIDITY,
    TEMP_5MIN,
    TEMPERATURE,
    Period,
    Rollup,
)
from meterloom.functions.time import DAY, HOUR, in_period
from meterloom.jobs.refresh import refresh_rollups
from meterloom.jobs.setup import bulk_load
from meterloom.operators import browse, rollups, sensors
from meterloom.operators.browse import PAGE_ROWS, Filters
from meterloom.plans.common import AS_OF, open_store
from meterloom.sources.exports import read_dimensions, read_export, read_telemetry
from meterloom.store import Store, drill_down, tables, views

AIR_SENSORS = MappingProxyType({"measure_type_name": (TEMPERATURE, HUMIDITY, "CO2")})
FIRST_FLOOR = MappingProxyType({"floor": ("1F",)})


def enrich_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich readings with tag, location and measure type attributes for ad hoc analysis."""
    return sensors.enrich_readings(*read_telemetry(spark, folder))


def find_tags(
    spark: SparkSession, folder: str, *, filters: Filters = AIR_SENSORS
) -> DataFrame:
    """Find tags by building, floor, location or measure type, in hierarchy order."""
    return browse.find_tags(read_dimensions(spark, folder), filters)


def dashboard_page(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    period: Period = Period(end=AS_OF),
    filters: Filters | None = None,
    limit: int = PAGE_ROWS,
    store: Store | None = None,
) -> DataFrame:
    """Return the latest dashboard rows. `limit` defaults to the dashboard tool's page size."""
    if store:
        release = store.latest()

        def read_dashboard_since(start_date: date | None) -> DataFrame:
            return views.dashboard(
                release, Period(start_date or period.start, period.end)
            )

        return browse.get_dashboard_page(read_dashboard_since, period, filters, limit)
    measurements, dimensions = read_telemetry(spark, folder)
    dimensions = browse.prune_dimensions(dimensions, filters)

    def build_dashboard_since(start_date: date | None) -> DataFrame:
        readings = measurements.filter(in_period("timestamp", Period(start_date)))
        return rollups.build_dashboard_from_readings(readings, dimensions, as_of)

    return browse.get_dashboard_page(build_dashboard_since, period, filters, limit)


def tag_history(
    spark: SparkSession,
    folder: str,
    *,
    tag_code: str = "CH00000001",
    period: Period = Period(date(2026, 2, 1), date(2026, 3, 1)),
    limit: int = PAGE_ROWS,
    store: Store | None = None,
) -> DataFrame:
    """Return a page of one sensor's raw readings, newest first."""
    if store:
        release = store.latest()
        measurements = views.read_measurements(release, period)
        tags = release.read(tables.TAGS)
    else:
        measurements, tags = (
            read_export(spark, folder, name) for name in ("measurements", "tags")
        )
    return browse.get_tag_history(measurements, tags, tag_code, period, limit)


def rollup_slice(
    spark: SparkSession,
    folder: str,
    *,
    rollup: Rollup = TEMP_5MIN,
    as_of: date = AS_OF,
    period: Period = Period(AS_OF - 14 * DAY, AS_OF),
    filters: Filters = FIRST_FLOOR,
    store: Store | None = None,
) -> DataFrame:
    """Return all rows of one rollup that match the period and dimension filters, newest first."""
    if store:
        stored_rows = store.latest().read_period(
            tables.TABLES_BY_NAME[rollup.name], period
        )
        return browse.rollup_slice(stored_rows, period, filters)
    measurements, dimensions = read_telemetry(spark, folder)
    dimensions = browse.prune_dimensions(dimensions, filters)
    # Spark cannot push a bucket predicate down to the scan, so filter on timestamps explicitly.
    scan_period = Period(period.start, period.end and period.end + DAY)
    readings = measurements.filter(in_period("timestamp", scan_period))
    if rollup == COUNTER_30MIN:
        rows = rollups.build_counter_rollup(measurements, dimensions, as_of)
    else:
        rows = rollups.build_statistics_rollup(readings, dimensions, as_of, rollup)
    return browse.rollup_slice(rows, period, filters)


def drill_down_peaks(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    period: Period = Period(AS_OF - 14 * DAY, AS_OF),
    filters: Filters | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Return the raw readings around each floor's temperature, humidity and power peaks."""
    if not store:
        store = open_store(spark, None)
        bulk_load(store, *read_telemetry(spark, folder))
        refresh_rollups(store, as_of)
    return drill_down.get_readings_around_peaks(store.latest(), period, filters)


def latest_readings(
    spark: SparkSession,
    folder: str,
    *,
    moment: datetime = datetime(2026, 3, 2),
    max_age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return each tag's latest reading as of `moment`, flagging stale sensors."""
    measurements, tags = (
        read_export(spark, folder, name) for name in ("measurements", "tags")
    )
    return browse.get_latest_readings(measurements, tags, moment, max_age)
