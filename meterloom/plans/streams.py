"""Plans that replay an exported table through a streaming job until all rows are processed.

Rows arrive out of order across several deliveries, and the job is restarted between them.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.plans.common import open_store, store_with_dimensions, store_with_history
from meterloom.sources.exports import read_export
from meterloom.store import Release, Store, tables
from meterloom.streaming import monitors, readings
from meterloom.streaming.replay import StreamingJob, replay


def _stream_cells(folder: str, job: StreamingJob, store: Store) -> Release:
    """Replay incoming readings grouped by file delivery and return the latest release."""
    delivery_key = F.struct("path", "modified")
    replay(
        read_export(store.spark, folder, "incoming_readings"), job, store, delivery_key
    )
    return store.latest()


def _stream_measurements(folder: str, job: StreamingJob, store: Store) -> Release:
    """Replay measurements grouped by hour and return the latest release."""
    hour_key = F.struct(F.to_date("timestamp"), F.hour("timestamp"))
    replay(read_export(store.spark, folder, "measurements"), job, store, hour_key)
    return store.latest()


def stream_upsert_readings(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Return all readings after a streaming upsert, with the delivery time of upserted rows."""
    store = store_with_history(spark, folder, location)
    measurements = _stream_cells(folder, readings.keep_measurements, store).read(
        tables.MEASUREMENTS
    )
    return measurements.select("timestamp", "tag_id", "value", "source_modified")


def stream_bucket_stats(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Compute live per-minute temperature and power statistics, excluding superseded values."""
    store = store_with_dimensions(spark, folder, location)
    return _stream_cells(folder, readings.keep_statistics, store).read(
        tables.LIVE_STATISTICS
    )


def stream_counter_resets(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Compute live closing readings for energy meters, updating reset flags on late data."""
    store = store_with_dimensions(spark, folder, location)
    return _stream_cells(folder, readings.keep_counters, store).read(
        tables.LIVE_COUNTER
    )


def stream_latest_readings(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Return the latest valid reading and its source file for each tag."""
    store = store_with_dimensions(spark, folder, location)
    latest_readings = _stream_cells(folder, readings.keep_board, store).read(
        tables.LIVE_BOARD
    )
    aliased_columns = (
        F.col(name).alias(f"last_{name}") for name in ("timestamp", "value")
    )
    return latest_readings.select("tag_id", *aliased_columns, "source_path")


def stream_reject_counts(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Count cells by delivery hour and outcome (accepted, or the rejection reason)."""
    store = store_with_dimensions(spark, folder, location)
    return _stream_cells(folder, readings.keep_outcome_counts, store).read(
        tables.OUTCOME_COUNTS
    )


def stream_reporting_sessions(
    spark: SparkSession,
    folder: str,
    *,
    gap: timedelta = monitors.SESSION_GAP,
    location: str | None = None,
) -> DataFrame:
    """Sessionize each tag's readings by inactivity gap. A late reading can merge two sessions."""
    job = partial(monitors.keep_sessions, gap=gap)
    return monitors.read_sessions(
        _stream_measurements(folder, job, open_store(spark, location)), gap
    )


def stream_sliding_demand(
    spark: SparkSession, folder: str, *, location: str | None = None
) -> DataFrame:
    """Compute each power tag's demand over 30-minute windows that slide every 10 minutes."""
    store = store_with_dimensions(spark, folder, location)
    return monitors.compute_moving_demand(
        _stream_measurements(folder, monitors.keep_demand, store)
    )


def stream_climate_join(
    spark: SparkSession,
    folder: str,
    *,
    min_temperature: float = 24.0,
    min_humidity: float = 50.0,
    location: str | None = None,
) -> DataFrame:
    """Join temperature and humidity readings that meet their thresholds by location and time."""

    def start_job(sink, stream):
        return monitors.start_climate_pairs_stream(
            sink, stream, stream, min_temperature, min_humidity
        )

    store = store_with_dimensions(spark, folder, location)
    return _stream_measurements(folder, start_job, store).read(tables.CLIMATE_PAIRS)
