"""Reports on sensor health and the data quality of readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import GAUGE_MEASURES, Period
from meterloom.functions.time import DAY, HOUR
from meterloom.operators import inventory, quality, sensors
from meterloom.plans.common import AS_OF
from meterloom.sources.exports import read_export, read_telemetry


def _read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "measurements")


def _read_level_readings(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.get_finite_readings(*read_telemetry(spark, folder), *GAUGE_MEASURES)


def audit_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Audit readings against master data: unknown tags, tags without data, out-of-range values."""
    return quality.audit_readings(
        _read_measurements(spark, folder), read_export(spark, folder, "tags")
    )


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in readings relative to each tag's median reporting interval."""
    return quality.find_gaps(_read_measurements(spark, folder))


def daily_completeness(
    spark: SparkSession, folder: str, *, days: Period = Period(AS_OF - 35 * DAY, AS_OF)
) -> DataFrame:
    """Compute daily completeness for each active tag, including days with no data."""
    tags_df = read_export(spark, folder, "tags")
    return quality.compute_completeness(
        _read_measurements(spark, folder), tags_df, days
    )


def stuck_sensors(
    spark: SparkSession,
    folder: str,
    *,
    min_readings: int = 6,
    min_duration: timedelta = 3 * HOUR,
) -> DataFrame:
    """Find runs of a constant value that reach both `min_readings` and `min_duration`."""
    return quality.find_stuck_runs(
        _read_level_readings(spark, folder), min_readings, min_duration
    )


def rolling_spikes(
    spark: SparkSession, folder: str, *, window_size: int = 48, z_threshold: float = 4.0
) -> DataFrame:
    """Detect spikes by z-score against each sensor's previous `window_size` readings."""
    return quality.detect_spikes(
        _read_level_readings(spark, folder), window_size, z_threshold
    )


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate value percentiles per building, measure type and month, for setting bounds."""
    tags_df = read_export(spark, folder, "tags")
    return inventory.estimate_value_percentiles(
        _read_measurements(spark, folder), tags_df
    )


def approx_reporting_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of reporting sensors per day and over the trailing week."""
    return inventory.estimate_reporting_tags(_read_measurements(spark, folder))
