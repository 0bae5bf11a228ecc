"""Temperature and humidity reports, and time series prepared for charts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import HUMID_5MIN, HUMIDITY, TEMP_5MIN, TEMPERATURE
from meterloom.functions.time import HOUR
from meterloom.operators import charts, climate, correlation, rollups, sensors
from meterloom.plans.common import AS_OF
from meterloom.sources.exports import read_export, read_telemetry


def daily_stats_local_time(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF, zone: str = "Asia/Tokyo"
) -> DataFrame:
    """Aggregate the five-minute temperature and humidity rollups by local calendar day."""
    telemetry = read_telemetry(spark, folder)
    five_minute_stats = rollups.build_statistics_rollups(
        *telemetry, as_of, (TEMP_5MIN, HUMID_5MIN)
    )
    return climate.aggregate_by_local_day(five_minute_stats, zone)


def climate_asof_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join temperature readings to the latest humidity, for use in comfort indices."""
    return climate.with_latest_humidity(*read_telemetry(spark, folder))


def temperature_excursions(
    spark: SparkSession, folder: str, *, low: float = 18.0, high: float = 26.0
) -> DataFrame:
    """Find each period when a sensor was outside the comfort range, with its most extreme value."""
    return climate.find_temperature_excursions(
        *read_telemetry(spark, folder), low, high
    )


def sibling_sensor_drift(
    spark: SparkSession, folder: str, *, tolerance: float = 1.5
) -> DataFrame:
    """Flag sensors whose daily mean deviates from the median for their location.

    Location-level rollups would average out this drift.
    """
    return climate.compute_sensor_drift(*read_telemetry(spark, folder), tolerance)


def sensor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of each building's temperature sensors, one row per pair."""
    return correlation.compute_correlations(*read_telemetry(spark, folder))


def correlated_sensor_groups(
    spark: SparkSession, folder: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group correlated temperature sensors into thermal zones."""
    return correlation.assign_thermal_zones(*read_telemetry(spark, folder), threshold)


def resample_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    """Resample temperature and humidity to a 15-minute grid, leaving outages as missing rows."""
    telemetry = read_telemetry(spark, folder)
    return charts.resample(
        sensors.get_finite_readings(*telemetry, TEMPERATURE, HUMIDITY)
    )


def chart_downsample(
    spark: SparkSession, folder: str, *, slot: timedelta = 12 * HOUR
) -> DataFrame:
    """Downsample to at most four readings per tag and slot, preserving the shape of the chart."""
    return charts.downsample(read_export(spark, folder, "measurements"), slot)


def location_wide_table(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Pivot temperature, humidity and power into columns, one row per location and half hour."""
    return charts.pivot_measures(*read_telemetry(spark, folder), as_of)
