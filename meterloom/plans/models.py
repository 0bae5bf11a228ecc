"""Models fitted to the exported readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import GAUGE_MEASURES, POWER
from meterloom.models import baselines, faults, load_shapes, power
from meterloom.operators import sensors
from meterloom.sources.exports import read_telemetry


def clipped_sensor_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's sigma-clipped mean and spread, for use in setting bounds."""
    readings_df = sensors.get_finite_readings(
        *read_telemetry(spark, folder), *GAUGE_MEASURES
    )
    return baselines.compute_clipped_baselines(readings_df)


def load_shape_clusters(
    spark: SparkSession, folder: str, *, num_clusters: int = 4
) -> DataFrame:
    """Cluster the power tags' daily load shapes into typical usage patterns."""
    readings_df = sensors.get_finite_readings(*read_telemetry(spark, folder), POWER)
    return load_shapes.cluster_shapes(
        load_shapes.compute_daily_shapes(readings_df), num_clusters
    )


def power_temperature_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each power tag's load on building temperature, controlling for time of day."""
    return power.fit_temperature_response(*read_telemetry(spark, folder))


def forecast_hourly_power(
    spark: SparkSession, folder: str, *, start: datetime = datetime(2026, 2, 23)
) -> DataFrame:
    """Return forecast and actual hourly load per power tag for the week from `start`."""
    return power.forecast(*read_telemetry(spark, folder), start)


def sensor_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sensor-days by fault likelihood, with symptoms, to prioritize maintenance."""
    return faults.compute_fault_scores(*read_telemetry(spark, folder))
