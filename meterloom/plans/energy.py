"""Reports on energy consumption and power demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators import energy, rollups
from meterloom.plans.common import AS_OF
from meterloom.sources.exports import read_telemetry


def _load_consumption_deltas(
    spark: SparkSession, folder: str, as_of: date
) -> DataFrame:
    return energy.compute_consumption_deltas(
        rollups.placed_closings(*read_telemetry(spark, folder), as_of)
    )


def energy_consumption_30min(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute consumption between each meter's half-hourly closing values, handling resets."""
    closing_value = F.col("last_value").alias("closing_value")
    return _load_consumption_deltas(spark, folder, as_of).select(
        "tag_id", "half_hour_bucket", closing_value, "consumption", "elapsed_minutes"
    )


def energy_monthly_hierarchy(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Roll up monthly consumption at the location, floor, building and estate levels."""
    return energy.rollup_monthly_consumption(
        _load_consumption_deltas(spark, folder, as_of)
    )


def counter_reset_causes(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Classify counter drops as monthly resets, replacements or dips that inflate consumption."""
    return energy.classify_resets(
        rollups.placed_closings(*read_telemetry(spark, folder), as_of)
    )


def peak_demand_monthly(
    spark: SparkSession, folder: str, *, peaks: int = 3
) -> DataFrame:
    """Return the peak-demand half hours per building and month, which drive demand charges."""
    return energy.find_monthly_peaks(*read_telemetry(spark, folder), peaks)


def power_to_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate power into daily energy, time-weighted so bursts of readings do not bias it."""
    return energy.integrate_daily_energy(*read_telemetry(spark, folder)).drop(
        "location_id"
    )


def meter_power_reconciliation(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare metered and integrated energy. A ratio far from 1 suggests a miscalibrated meter."""
    return energy.reconcile_energy(*read_telemetry(spark, folder), as_of)


def weekly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each building's typical load by day of week and hour of day."""
    return energy.compute_weekly_profile(*read_telemetry(spark, folder))


def load_duration_curve(
    spark: SparkSession, folder: str, *, step_percent: int = 5
) -> DataFrame:
    """Compute each power tag's exact load percentiles, peak to base, for equipment sizing."""
    return energy.compute_duration_curve(*read_telemetry(spark, folder), step_percent)
