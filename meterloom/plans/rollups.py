"""The five rollups and the dashboard, computed directly from the exported readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import HUMID_5MIN, POWER_1MIN, TEMP_1MIN, TEMP_5MIN
from meterloom.functions.time import DAY, HOUR
from meterloom.operators import rollups
from meterloom.plans.common import AS_OF
from meterloom.sources.exports import read_telemetry
from meterloom.store import dashboard_view


def temp_1min(spark: SparkSession, folder: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute temperature mean, min, max, count and stddev per location in 1-minute buckets."""
    return rollups.build_statistics_rollup(
        *read_telemetry(spark, folder), as_of, TEMP_1MIN
    )


def temp_5min(spark: SparkSession, folder: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute temperature statistics per location in 5-minute buckets from the raw readings."""
    return rollups.build_statistics_rollup(
        *read_telemetry(spark, folder), as_of, TEMP_5MIN
    )


def humid_5min(spark: SparkSession, folder: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute humidity mean, min, max, count and stddev per location in 5-minute buckets."""
    return rollups.build_statistics_rollup(
        *read_telemetry(spark, folder), as_of, HUMID_5MIN
    )


def power_1min(spark: SparkSession, folder: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute power mean, min, max, count and stddev per location in 1-minute buckets."""
    return rollups.build_statistics_rollup(
        *read_telemetry(spark, folder), as_of, POWER_1MIN
    )


def integrated_power_30min(
    spark: SparkSession, folder: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each energy meter's last reading per 30-minute bucket, with a reset flag."""
    return rollups.build_counter_rollup(*read_telemetry(spark, folder), as_of)


def bucket_stats(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF,
    widths: Sequence[timedelta] = (HOUR, DAY),
) -> DataFrame:
    """Compute statistics for every measure type at several bucket widths in a single scan."""
    return rollups.compute_statistics_by_width(
        *read_telemetry(spark, folder), as_of, widths
    )


def bi_dashboard(spark: SparkSession, folder: str, *, as_of: date = AS_OF) -> DataFrame:
    """Union all five rollups into the dashboard schema and register the result as a temp view."""
    dashboard_df = rollups.build_dashboard_from_readings(
        *read_telemetry(spark, folder), as_of
    )
    dashboard_df.createOrReplaceTempView(dashboard_view.DEFAULT_VIEW_NAME)
    return spark.table(dashboard_view.DEFAULT_VIEW_NAME)
