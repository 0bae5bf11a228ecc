"""Resample, downsample and pivot time series for plotting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.domain import HUMIDITY, POWER, TEMPERATURE, Dimensions
from meterloom.functions.time import (
    HALF_HOUR,
    HOUR,
    MINUTE,
    time_bucket,
    interval_seconds,
)
from meterloom.operators import rollups, sensors

WIDE_COLUMNS = {"temperature": TEMPERATURE, "humidity": HUMIDITY, "power": POWER}


def resample(
    readings: DataFrame, step: timedelta = 15 * MINUTE, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Resample each tag to multiples of `step`, interpolating linearly over gaps up to `max_gap`.

    Only the first and last reading in a bucket can be adjacent to a grid point, so each series is
    reduced to those readings before it is sorted.
    """
    buckets = readings.groupBy(
        "tag_id", time_bucket("timestamp", step).alias("cell")
    ).agg(
        F.min("timestamp").alias("to_time"),
        F.min_by("value", "timestamp").alias("to_value"),
        F.max("timestamp").alias("last_time"),
        F.max_by("value", "timestamp").alias("last_value"),
    )
    window = Window.partitionBy("tag_id").orderBy("cell")
    lag_columns = {
        "from_cell": "cell",
        "from_time": "last_time",
        "from_value": "last_value",
    }
    segments = buckets.withColumns(
        {alias: F.lag(source).over(window) for alias, source in lag_columns.items()}
    )

    gap = F.col("to_time") - F.col("from_time")
    segment_grid = F.sequence(F.col("from_cell") + F.lit(step), "cell", F.lit(step))
    grid_times = F.when(gap <= F.lit(max_gap), segment_grid).when(
        F.col("to_time") == F.col("cell"), F.array("cell")
    )
    is_interpolated = F.col("grid_time") != F.col("to_time")
    fraction = interval_seconds(
        F.col("grid_time") - F.col("from_time")
    ) / interval_seconds(gap)
    interpolated_value = (
        F.col("from_value") + (F.col("to_value") - F.col("from_value")) * fraction
    )
    return segments.withColumn("grid_time", F.explode(grid_times)).select(
        "tag_id",
        "grid_time",
        F.when(is_interpolated, interpolated_value)
        .otherwise(F.col("to_value"))
        .alias("value"),
        is_interpolated.alias("interpolated"),
    )


def downsample(
    measurements: DataFrame, bucket_width: timedelta = 12 * HOUR
) -> DataFrame:
    """Return the first, last, minimum and maximum reading per tag and time bucket.

    A line chart of these points looks like the full series when a bucket is one pixel wide (M4
    aggregation, Jugel et al., VLDB 2014). Ties on value are broken by the earliest timestamp.
    """
    reading = F.struct("timestamp", "value")
    aggregations = {
        "is_first": F.min(reading),
        "is_last": F.max(reading),
        "is_min": F.min_by(reading, F.struct("value", "timestamp")),
        "is_max": F.min_by(reading, F.struct(-F.col("value"), "timestamp")),
    }
    return (
        measurements.groupBy(
            "tag_id", time_bucket("timestamp", bucket_width).alias("slot_start")
        )
        .agg(*(expr.alias(flag) for flag, expr in aggregations.items()))
        .withColumn("chosen", F.explode(F.array_distinct(F.array(*aggregations))))
        .select(
            "tag_id",
            "chosen.timestamp",
            "slot_start",
            "chosen.value",
            *(
                (F.col(f"{flag}.timestamp") == F.col("chosen.timestamp")).alias(flag)
                for flag in aggregations
            ),
        )
    )


def pivot_measures(
    measurements: DataFrame,
    dimensions: Dimensions,
    as_of: date,
    bucket_width: timedelta = HALF_HOUR,
) -> DataFrame:
    """Pivot mean temperature, humidity and power into columns, per location and time bucket."""
    recent = rollups.filter_to_lookback(measurements, as_of)
    readings = sensors.get_active_readings(recent, dimensions, *WIDE_COLUMNS.values())
    keys = ("half_hour_bucket", "building_id", "location_id")
    means = (
        F.avg(F.when(F.col("measure_type_name") == measure, F.col("value"))).alias(
            column
        )
        for column, measure in WIDE_COLUMNS.items()
    )
    pivoted = readings.groupBy(
        time_bucket("timestamp", bucket_width).alias(keys[0]), *keys[1:]
    ).agg(*means, F.count("*").alias("sample_count"))
    return sensors.with_dimension_names(pivoted, dimensions, keys[0]).select(
        *keys, "building_name", "location_name", "floor", *WIDE_COLUMNS, "sample_count"
    )
