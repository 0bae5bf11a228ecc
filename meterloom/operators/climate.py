"""Indoor climate: local-day rollups, temperature-humidity joins, excursions and sensor drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.domain import HUMIDITY, TEMPERATURE, Dimensions
from meterloom.execution import materialize
from meterloom.functions.time import HALF_HOUR, HOUR, MINUTE, time_bucket, day_of
from meterloom.functions.values import first_match
from meterloom.operators import ranking, sensors, series
from meterloom.operators.joins import lookup_join, hint_shuffle_join


def aggregate_by_local_day(rollup_rows: DataFrame, time_zone: str) -> DataFrame:
    """Merge rollup statistics into days in `time_zone`, equivalent to aggregating raw readings.

    Buckets must not span local midnight. Variances are combined around the daily mean, which
    avoids precision loss when the values are large and their spread is small.
    """
    group_keys = ("local_date", *sensors.TAG_FOREIGN_KEYS)
    day_window = Window.partitionBy(*group_keys)
    count = F.col("sample_count")
    mean = F.col("avg_value")
    within_bucket = (count - 1) * F.zeroifnull("stddev_value") ** 2
    between_buckets = count * (mean - F.col("day_mean")) ** 2
    variance = F.try_divide(F.sum(within_bucket + between_buckets), F.sum(count) - 1)
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "time_bucket")
    return (
        rollup_rows.withColumn("local_date", day_of(local_time))
        .withColumn(
            "day_mean",
            F.sum(mean * count).over(day_window) / F.sum(count).over(day_window),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("bucket_count"),
            F.first("day_mean").alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum(count).alias("sample_count"),
            F.sqrt(variance).alias("stddev_value"),
        )
    )


def with_latest_humidity(
    measurements: DataFrame, dimensions: Dimensions, max_age: timedelta = HALF_HOUR
) -> DataFrame:
    """As-of join each temperature reading to its location's latest humidity within `max_age`.

    Humidity timestamp ties resolve to the lowest tag id. Both measure types share one window per
    location and time slice; humidity readings near a slice's end are replicated to the next slice.
    """
    readings = sensors.get_active_readings(
        measurements, dimensions, TEMPERATURE, HUMIDITY
    )
    width = max(series.choose_slice_width(measurements), max_age)
    is_humidity = F.col("measure_type_name") == HUMIDITY
    expires_at = F.col("timestamp") + F.lit(max_age)
    next_slice = F.col("own_slice") + F.lit(width)
    slices = F.when(
        is_humidity & (expires_at >= next_slice), F.array("own_slice", next_slice)
    )
    running_window = (
        Window.partitionBy("location_id", "slice_start")
        .orderBy("timestamp", F.desc("is_humidity"), F.desc("tag_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    humidity_columns = {
        "humidity_tag_id": "tag_id",
        "humidity_timestamp": "timestamp",
        "humidity": "value",
    }
    latest_humidity = {
        name: F.last(
            F.when(F.col("is_humidity"), F.col(source)), ignorenulls=True
        ).over(running_window)
        for name, source in humidity_columns.items()
    }
    is_recent = F.col("humidity_timestamp") + F.lit(max_age) >= F.col("timestamp")
    return (
        readings.withColumns(
            {"own_slice": time_bucket("timestamp", width), "is_humidity": is_humidity}
        )
        .withColumn("slice_start", F.explode(slices.otherwise(F.array("own_slice"))))
        .withColumns(latest_humidity)
        .filter(~F.col("is_humidity"))
        .select(
            "tag_id",
            "timestamp",
            "location_id",
            F.col("value").alias("temperature"),
            *(F.when(is_recent, F.col(name)).alias(name) for name in latest_humidity),
        )
    )


def join_climate_readings(
    temperatures: DataFrame, humidities: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Range join temperature and humidity readings taken at the same location within `tolerance`.

    The join keys are location and time bin, so only the same and adjacent bins are compared.
    """
    bin_width = max(tolerance, timedelta(seconds=1))

    def prepare_join_side(readings: DataFrame, measure: str) -> DataFrame:
        return readings.select(
            "location_id",
            time_bucket("timestamp", bin_width).alias("cell"),
            F.col("tag_id").alias(f"{measure}_tag_id"),
            F.col("timestamp").alias(f"{measure}_timestamp"),
            F.col("value").alias(measure),
        )

    time_bin = F.col("cell")
    temperature_time = F.col("temperature_timestamp")
    candidate_bins = F.explode(
        F.array(time_bin - F.lit(bin_width), time_bin, time_bin + F.lit(bin_width))
    )
    return (
        prepare_join_side(temperatures, "temperature")
        .withColumn("cell", candidate_bins)
        .join(
            hint_shuffle_join(prepare_join_side(humidities, "humidity")),
            ["location_id", "cell"],
        )
        .filter(
            F.abs(F.col("humidity_timestamp") - temperature_time) <= F.lit(tolerance)
        )
        .drop("cell")
    )


def find_temperature_excursions(
    measurements: DataFrame,
    dimensions: Dimensions,
    low: float = 18.0,
    high: float = 26.0,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Find periods in which a temperature sensor stayed below `low` or above `high`."""
    readings = sensors.get_finite_readings(measurements, dimensions, TEMPERATURE)
    state = F.when(F.col("value") < low, -1).when(F.col("value") > high, 1).otherwise(0)
    is_cold = F.col("state") < 0
    return series.runs(readings, state, F.col("state") != 0, max_gap).select(
        "tag_id",
        "started",
        "ended",
        first_match({"cold": is_cold}).otherwise("hot").alias("direction"),
        "sample_count",
        F.when(is_cold, F.col("min_value"))
        .otherwise(F.col("max_value"))
        .alias("extreme_value"),
    )


def compute_sensor_drift(
    measurements: DataFrame,
    dimensions: Dimensions,
    tolerance: float = 1.5,
    min_tags: int = 3,
) -> DataFrame:
    """Compare each temperature tag's daily mean with the median daily mean at its location."""
    group_keys = ["location_id", "reading_date"]
    daily_means = materialize(
        sensors.get_finite_readings(measurements, dimensions, TEMPERATURE)
        .groupBy("tag_id", "location_id", day_of("timestamp").alias("reading_date"))
        .agg(F.avg("value").alias("day_mean"))
    )
    medians = (
        ranking.compute_medians(daily_means, group_keys, "day_mean")
        .filter(F.col("group_size") >= min_tags)
        .withColumn("group_median", (F.col("lower_median") + F.col("upper_median")) / 2)
    )
    deviation = F.round(F.abs(F.col("day_mean") - F.col("group_median")), 6)
    return lookup_join(daily_means, medians, group_keys, spread_by="tag_id").select(
        "tag_id",
        "reading_date",
        "location_id",
        F.col("group_size").alias("tag_count"),
        "day_mean",
        "group_median",
        (deviation > tolerance).alias("drifting"),
    )
