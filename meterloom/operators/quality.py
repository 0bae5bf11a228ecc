"""Data quality checks on stored readings: orphans, gaps, completeness, stuck values and spikes."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import Period
from meterloom.execution import materialize
from meterloom.functions.time import HOUR, MINUTE, day_of, interval_seconds, in_period
from meterloom.functions.values import first_match
from meterloom.operators import kernels, ranking, series
from meterloom.operators.deliveries import bounds_as_doubles
from meterloom.operators.joins import lookup_join, hint_shuffle_join


def audit_readings(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Report the status and counts of readings outside current bounds per tag id in either table."""
    bounds = tags.select("tag_id", *bounds_as_doubles())
    reading_stats = (
        lookup_join(measurements, bounds, "tag_id", spread_by="timestamp", how="left")
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_if(F.col("value") < F.col("min_value")).alias("below_minimum"),
            F.count_if(F.col("value") > F.col("max_value")).alias("above_maximum"),
        )
    )
    known_tags = tags.select(
        "tag_id", F.col("is_active").eqNullSafe(True).alias("active")
    )
    status = first_match(
        {
            "orphan": F.col("active").isNull(),
            "silent": F.col("reading_count").isNull(),
            "inactive": ~F.col("active"),
        }
    )
    return (
        reading_stats.join(known_tags, "tag_id", "full")
        .select(
            "tag_id",
            status.otherwise("active").alias("status"),
            *reading_stats.columns[1:],
        )
        .fillna(0, ["reading_count", "below_minimum", "above_maximum"])
    )


def find_gaps(
    measurements: DataFrame, factor: int = 3, min_gap: timedelta = MINUTE
) -> DataFrame:
    """Find gaps longer than both `min_gap` and `factor` times the tag's median interval."""
    (intervals, counts), interval = series.compute_reading_intervals(
        measurements
    ), F.col("pause")
    medians = ranking.compute_medians(counts, ["tag_id"], "pause", copies="copies")
    tag_medians = materialize(medians.select("tag_id", "lower_median"))
    return (
        lookup_join(
            intervals.filter(interval > F.lit(min_gap)),
            tag_medians,
            "tag_id",
            spread_by="timestamp",
        )
        .filter(interval > F.col("lower_median") * factor)
        .select(
            "tag_id",
            (F.col("timestamp") - interval).alias("gap_start"),
            F.col("timestamp").alias("gap_end"),
            interval_seconds(interval).alias("gap_seconds"),
            interval_seconds(F.col("lower_median")).alias("usual_seconds"),
        )
    )


def compute_completeness(
    measurements: DataFrame, tags: DataFrame, period: Period
) -> DataFrame:
    """Count readings and covered clock hours for each active tag on each day in `period`."""
    hour_bit = F.expr("shiftleft(1, hour(timestamp))")
    observed = (
        measurements.filter(in_period("timestamp", period))
        .groupBy("tag_id", day_of("timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_covered"),
        )
    )
    dates = [
        period.start + timedelta(days=n)
        for n in range((period.end - period.start).days)
    ]
    expected = tags.filter("is_active").select(
        "tag_id", F.explode(F.lit(dates)).alias("reading_date"), "building_id"
    )
    hours = F.col("hours_covered")
    status = first_match({"complete": hours == 24, "missing": hours == 0}).otherwise(
        "partial"
    )
    return (
        expected.join(hint_shuffle_join(observed), ["tag_id", "reading_date"], "left")
        .fillna(0, ["reading_count", "hours_covered"])
        .withColumn("status", status)
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 6, min_duration: timedelta = 3 * HOUR
) -> DataFrame:
    """Find runs of identical consecutive sensor values, regardless of gaps between readings."""
    is_stuck = (F.col("sample_count") >= min_readings) & (
        F.col("ended") >= F.col("started") + F.lit(min_duration)
    )
    return series.runs(readings, F.col("value"), is_stuck).select(
        "tag_id", "started", "ended", F.col("state").alias("value"), "sample_count"
    )


def detect_spikes(
    readings: DataFrame, window_size: int = 48, z_threshold: float = 4.0
) -> DataFrame:
    """Find outliers in finite `readings` by z-score over each tag's previous `window_size` readings.

    Readings with an incomplete or zero-variance window are skipped.

    Spark recomputes sliding window frames for every row, which is several times slower than
    NumPy here. Readings are range-partitioned, so a high-volume tag spans many tasks. Each task
    emits its first and last `window_size` rows, and a small second pass evaluates the first ones.
    """
    schema = (
        "tag_id bigint, timestamp timestamp_ntz, value double, role string, "
        "baseline_mean double, baseline_stddev double"
    )

    def scan_partitions(partitioned: DataFrame) -> DataFrame:
        sorted_rows = partitioned.sortWithinPartitions("tag_id", "timestamp")
        return sorted_rows.mapInArrow(
            partial(kernels.find_spikes, window_size, z_threshold), schema
        )

    columns = ("tag_id", "timestamp", "value")
    role = F.col("role")
    first_pass = materialize(
        scan_partitions(
            readings.select(*columns).repartitionByRange("tag_id", "timestamp")
        )
    )
    second_pass = scan_partitions(
        first_pass.filter(role != "spike").select(*columns).repartition("tag_id")
    )
    head_rows = second_pass.join(
        first_pass.filter(role == "head"), ["tag_id", "timestamp"], "left_semi"
    )
    return first_pass.unionByName(head_rows).filter(role == "spike").drop("role")
