"""Data profiling summaries of measurements by month, tag and day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import STORABLE_PERIOD, Period
from meterloom.functions.time import day_of, month_of
from meterloom.functions.values import is_finite
from meterloom.operators.joins import lookup_join

# 2^14 registers per sketch give distinct counts a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# The rank error of approximate quantiles is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize_monthly_partitions(
    measurements: DataFrame, period: Period = STORABLE_PERIOD
) -> DataFrame:
    """Return the partition name, range and statistics for each month in `period`, even if empty."""
    start_date = F.lit(period.start.replace(day=1))
    end_date = F.lit(period.end - timedelta(days=1))
    months = measurements.sparkSession.range(1).select(
        F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH"))).alias(
            "range_start"
        )
    )
    day_bit = F.expr("shiftleft(1L, dayofmonth(to_date(timestamp)))")
    monthly_stats = (
        measurements.groupBy(month_of("timestamp").alias("range_start"), "tag_id")
        .agg(
            F.count("*").alias("readings"),
            F.bit_or(day_bit).alias("days"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("range_start")
        .agg(
            F.sum("readings").alias("row_count"),
            F.count("*").alias("tag_count"),
            F.bit_count(F.bit_or("days")).cast("long").alias("day_count"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        )
    )
    partition_name = F.format_string(
        "measurements_%04d_%02d", F.year("range_start"), F.month("range_start")
    )
    return months.join(monthly_stats, "range_start", "left").select(
        partition_name.alias("partition_name"),
        "range_start",
        F.add_months("range_start", 1).alias("range_end"),
        *(
            F.zeroifnull(column).alias(column)
            for column in ("row_count", "tag_count", "day_count")
        ),
        "first_timestamp",
        "last_timestamp",
    )


def summarize_tags_by_month(measurements: DataFrame) -> DataFrame:
    """Return the row count, timestamp range and latest value per tag and month."""
    return measurements.groupBy(
        "tag_id", month_of("timestamp").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("newest"),
        F.max_by("value", "timestamp").alias("newest_value"),
    )


def estimate_reporting_tags(measurements: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting tags per day and per trailing seven-day window.

    The readings are scanned once: weekly counts come from the union of daily HyperLogLog sketches.
    """
    daily_sketches = measurements.groupBy(day_of("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("tag_id", SKETCH_LOG_SIZE).alias("tags"),
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("days_ahead")
    is_same_day = F.col("days_ahead") == 0
    return (
        daily_sketches.select("*", day_offsets)
        .groupBy(F.date_add("day", "days_ahead").alias("reading_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("reading_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("tags"))).alias("tags_day"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("tags_week"),
        )
        .filter(F.col("reading_count").isNotNull())
    )


def estimate_value_percentiles(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of active tags' finite readings per building, measure type and month."""
    active_tags = tags.filter("is_active").select(
        "tag_id", "building_id", "measure_type_id"
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            measurements.filter(is_finite()),
            active_tags,
            "tag_id",
            spread_by="timestamp",
        )
        .groupBy(
            "building_id", "measure_type_id", month_of("timestamp").alias("month_start")
        )
        .agg(F.count("*").alias("sample_count"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )
