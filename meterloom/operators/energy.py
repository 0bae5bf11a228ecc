"""Energy consumption and power demand, from cumulative meters and power readings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.domain import POWER, Dimensions, lookback_start
from meterloom.functions.time import (
    DAY,
    HALF_HOUR,
    HOUR,
    time_bucket,
    day_of,
    iso_weekday,
    month_of,
    interval_seconds,
)
from meterloom.functions.values import switch
from meterloom.operators import ranking, rollups, sensors, series

# Maximum time a power reading is carried forward when no other reading follows it.
MAX_HOLD = HOUR


def compute_consumption_deltas(closing_readings: DataFrame) -> DataFrame:
    """Add `consumption`, `elapsed_minutes` and `reset` since the meter's previous closing reading.

    A counter decrease is treated as a reset to zero. All three are null on a meter's first row.
    """
    meter_window = rollups.meter_history_window()
    value = F.col("last_value")
    prev_value = F.lag("last_value").over(meter_window)
    elapsed = F.col("half_hour_bucket") - F.lag("half_hour_bucket").over(meter_window)
    return closing_readings.withColumns(
        {
            "consumption": F.when(prev_value > value, value).otherwise(
                value - prev_value
            ),
            "elapsed_minutes": elapsed.cast("interval minute").cast("long"),
            "reset": prev_value > value,
        }
    )


def classify_resets(
    closing_readings: DataFrame, outage_threshold: timedelta = DAY
) -> DataFrame:
    """Return each drop in a meter's closing reading, with adjacent readings and a likely `cause`.

    "dip": after any length of time, the meter recovers its previous level with a jump of at least
    half the drop. It never reset, so `compute_consumption_deltas` double-counts its reading.
    "unconfirmed": the drop occurred in a gap longer than `outage_threshold`, or has no later
    reading yet. "month_start": the first closing reading of a month. "replaced": any other
    persistent drop.
    """
    meter_window = rollups.meter_history_window()
    running_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_window = Window.partitionBy("tag_id", "stretch")
    bucket, value, prev_value = map(
        F.col, ("half_hour_bucket", "value", "value_before")
    )
    after_outage = bucket - F.col("bucket_before") > F.lit(outage_threshold)
    transitions = closing_readings.select(
        "tag_id",
        bucket,
        "building_id",
        F.lag(bucket).over(meter_window).alias("bucket_before"),
        F.lag("last_value").over(meter_window).alias("value_before"),
        F.col("last_value").alias("value"),
        F.lead("last_value").over(meter_window).alias("value_next"),
    )

    # A drop starts a new segment, unless the reading has not increased since the previous drop.
    was_decreasing = F.last(
        F.when(prev_value != value, prev_value > value), ignorenulls=True
    ).over(preceding_window)
    is_segment_start = (prev_value > value) & ~F.coalesce(was_decreasing, F.lit(False))
    baseline = F.min_by(prev_value, bucket).over(segment_window)
    is_recovery_jump = ~after_outage & (
        2 * (value - prev_value) >= F.col("level") - F.col("bottom")
    )
    cause = (
        F.when(
            F.min_by(is_recovery_jump, F.when(value >= F.col("level"), bucket)).over(
                segment_window
            ),
            "dip",
        )
        .when(after_outage, "unconfirmed")
        .when(month_of("bucket_before") < month_of(bucket), "month_start")
        .when(F.col("value_next").isNull(), "unconfirmed")
        .otherwise("replaced")
    )
    return (
        transitions.withColumn("begins", is_segment_start)
        .withColumn("stretch", F.count_if("begins").over(running_window))
        .withColumns({"level": baseline, "bottom": F.min(value).over(segment_window)})
        .select(*transitions.columns, cause.alias("cause"))
        .filter(prev_value > value)
    )


def _aggregate_by_meter(deltas: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate deltas per meter, so counting a group's meters needs no distinct count."""
    return (
        deltas.filter(F.col("consumption").isNotNull())
        .groupBy("tag_id", *keys)
        .agg(
            F.sum("consumption").alias("consumption"),
            F.count_if("reset").alias("resets"),
        )
    )


def rollup_monthly_consumption(deltas: DataFrame) -> DataFrame:
    """Roll up monthly consumption to each `level`: location, floor, building and estate."""
    hierarchy = ("month_start", "building_id", "floor", "location_id")
    level_by_grouping_id = {
        0b000: "location",
        0b001: "floor",
        0b011: "building",
        0b111: "estate",
    }
    return (
        _aggregate_by_meter(
            deltas, month_of("half_hour_bucket").alias("month_start"), *hierarchy[1:]
        )
        .groupingSets([hierarchy[:depth] for depth in (4, 3, 2, 1)], *hierarchy)
        .agg(
            F.grouping_id().alias("grouping"),
            F.sum("consumption").alias("consumption"),
            F.count("*").alias("meter_count"),
            F.sum("resets").alias("reset_count"),
        )
        .withColumn("level", switch("grouping", level_by_grouping_id))
        .select(
            "month_start",
            "level",
            *hierarchy[1:],
            "consumption",
            "meter_count",
            "reset_count",
        )
    )


def compute_building_loads(
    measurements: DataFrame, dimensions: Dimensions, width: timedelta
) -> DataFrame:
    """Compute each building's `load` per `time_bucket` as the sum of its power tags' means.

    Averaging per tag first avoids overweighting sensors with a higher sampling rate.
    """
    return (
        sensors.get_finite_readings(measurements, dimensions, POWER)
        .groupBy(
            "building_id",
            "tag_id",
            time_bucket("timestamp", width).alias("time_bucket"),
        )
        .agg(F.avg("value").alias("load"))
        .groupBy("building_id", "time_bucket")
        .agg(F.sum("load").alias("load"))
    )


def find_monthly_peaks(
    measurements: DataFrame, dimensions: Dimensions, top_n: int = 3
) -> DataFrame:
    """Return each building's `top_n` half-hour demands per month, with the monthly mean demand."""
    month_window = Window.partitionBy("building_id", "month_start")
    # Round so that floating-point summation order does not affect tie-breaking.
    rank = F.row_number().over(
        month_window.orderBy(F.round("demand", 6).desc(), "half_hour_bucket")
    )
    return (
        compute_building_loads(measurements, dimensions, HALF_HOUR)
        .withColumnsRenamed({"time_bucket": "half_hour_bucket", "load": "demand"})
        .withColumn("month_start", month_of("half_hour_bucket"))
        .select(
            "building_id",
            "month_start",
            rank.alias("peak_rank"),
            "half_hour_bucket",
            "demand",
            F.avg("demand").over(month_window).alias("mean_demand"),
        )
        .filter(F.col("peak_rank") <= top_n)
    )


def compute_weekly_profile(
    measurements: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Aggregate each building's hourly load by weekday and hour, excluding hours with no readings."""
    return (
        compute_building_loads(measurements, dimensions, HOUR)
        .groupBy(
            "building_id",
            iso_weekday("time_bucket").alias("iso_weekday"),
            F.hour("time_bucket").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("load").alias("mean_load"),
            F.min("load").alias("min_load"),
            F.max("load").alias("max_load"),
        )
    )


def compute_duration_curve(
    measurements: DataFrame, dimensions: Dimensions, step_percent: int = 5
) -> DataFrame:
    """Compute the exact load each power tag reaches or exceeds in each percentage of its readings."""
    readings = sensors.get_finite_readings(measurements, dimensions, POWER)
    descending_rank = F.expr("greatest((group_size * share_percent + 99) div 100, 1)")
    return (
        ranking.rank_distinct_values(readings, ["tag_id"], "value")
        .withColumn(
            "share_percent", F.explode(F.lit(list(range(0, 101, step_percent))))
        )
        .filter(ranking.contains_rank(F.col("group_size") - descending_rank + 1))
        .select(
            "tag_id",
            "share_percent",
            F.col("value").alias("load_value"),
            F.col("group_size").alias("sample_count"),
        )
    )


def integrate_daily_energy(
    measurements: DataFrame, dimensions: Dimensions, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Integrate power (kW) into daily energy per tag, using a zero-order hold of up to `max_hold`.

    Each time slice is first integrated independently up to its last reading. A second step, over
    one row per slice, integrates that last reading and splits intervals that cross midnight.
    """
    readings, slice_window = series.assign_time_slices(
        sensors.get_finite_readings(measurements, dimensions, POWER)
    )
    time_to_next = F.lead("timestamp").over(slice_window) - F.col("timestamp")
    zero_interval = F.lit(timedelta(0))
    hold_limit = F.lit(max_hold)
    slice_totals = (
        readings.withColumn(
            "held", F.least(F.coalesce(time_to_next, zero_interval), hold_limit)
        )
        .groupBy("tag_id", "slice_start", "location_id")
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("value") * interval_seconds(F.col("held"))).alias("kilojoules"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.max_by("value", "timestamp").alias("last_value"),
        )
    )
    next_reading_time = F.lead("first_time").over(
        Window.partitionBy("tag_id").orderBy("slice_start")
    )
    day_offsets = F.sequence(F.lit(0), F.datediff(day_of("until"), day_of("last_time")))
    day_start = F.col("reading_date").cast("timestamp_ntz")
    tail_duration = F.least("until", day_start + F.lit(DAY)) - F.greatest(
        "last_time", day_start
    )
    is_same_day = F.col("days_on") == 0
    covered_duration = tail_duration + F.when(is_same_day, F.col("held")).otherwise(
        zero_interval
    )
    kilojoules = F.col("last_value") * interval_seconds(tail_duration)
    kilojoules += F.when(is_same_day, F.col("kilojoules")).otherwise(0.0)
    return (
        slice_totals.withColumn(
            "until", F.least(next_reading_time, F.col("last_time") + hold_limit)
        )
        .withColumn("days_on", F.explode(day_offsets))
        .withColumn("reading_date", F.date_add(day_of("last_time"), "days_on"))
        .filter(day_start < F.col("until"))
        .groupBy("tag_id", "location_id", "reading_date")
        .agg(
            interval_seconds(F.sum(covered_duration)).alias("covered_seconds"),
            (F.sum(kilojoules) / 3600).alias("energy_kwh"),
        )
        .withColumn(
            "mean_power", F.col("energy_kwh") / (F.col("covered_seconds") / 3600)
        )
    )


def reconcile_energy(
    measurements: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Compare metered energy with integrated power readings per location and day."""
    group_keys = ["location_id", "reading_date"]
    deltas = compute_consumption_deltas(
        rollups.placed_closings(measurements, dimensions, as_of)
    )
    metered = _aggregate_by_meter(
        deltas, "location_id", day_of("half_hour_bucket").alias("reading_date")
    )
    integrated = integrate_daily_energy(measurements, dimensions).filter(
        F.col("reading_date") >= lookback_start(as_of)
    )
    return (
        metered.select(*group_keys, "consumption")
        .unionByName(
            integrated.select(*group_keys, "energy_kwh"), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("consumption").alias("metered_kwh"),
            F.sum("energy_kwh").alias("integrated_kwh"),
            F.count("consumption").alias("meter_count"),
            F.count("energy_kwh").alias("power_tag_count"),
        )
        .withColumn("ratio", F.try_divide("metered_kwh", "integrated_kwh"))
    )
