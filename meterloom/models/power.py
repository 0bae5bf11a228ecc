"""Hourly load models per power tag, expressed as aggregations so all tags are fitted at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.domain import POWER, TEMPERATURE, Dimensions, Period
from meterloom.functions.time import (
    HOUR,
    timestamp_literal,
    iso_weekday,
    hour_of_day_slot,
    in_period,
)
from meterloom.operators import sensors
from meterloom.operators.kernels import FLAT_SPAN

HOURS_PER_WEEK = 168

# Weeks of history at which a day-of-week median gets the same weight as the weekday/weekend median.
WEEKDAY_PRIOR = 8


def fit_temperature_response(
    measurements: DataFrame, dimensions: Dimensions, min_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Fit the least-squares slope of each power tag's load against its building's temperature.

    The model has an intercept for each time slot of the weekly baseline. Demeaning both variables
    within each slot removes those intercepts (the Frisch-Waugh-Lovell theorem), leaving one slope
    to estimate. The slope is null if the temperature never varies within a slot.
    """

    def get_hourly_means(measure: str, output_column: str, *keys: str) -> DataFrame:
        readings = sensors.get_finite_readings(measurements, dimensions, measure)
        return sensors.compute_hourly_means(readings, *keys).withColumnRenamed(
            "value", output_column
        )

    regression_sums = (
        get_hourly_means(POWER, "load", "building_id", "tag_id")
        .join(
            get_hourly_means(TEMPERATURE, "temperature", "building_id"),
            ["building_id", "hour_start"],
        )
        .groupBy("tag_id", hour_of_day_slot("hour_start"))
        .agg(
            F.count("*").alias("hour_count"),
            F.regr_sxx("load", "temperature").alias("xx"),
            F.regr_sxy("load", "temperature").alias("xy"),
            F.regr_syy("load", "temperature").alias("yy"),
            (F.max("temperature") - F.min("temperature")).alias("span"),
        )
        .groupBy("tag_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("hour_count", "xx", "xy", "yy")
            ),
            F.max("span").alias("span"),
        )
    )
    slope = F.when(F.col("span") >= FLAT_SPAN, F.try_divide("xy", "xx"))
    residual_ss = F.greatest(
        F.col("yy") - F.zeroifnull(slope) * F.col("xy"), F.lit(0.0)
    )
    return regression_sums.filter(F.col("hour_count") >= min_hours).select(
        "tag_id",
        "hour_count",
        slope.alias("slope"),
        F.sqrt(F.col("yy") / F.col("hour_count")).alias("rmse_routine"),
        F.sqrt(residual_ss / F.col("hour_count")).alias("rmse_model"),
    )


def forecast(
    measurements: DataFrame,
    dimensions: Dimensions,
    start: datetime,
    horizon_hours: int = HOURS_PER_WEEK,
    min_training_hours: int = 2 * HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast each power tag's hourly mean from `start` (on the hour), using only earlier readings.

    The forecast is the median load for that hour and day type (weekday or weekend), blended with
    the day-of-week median, whose weight grows with its sample size. All earlier hours are used for
    training, and medians make the model robust to sensor faults. `actual` is the measured value, if
    any, and `baseline` is the tag's mean over the training period.
    """
    observed = measurements.filter(
        in_period("timestamp", Period(end=start + horizon_hours * HOUR))
    )
    hourly = sensors.compute_hourly_means(
        sensors.get_finite_readings(observed, dimensions, POWER), "tag_id"
    )
    horizon = F.sequence(
        timestamp_literal(start),
        timestamp_literal(start + (horizon_hours - 1) * HOUR),
        F.lit(HOUR),
    )
    forecast_grid = sensors.get_active_tags(dimensions, POWER).select(
        "tag_id", F.explode(horizon).alias("hour_start")
    )

    hour_start = F.col("hour_start")
    is_training = F.col("hour_start") < timestamp_literal(start)
    training_load = F.when(is_training, F.col("actual"))
    tag_window = Window.partitionBy("tag_id")
    slot_window = Window.partitionBy("tag_id", "slot")
    weekday_window = Window.partitionBy("tag_id", "slot", "weekday")
    slot_median = F.coalesce(F.median(training_load).over(slot_window), "baseline")
    num_weeks = F.count(training_load).over(weekday_window)
    weekday_effect = F.zeroifnull(
        F.median(training_load).over(weekday_window) - F.col("usual")
    )
    # Repartition by tag once (24 rows per tag per day) so all the windows reuse the same shuffle.
    return (
        hourly.unionByName(forecast_grid, allowMissingColumns=True)
        .repartition("tag_id")
        .groupBy("tag_id", "hour_start")
        .agg(F.max("value").alias("actual"))
        .withColumns(
            {
                "baseline": F.avg(training_load).over(tag_window),
                "trained": F.count(training_load).over(tag_window),
            }
        )
        .filter(F.col("trained") >= max(min_training_hours, 1))
        .withColumns(
            {"slot": hour_of_day_slot(hour_start), "weekday": iso_weekday(hour_start)}
        )
        .withColumn("usual", slot_median)
        .withColumn(
            "forecast",
            F.col("usual") + weekday_effect * num_weeks / (num_weeks + WEEKDAY_PRIOR),
        )
        .filter(~is_training)
        .select("tag_id", "hour_start", "forecast", "actual", "baseline")
    )
