"""Time-bucket rollups of readings, and the dashboard that unions them.

Readings are grouped by ids only, so partial aggregation reduces high-volume tags before the shuffle
and dimension names are not shuffled. Names are joined after aggregation. Large rollups that will be
stored sorted use `build_partitioned_statistics` instead, which avoids a second shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.domain import (
    COUNTER_30MIN,
    STATISTICS_ROLLUPS,
    Dimensions,
    Period,
    Rollup,
    lookback_start,
)
from meterloom.execution import estimate_input_bytes, materialize, estimate_num_tasks
from meterloom.functions.time import time_bucket, in_period
from meterloom.functions.values import STATISTICS, statistics_aggregates, switch
from meterloom.operators import kernels, sensors
from meterloom.operators.joins import lookup_join, prefilter_by_keys
from meterloom.operators.sensors import LOCATION_COLUMNS

STATISTICS_COLUMNS = (
    "time_bucket",
    *LOCATION_COLUMNS,
    "measure_type_id",
    "measure_type_name",
    *STATISTICS,
)
CLOSING_COLUMNS = (
    "half_hour_bucket",
    *LOCATION_COLUMNS,
    "tag_id",
    "last_value",
    "last_timestamp",
)
BLOCK_SCHEMA = (
    "tag_id bigint, day date, timestamp array<timestamp_ntz>, value array<double>"
)

# Below this input size, a second shuffle is cheaper than packing readings into blocks.
ARRANGE_FROM_BYTES = 4 * 1024**2


def filter_to_lookback(measurements: DataFrame, as_of: date) -> DataFrame:
    """Filter readings to the rollup lookback period for `as_of`, with no upper bound."""
    return measurements.filter(in_period("timestamp", Period(lookback_start(as_of))))


def common_bucket_width(rollups: Sequence[Rollup]) -> timedelta:
    """Return the least common multiple of the rollups' bucket widths."""
    return timedelta.resolution * math.lcm(
        *(r.width // timedelta.resolution for r in rollups)
    )


def _with_time_bucket(
    readings: DataFrame, selector_column: str, widths: Mapping[object, timedelta]
) -> DataFrame:
    """Add `time_bucket`, choosing each row's bucket width by its value in `selector_column`."""
    bucket_columns = {key: f"_bucket_{key}" for key in widths}
    for key, width in widths.items():
        readings = readings.withColumn(
            bucket_columns[key], time_bucket("timestamp", width)
        )
    bucket = switch(
        selector_column, {key: F.col(name) for key, name in bucket_columns.items()}
    )
    return readings.withColumn("time_bucket", bucket).drop(*bucket_columns.values())


def _rollup_names_by_measure(rollups: Sequence[Rollup]) -> dict[str, Column]:
    measures = sorted({rollup.measure for rollup in rollups})
    return {
        m: F.lit([rollup.name for rollup in rollups if rollup.measure == m])
        for m in measures
    }


def compute_pooled_statistics(
    measurements: DataFrame, dimensions: Dimensions, rollups: Sequence[Rollup]
) -> DataFrame:
    """Compute statistics by `rollup_name`, time bucket and tag foreign keys in a single scan.

    Tags with the same building, location and measure type id are aggregated together.
    """
    rollup_names = _rollup_names_by_measure(rollups)
    tags = sensors.get_active_tags(dimensions, *rollup_names).withColumn(
        "rollup_name", F.explode(switch("measure_type_name", rollup_names))
    )
    tagged_readings = sensors.join_readings_to_tags(measurements, tags)
    return (
        _with_time_bucket(
            tagged_readings, "rollup_name", {r.name: r.width for r in rollups}
        )
        .groupBy("time_bucket", *sensors.TAG_FOREIGN_KEYS, "rollup_name")
        .agg(*statistics_aggregates())
    )


def build_statistics_rollups(
    measurements: DataFrame,
    dimensions: Dimensions,
    as_of: date,
    rollups: Sequence[Rollup] = STATISTICS_ROLLUPS,
) -> DataFrame:
    """Build several statistics rollups in one DataFrame, identified by `rollup_name`."""
    stats = compute_pooled_statistics(
        filter_to_lookback(measurements, as_of), dimensions, rollups
    )
    enriched = sensors.with_dimension_names(stats, dimensions, "time_bucket")
    return enriched.select("rollup_name", *STATISTICS_COLUMNS)


def should_prepartition(measurements: DataFrame) -> bool:
    return estimate_input_bytes(measurements) >= ARRANGE_FROM_BYTES


def _get_tags_and_readings(
    measurements: DataFrame, dimensions: Dimensions, as_of: date, *measures: str
) -> tuple[DataFrame, DataFrame]:
    """Return active tags for `measures` with dimension names, and readings prefiltered by tag."""
    tags = sensors.get_active_tags(dimensions, *measures).drop("measure_type_name")
    tags = materialize(
        sensors.with_dimension_names(tags, dimensions, "tag_id").drop("unit")
    )
    readings = filter_to_lookback(measurements, as_of).select(
        "tag_id", "timestamp", "value"
    )
    return tags, prefilter_by_keys(readings.dropna(subset="tag_id"), tags, "tag_id")


def build_partitioned_statistics(
    measurements: DataFrame,
    dimensions: Dimensions,
    as_of: date,
    *partition_columns: Column | str,
) -> DataFrame:
    """Like `build_statistics_rollups`, but range-partition each rollup by `partition_columns`.

    `partition_columns` is a sort order over `day` and columns from `LOCATION_COLUMNS`. A rollup can
    have as many rows as its input, and they are much wider, so the readings are shuffled instead,
    in blocks per tag and day, and aggregated in their output partitions. Blocks are largest when
    the input is sorted by tag and time, but the result does not depend on input order.
    """
    rollup_names = _rollup_names_by_measure(STATISTICS_ROLLUPS)
    tags, readings = _get_tags_and_readings(
        measurements, dimensions, as_of, *rollup_names
    )
    blocks = readings.mapInArrow(kernels.pack_series, BLOCK_SCHEMA)
    num_tasks = estimate_num_tasks(measurements.sparkSession, measurements.count())
    keys = (
        "rollup_name",
        "day",
        *LOCATION_COLUMNS,
        "measure_type_id",
        "measure_type_name",
    )
    tagged_readings = (
        lookup_join(blocks, tags, "tag_id", spread_by="day")
        .repartitionByRange(num_tasks, "measure_type_name", *partition_columns)
        .withColumn("rollup_name", F.explode(switch("measure_type_name", rollup_names)))
        .select(*keys, F.inline(F.arrays_zip("timestamp", "value")))
    )
    return (
        _with_time_bucket(
            tagged_readings,
            "rollup_name",
            {r.name: r.width for r in STATISTICS_ROLLUPS},
        )
        .groupBy("time_bucket", *keys)
        .agg(*statistics_aggregates())
        .select("rollup_name", *STATISTICS_COLUMNS)
    )


def build_statistics_rollup(
    measurements: DataFrame, dimensions: Dimensions, as_of: date, rollup: Rollup
) -> DataFrame:
    """Compute mean, min, max, count and stddev of one measure type per location and time bucket."""
    return build_statistics_rollups(measurements, dimensions, as_of, [rollup]).drop(
        "rollup_name"
    )


def compute_statistics_by_width(
    measurements: DataFrame,
    dimensions: Dimensions,
    as_of: date,
    widths: Sequence[timedelta],
) -> DataFrame:
    """Compute statistics per measure type and location for each bucket width."""
    widths_by_seconds = {int(width.total_seconds()): width for width in widths}
    readings = sensors.get_active_readings(
        filter_to_lookback(measurements, as_of), dimensions
    )
    exploded = readings.withColumn(
        "width_seconds", F.explode(F.lit(list(widths_by_seconds)))
    )
    keys = ("width_seconds", "time_bucket", *sensors.TAG_FOREIGN_KEYS)
    stats = (
        _with_time_bucket(exploded, keys[0], widths_by_seconds)
        .groupBy(*keys)
        .agg(*statistics_aggregates())
    )
    return sensors.with_dimension_names(stats, dimensions, "time_bucket").select(
        *keys, "unit", *STATISTICS
    )


def get_closing_readings(measurements: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the latest (not the largest) reading per active energy meter and half hour."""
    readings = sensors.get_active_readings(
        measurements, dimensions, COUNTER_30MIN.measure
    )
    return _aggregate_closings(readings, "building_id", "location_id")


def _aggregate_closings(readings: DataFrame, *location_columns: str) -> DataFrame:
    half_hour = time_bucket("timestamp", COUNTER_30MIN.width).alias("half_hour_bucket")
    return readings.groupBy("tag_id", *location_columns, half_hour).agg(
        F.max_by("value", "timestamp").alias("last_value"),
        F.max("timestamp").alias("last_timestamp"),
    )


def placed_closings(
    measurements: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Return closing readings in the lookback period, with building and location names."""
    closings = get_closing_readings(filter_to_lookback(measurements, as_of), dimensions)
    return sensors.with_dimension_names(
        closings, dimensions, "half_hour_bucket"
    ).select(*CLOSING_COLUMNS)


def build_partitioned_closings(
    measurements: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Like `placed_closings`, but partition by meter so flagging resets needs no extra shuffle.

    Readings are shuffled once, in blocks per meter and day. Only candidates for the last reading of
    each half hour are shuffled, so high-frequency meters do not cause skew.
    """
    tags, readings = _get_tags_and_readings(
        measurements, dimensions, as_of, COUNTER_30MIN.measure
    )
    blocks = readings.mapInArrow(
        partial(kernels.pack_latest, COUNTER_30MIN.width), BLOCK_SCHEMA
    )
    tagged_readings = (
        lookup_join(
            blocks, tags.select("tag_id", *LOCATION_COLUMNS), "tag_id", spread_by="day"
        )
        .repartition(
            estimate_num_tasks(measurements.sparkSession, readings.count()), "tag_id"
        )
        .select(
            "tag_id", *LOCATION_COLUMNS, F.inline(F.arrays_zip("timestamp", "value"))
        )
    )
    return _aggregate_closings(tagged_readings, *LOCATION_COLUMNS).select(
        *CLOSING_COLUMNS
    )


def meter_history_window() -> WindowSpec:
    """Return a time-ordered window over each meter's closing readings (at most 48 per day)."""
    return Window.partitionBy("tag_id").orderBy("half_hour_bucket")


def flag_resets(closings: DataFrame) -> DataFrame:
    """Add `monthly_reset`, true when a meter's closing value is lower than its previous one.

    The check ignores the date, so meter replacements are also flagged. A meter's first row is not.
    """
    has_decreased = F.lag("last_value").over(meter_history_window()) > F.col(
        "last_value"
    )
    return closings.withColumn("monthly_reset", F.coalesce(has_decreased, F.lit(False)))


def build_counter_rollup(
    measurements: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Build half-hourly closing readings for each cumulative energy meter, with resets flagged."""
    flagged = flag_resets(
        get_closing_readings(filter_to_lookback(measurements, as_of), dimensions)
    )
    enriched = sensors.with_dimension_names(flagged, dimensions, "half_hour_bucket")
    return enriched.select(*CLOSING_COLUMNS, "monthly_reset")


def build_dashboard(statistics_rows: DataFrame, counter_rows: DataFrame) -> DataFrame:
    """Union the statistics and counter rollups into a common schema, labelled by `data_type`."""
    location_columns = ("building_name", "location_name", "floor")
    labels = {rollup.name: rollup.label for rollup in STATISTICS_ROLLUPS}
    means = statistics_rows.select(
        "time_bucket",
        *location_columns,
        switch("rollup_name", labels).alias("data_type"),
        F.col("avg_value").alias("value"),
        "min_value",
        "max_value",
        "sample_count",
    )
    closings = counter_rows.select(
        F.col("half_hour_bucket").alias("time_bucket"),
        *location_columns,
        F.lit(COUNTER_30MIN.label).alias("data_type"),
        *(
            F.col("last_value").alias(name)
            for name in ("value", "min_value", "max_value")
        ),
        F.lit(1).cast("long").alias("sample_count"),
    )
    return means.unionByName(closings)


def build_dashboard_from_readings(
    measurements: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Build the dashboard directly from readings, without stored rollups."""
    inputs = (measurements, dimensions, as_of)
    return build_dashboard(build_statistics_rollups(*inputs), placed_closings(*inputs))
