"""Filtered queries for users and dashboards: pages, tag histories, rollup slices and tag lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import Dimensions, Period
from meterloom.execution import materialize
from meterloom.functions.time import timestamp_literal, in_period
from meterloom.operators import ranking, sensors

# Maximum number of rows the dashboard tool displays.
PAGE_ROWS = 5000
LOOKBACK_STEPS_DAYS = (2, 32)

# Allowed values by column, such as {"floor": ["1F", "2F"], "building_id": [7]}.
Filters = Mapping[str, Sequence[object]]


def apply_filters(rows: DataFrame, filters: Filters | None) -> DataFrame:
    for column, allowed_values in (filters or {}).items():
        rows = rows.filter(F.col(column).isin(list(allowed_values)))
    return rows


def prune_dimensions(dimensions: Dimensions, filters: Filters | None) -> Dimensions:
    """Push `filters` down to the tags, dropping those whose rollup rows would be filtered out."""
    tag_filters = {
        c: values
        for c, values in (filters or {}).items()
        if c in sensors.TAG_DIMENSION_COLUMNS
    }
    if not tag_filters:
        return dimensions
    tags = apply_filters(sensors.denormalize_tags(dimensions), tag_filters)
    return replace(dimensions, tags=tags.select(*dimensions.tags.columns))


def get_dashboard_page(
    load_dashboard: Callable[[date | None], DataFrame],
    period: Period,
    filters: Filters | None = None,
    limit: int = PAGE_ROWS,
) -> DataFrame:
    """Return the latest dashboard rows in a period, sorted on all columns for a deterministic limit.

    `load_dashboard` returns the dashboard rows from a given date onward, or all rows for None.
    Older days are read only if the most recent days of the period do not fill the page.
    """
    order_by = [
        F.desc("time_bucket"),
        "data_type",
        "building_name",
        "location_name",
        "floor",
    ]
    order_by += ["min_value", "max_value", "sample_count", "value"]

    def build_page(since: date | None) -> DataFrame:
        filtered = apply_filters(
            load_dashboard(since).filter(in_period("time_bucket", period)), filters
        )
        return ranking.top_n_rows(filtered, order_by, limit)

    for days in LOOKBACK_STEPS_DAYS if period.end else ():
        recent_page = materialize(
            build_page(date.fromordinal(period.end.toordinal() - days))
        )
        if recent_page.count() == limit:
            return recent_page
    return build_page(None)


def get_tag_history(
    measurements: DataFrame,
    tags: DataFrame,
    tag_code: str,
    period: Period,
    limit: int = PAGE_ROWS,
) -> DataFrame:
    """Return a tag's latest readings in a period, or no rows if `tag_code` is unknown."""
    # Tag codes are unique. A literal id is pushed down to the scan, which skips other tags' data.
    tag_ids = [
        tag.tag_id
        for tag in tags.filter(F.col("tag_code") == tag_code).select("tag_id").take(1)
    ]
    readings = measurements.filter(
        F.col("tag_id").isin(tag_ids) & in_period("timestamp", period)
    )
    order_by = [F.desc("timestamp")]
    return ranking.top_n_rows(
        readings.select("timestamp", "tag_id", "value"), order_by, limit
    )


def rollup_slice(
    rollup: DataFrame, period: Period = Period(), filters: Filters | None = None
) -> DataFrame:
    """Filter any of the five rollups and number the rows per building, latest first."""
    time_column = "time_bucket"
    series_column = "measure_type_id"
    if time_column not in rollup.columns:
        time_column = "half_hour_bucket"
        series_column = "tag_id"
    filtered = apply_filters(rollup.filter(in_period(time_column, period)), filters)
    return ranking.with_position(
        filtered, ["building_id"], [F.desc(time_column), "location_id", series_column]
    )


def find_tags(dimensions: Dimensions, filters: Filters | None = None) -> DataFrame:
    """Return the matching tags, including inactive ones, numbered per building in hierarchy order.

    `building_mismatch` flags tags whose building differs from that of their location.
    """
    output_columns = ("tag_id", "tag_code", *sensors.TAG_DIMENSION_COLUMNS, "is_active")
    mismatch = (F.col("building_id") != F.col("location_building_id")).alias(
        "building_mismatch"
    )
    denormalized = sensors.denormalize_tags(dimensions).select(
        *output_columns, mismatch
    )
    ranked = ranking.with_position(
        apply_filters(denormalized, filters),
        ["building_id"],
        ["location_id", "measure_type_id", "tag_id"],
    )
    return ranked.select(
        *output_columns, F.col("position").cast("int"), "building_mismatch"
    )


def get_latest_readings(
    measurements: DataFrame, tags: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return each tag's latest reading up to `as_of`, `stale` if missing or older than `max_age`."""
    latest = (
        measurements.filter(F.col("timestamp") <= timestamp_literal(as_of))
        .groupBy("tag_id")
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            F.max_by("value", "timestamp").alias("last_value"),
        )
    )
    is_stale = F.col("last_timestamp") < timestamp_literal(as_of - max_age)
    return (
        tags.select("tag_id", "tag_code")
        .join(latest, "tag_id", "left")
        .withColumn("stale", F.coalesce(is_stale, F.lit(True)))
    )
