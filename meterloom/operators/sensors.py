"""Joins between readings and the tag, building, location and measure type dimensions.

A reading's building always comes from its tag, even if the tag's location is in another building.
Dimensions are denormalized first, so readings need only one join for any number of dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import Dimensions
from meterloom.execution import can_broadcast, materialize
from meterloom.functions.time import HOUR, time_bucket
from meterloom.functions.values import is_finite
from meterloom.operators.joins import (
    skew_aware_lookup_join,
    lookup_join,
    prefilter_by_keys,
)

TAG_FOREIGN_KEYS = ("building_id", "location_id", "measure_type_id")

LOCATION_COLUMNS = (
    "building_id",
    "building_name",
    "location_id",
    "location_name",
    "floor",
)
TAG_DIMENSION_COLUMNS = (
    *LOCATION_COLUMNS,
    "measure_type_id",
    "measure_type_name",
    "unit",
)


def _with_measure_type(
    tags: DataFrame, dimensions: Dimensions, *measures: str
) -> DataFrame:
    measure_types = dimensions.measure_types.select(
        "measure_type_id", "measure_type_name", "unit"
    )
    if measures:
        measure_types = measure_types.filter(F.col("measure_type_name").isin(*measures))
    return lookup_join(tags, measure_types, "measure_type_id", spread_by="tag_id")


def denormalize_tags(dimensions: Dimensions) -> DataFrame:
    """Add `TAG_DIMENSION_COLUMNS` and `location_building_id` to tags, dropping orphaned tags."""
    locations = dimensions.locations.select(
        "location_id",
        "location_name",
        "floor",
        F.col("building_id").alias("location_building_id"),
    )
    buildings = dimensions.buildings.select("building_id", "building_name")
    tags = _with_measure_type(dimensions.tags, dimensions)
    tags_with_location = lookup_join(tags, locations, "location_id", spread_by="tag_id")
    return lookup_join(tags_with_location, buildings, "building_id", spread_by="tag_id")


def get_active_tags(dimensions: Dimensions, *measures: str) -> DataFrame:
    """Return the ids and measure type name of active tags, optionally filtered to `measures`."""
    tags = _with_measure_type(
        dimensions.tags.filter("is_active"), dimensions, *measures
    )
    return tags.select("tag_id", *TAG_FOREIGN_KEYS, "measure_type_name")


def find_affected_locations(before: Dimensions, after: Dimensions) -> DataFrame:
    """Find locations whose rollup inputs may differ between two dimension snapshots."""

    def get_contributing_tags(dimensions: Dimensions) -> DataFrame:
        active_tags = denormalize_tags(dimensions).filter("is_active")
        return active_tags.select("tag_id", *TAG_FOREIGN_KEYS, "measure_type_name")

    old = get_contributing_tags(before)
    new = get_contributing_tags(after)
    return old.exceptAll(new).union(new.exceptAll(old)).select("location_id").distinct()


def with_bounds(
    dimensions: Dimensions, measure: str, low: float, high: float
) -> DataFrame:
    """Return all tags, updating the bounds of active and inactive tags of one measure type."""
    measure_types = dimensions.measure_types.select(
        "measure_type_id", "measure_type_name"
    )
    matches_measure = F.col("measure_type_name") == measure
    bounds = {"min_value": low, "max_value": high}
    return (
        lookup_join(
            dimensions.tags,
            measure_types,
            "measure_type_id",
            spread_by="tag_id",
            how="left",
        )
        .withColumns(
            {
                c: F.when(matches_measure, bound).otherwise(F.col(c))
                for c, bound in bounds.items()
            }
        )
        .select(*dimensions.tags.columns)
    )


def join_readings_to_tags(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """Join readings to `tags`, keeping all tag columns. Unmatched readings are not shuffled."""
    readings = measurements.select("timestamp", "tag_id", "value")
    # Materializing gives the filtered tags an accurate size estimate, which may allow a broadcast.
    if not can_broadcast(tags) and not can_broadcast(tags := materialize(tags)):
        readings = prefilter_by_keys(readings, tags, "tag_id")
    return skew_aware_lookup_join(readings, tags, "tag_id", spread_by="timestamp")


def get_active_readings(
    measurements: DataFrame, dimensions: Dimensions, *measures: str
) -> DataFrame:
    return join_readings_to_tags(measurements, get_active_tags(dimensions, *measures))


def get_finite_readings(
    measurements: DataFrame, dimensions: Dimensions, *measures: str
) -> DataFrame:
    """Like `get_active_readings`, but exclude the infinite values overloaded sensors report."""
    return get_active_readings(measurements.filter(is_finite()), dimensions, *measures)


def compute_hourly_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean `value` grouped by `keys` and `hour_start`."""
    hour = time_bucket("timestamp", HOUR).alias("hour_start")
    return readings.groupBy(*keys, hour).agg(F.avg("value").alias("value"))


def with_dimension_names(
    df: DataFrame, dimensions: Dimensions, spread_by: str
) -> DataFrame:
    """Add the names in `LOCATION_COLUMNS`, and measure type details if `df` has `measure_type_id`.

    Rows whose building or location does not exist are dropped.
    """
    columns = (
        TAG_DIMENSION_COLUMNS if "measure_type_id" in df.columns else LOCATION_COLUMNS
    )
    name_lookup = denormalize_tags(dimensions).select(*columns).distinct()
    return lookup_join(
        df,
        name_lookup,
        [c for c in TAG_FOREIGN_KEYS if c in columns],
        spread_by=spread_by,
    )


def enrich_readings(measurements: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Inner-join readings to their denormalized tags, including inactive tags."""
    tag_columns = ("tag_code", "is_active", *TAG_DIMENSION_COLUMNS)
    enriched = join_readings_to_tags(measurements, denormalize_tags(dimensions))
    return enriched.select("timestamp", "tag_id", "value", *tag_columns)
