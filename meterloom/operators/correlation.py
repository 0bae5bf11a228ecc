"""Pairwise correlation of a building's temperature sensors, and clustering into thermal zones.

A self-join of hourly means would shuffle a row per pair and hour, and be skewed by large buildings.
Instead, a building's sensors are hashed into blocks, and each pair of blocks forms a *tile* that
one task correlates as a matrix product. Tile size is independent of building size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterloom.domain import TEMPERATURE, Dimensions
from meterloom.execution import materialize
from meterloom.operators import kernels, sensors
from meterloom.operators.components import connected_components
from meterloom.operators.joins import lookup_join

MIN_COMMON_HOURS = 48
TAGS_PER_BLOCK = 128

CORRELATION_SCHEMA = "tag_a bigint, tag_b bigint, building_id bigint, hour_count bigint, correlation double"


def _collect_hourly_series(
    measurements: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return one row per temperature tag, with `hours` and `means` arrays (24 entries per day)."""
    readings = sensors.get_finite_readings(measurements, dimensions, TEMPERATURE)
    return (
        sensors.compute_hourly_means(readings, "building_id", "tag_id")
        .groupBy("building_id", "tag_id")
        .agg(F.collect_list(F.struct("hour_start", "value")).alias("points"))
        .select(
            "building_id",
            "tag_id",
            F.col("points.hour_start").alias("hours"),
            F.col("points.value").alias("means"),
        )
    )


def _group_into_tiles(
    hourly_series: DataFrame, dimensions: Dimensions, tags_per_block: int
) -> GroupedData:
    block_counts = (
        sensors.get_active_tags(dimensions, TEMPERATURE)
        .groupBy("building_id")
        .agg(F.ceil(F.count("*") / tags_per_block).alias("blocks"))
    )
    return (
        lookup_join(hourly_series, block_counts, "building_id", spread_by="tag_id")
        .withColumn("block", F.pmod(F.xxhash64("tag_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .groupBy("building_id", "low_block", "high_block")
    )


def compute_correlations(
    measurements: DataFrame,
    dimensions: Dimensions,
    min_hours: int = MIN_COMMON_HOURS,
    tags_per_block: int = TAGS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for sensor pairs in the same building.

    Pairs need at least `min_hours` overlapping hours. The correlation is null if either series is
    constant. Output size is quadratic in a building's sensor count; `assign_thermal_zones` returns
    one row per sensor.
    """
    tiles = _group_into_tiles(
        _collect_hourly_series(measurements, dimensions), dimensions, tags_per_block
    )
    return tiles.applyInArrow(
        lambda tile: kernels.correlate_tile(min_hours, tile), CORRELATION_SCHEMA
    )


def assign_thermal_zones(
    measurements: DataFrame,
    dimensions: Dimensions,
    threshold: float = 0.9,
    min_hours: int = MIN_COMMON_HOURS,
    tags_per_block: int = TAGS_PER_BLOCK,
) -> DataFrame:
    """Cluster sensors into connected components, with an edge where correlation >= `threshold`.

    A zone's id is its lowest tag id. Pairwise correlations stay within each tile's task.
    """
    hourly_series = materialize(_collect_hourly_series(measurements, dimensions))
    edges = _group_into_tiles(hourly_series, dimensions, tags_per_block).applyInArrow(
        lambda tile: kernels.link_correlated_tags(min_hours, threshold, tile),
        "high bigint, low bigint",
    )
    members = connected_components(edges).toDF("tag_id", "zone_id")
    member_counts = members.groupBy("zone_id").agg(F.count("*").alias("others"))
    assignments = hourly_series.join(members, "tag_id", "left").select(
        "tag_id", "building_id", F.coalesce("zone_id", "tag_id").alias("zone_id")
    )
    return lookup_join(
        assignments, member_counts, "zone_id", spread_by="tag_id", how="left"
    ).select(*assignments.columns, (F.zeroifnull("others") + 1).alias("zone_size"))
