"""Readers for stored measurements and rollups, and SQL view registration."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import Period
from meterloom.execution import collect_distinct_dates
from meterloom.operators import rollups
from meterloom.store import dashboard_view, tables
from meterloom.store.releases import Release

# Maximum number of tag ID range predicates pushed down to the scan.
TAG_RANGES = 32


def read_measurements(release: Release, period: Period = Period()) -> DataFrame:
    """Read measurements without their lineage columns, pruning partitions outside `period`."""
    return release.read_period(tables.MEASUREMENTS, period).select(
        "timestamp", "tag_id", "value"
    )


def read_pruned_measurements(
    release: Release, lookup_keys: DataFrame, time_col: str
) -> DataFrame:
    """Read measurements for the days and tags in `lookup_keys`, possibly including other tags.

    Other day partitions are not listed, and files outside the tag ID ranges are skipped.
    """
    readings = release.read(
        tables.MEASUREMENTS, collect_distinct_dates(lookup_keys, time_col)
    )
    min_tag_id, max_tag_id = lookup_keys.agg(F.min("tag_id"), F.max("tag_id")).first()
    range_width = ((max_tag_id or 0) - (min_tag_id or 0)) // (TAG_RANGES - 1) + 1
    ranges = lookup_keys.groupBy(F.expr(f"tag_id div {range_width}")).agg(
        F.min("tag_id"), F.max("tag_id")
    )
    predicates = [
        f"tag_id BETWEEN {first} AND {last}" for _, first, last in ranges.collect()
    ]
    return readings.filter(" OR ".join(predicates) or "false").select(
        "timestamp", "tag_id", "value"
    )


def read_statistics_rollups(release: Release, period: Period = Period()) -> DataFrame:
    """Union the four statistics rollups, labelled by `rollup_name`. Filtering on it prunes tables."""
    rollup_dfs = (
        release.read_period(table, period).select(F.lit(name).alias("rollup_name"), "*")
        for name, table in tables.STATISTICS.items()
    )
    return reduce(DataFrame.unionByName, rollup_dfs)


def dashboard(release: Release, period: Period = Period()) -> DataFrame:
    counter = release.read_period(tables.COUNTER_ROLLUP, period)
    return rollups.build_dashboard(read_statistics_rollups(release, period), counter)


def register_views(release: Release) -> None:
    """Register each table in the release as a temporary view and create the dashboard view."""
    for name in release.table_names():
        release.read(tables.TABLES_BY_NAME[name]).createOrReplaceTempView(name)
    dashboard_view.create(release)
