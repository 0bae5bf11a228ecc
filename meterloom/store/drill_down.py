"""Drill down from peaks in the stored rollups to the surrounding raw readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import HUMID_5MIN, POWER_1MIN, TEMP_5MIN, Period, Rollup
from meterloom.execution import materialize
from meterloom.functions.time import HOUR, day_of
from meterloom.functions.values import switch
from meterloom.operators.browse import Filters, apply_filters
from meterloom.operators.joins import lookup_join, possibly_matching, broadcast_if_small
from meterloom.operators.sensors import TAG_FOREIGN_KEYS
from meterloom.store import tables, views
from meterloom.store.releases import Release

PEAK_ROLLUPS = (TEMP_5MIN, HUMID_5MIN, POWER_1MIN)


def get_readings_around_peaks(
    release: Release,
    period: Period = Period(),
    filters: Filters | None = None,
    rollups: Sequence[Rollup] = PEAK_ROLLUPS,
    reach: timedelta = HOUR,
) -> DataFrame:
    """Return the contributing tags' readings within `reach` of each floor's peak in each rollup.

    A peak is the filtered row with the highest `max_value`. Ties are broken by latest bucket, then
    lowest location and measure type IDs. `in_bucket` flags readings in the peak's bucket. Rollup
    scans are pruned to the days in `period`, and measurement scans to the days around the peaks.
    """
    group_keys = ("rollup_name", "building_id", "floor")
    bucket_widths = {rollup.name: F.lit(rollup.width) for rollup in rollups}
    rollup_rows = apply_filters(views.read_statistics_rollups(release, period), filters)
    tie_breakers = (F.bitwise_not("location_id"), F.bitwise_not("measure_type_id"))
    rank_key = F.struct(
        "max_value", "time_bucket", *tie_breakers, "location_id", "measure_type_id"
    )
    # Spark sorts all rows to compute max over a struct. A scalar max avoids that sort and leaves
    # only the tied rows to rank. Match them by hash so that null floors also match.
    rollup_rows = rollup_rows.filter(F.col("rollup_name").isin(*bucket_widths))
    join_key = F.xxhash64(*group_keys, F.col("max_value") + 0.0).alias("height")
    max_values = materialize(
        rollup_rows.groupBy(*group_keys).agg(F.max("max_value").alias("max_value"))
    )
    peaks = (
        possibly_matching(
            rollup_rows.select("*", join_key), max_values.select(join_key), ["height"]
        )
        .groupBy(*group_keys)
        .agg(F.max(rank_key).alias("peak"))
        .select(*group_keys, "peak.*")
    )

    bucket_start = F.col("time_bucket")
    timestamp = F.col("timestamp")
    output_columns = (*group_keys, "location_id", "time_bucket", "peak_value", "tag_id")
    days = F.sequence(
        day_of(bucket_start - F.lit(reach)), day_of(bucket_start + F.lit(reach))
    )
    peak_tag_days = materialize(
        peaks.withColumnRenamed("max_value", "peak_value")
        .join(
            broadcast_if_small(release.read(tables.TAGS).filter("is_active")),
            list(TAG_FOREIGN_KEYS),
        )
        .select(*output_columns, F.explode(days).alias("day"))
    )
    readings = views.read_pruned_measurements(release, peak_tag_days, "day").withColumn(
        "day", day_of(timestamp)
    )
    in_bucket = (timestamp >= bucket_start) & (
        timestamp < bucket_start + switch("rollup_name", bucket_widths)
    )
    return (
        lookup_join(readings, peak_tag_days, ["tag_id", "day"], spread_by="timestamp")
        .filter(
            (timestamp >= bucket_start - F.lit(reach))
            & (timestamp < bucket_start + F.lit(reach))
        )
        .select(*output_columns, timestamp, "value", in_bucket.alias("in_bucket"))
    )
