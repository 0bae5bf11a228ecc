"""Streaming jobs over cleaned readings (`schemas.MEASUREMENTS`).

Readings are unique by (timestamp, tag_id) but may arrive out of order and arbitrarily late. Tags
are read from the sink's store.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.domain import HUMIDITY, POWER, TEMPERATURE
from meterloom.execution import collect_distinct_dates, materialize
from meterloom.functions.time import (
    DAY,
    HALF_HOUR,
    MINUTE,
    time_bucket,
    day_of,
    format_duration,
)
from meterloom.functions.values import is_finite
from meterloom.operators import climate, sensors, series
from meterloom.operators.joins import lookup_join, broadcast_if_small
from meterloom.store import Draft, Release, tables
from meterloom.streaming.sink import StoreSink

SESSION_GAP = 100 * MINUTE
DEMAND_WINDOW = HALF_HOUR
DEMAND_SLIDE = 10 * MINUTE


def keep_sessions(
    sink: StoreSink, readings: DataFrame, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Start a query that groups each tag's readings less than `gap` apart into sessions.

    A session can last for years, so it is stored split by day; `read_sessions` merges the segments.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        days = collect_distinct_dates(batch, "timestamp")
        # Readings in the same bucket of width `gap` always belong to the same session.
        spans = batch.groupBy(
            "tag_id", day_of("timestamp"), time_bucket("timestamp", gap)
        ).agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count("*").alias("sample_count"),
        )
        stored = draft.read(tables.DAILY_SESSIONS, days)
        combined = stored.union(spans.select(*stored.columns)).withColumn(
            "day", day_of("started")
        )
        draft.replace(
            tables.DAILY_SESSIONS,
            series.merge_spans(combined, ["tag_id", "day"], gap),
            days,
        )

    return sink.start(readings, process_batch)


def read_sessions(release: Release, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge daily segments into full sessions. `gap` must match the one given to `keep_sessions`."""
    return series.merge_spans(release.read(tables.DAILY_SESSIONS), ["tag_id"], gap)


def _demand_aggregations() -> list[Column]:
    return [
        F.sum("power_sum").alias("power_sum"),
        F.max("max_power").alias("max_power"),
        F.sum("sample_count").alias("sample_count"),
    ]


def keep_demand(
    sink: StoreSink, readings: DataFrame, slide: timedelta = DEMAND_SLIDE
) -> StreamingQuery:
    """Start a query that pre-aggregates power per tag into tumbling panes of length `slide`.

    `compute_moving_demand` combines the panes into sliding windows.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        pane_keys = ["tag_id", "pane_start"]
        readings = sensors.get_finite_readings(batch, draft.dimensions(), POWER).select(
            "tag_id",
            time_bucket("timestamp", slide).alias("pane_start"),
            F.col("value").alias("power_sum"),
            F.col("value").alias("max_power"),
            F.lit(1).alias("sample_count"),
        )
        incoming = materialize(
            readings.groupBy(*pane_keys).agg(*_demand_aggregations())
        )
        stored = draft.read(
            tables.DEMAND_PANES, collect_distinct_dates(incoming, "pane_start")
        )
        combined = stored.join(
            broadcast_if_small(incoming), pane_keys, "left_semi"
        ).unionByName(incoming)
        draft.upsert(
            tables.DEMAND_PANES,
            combined.groupBy(*pane_keys).agg(*_demand_aggregations()),
        )

    if DAY % slide:
        raise ValueError("the slide must divide a day")
    return sink.start(readings, process_batch)


def compute_moving_demand(
    release: Release, window: timedelta = DEMAND_WINDOW, slide: timedelta = DEMAND_SLIDE
) -> DataFrame:
    """Compute sliding-window mean and peak power per tag from the panes written by `keep_demand`."""
    if window % slide:
        raise ValueError("the window must be a multiple of the slide")
    windows = F.window("pane_start", format_duration(window), format_duration(slide))
    return (
        release.read(tables.DEMAND_PANES)
        .groupBy("tag_id", windows.start.alias("window_start"))
        .agg(*_demand_aggregations())
        .withColumn("mean_power", F.col("power_sum") / F.col("sample_count"))
        .select("tag_id", "window_start", "mean_power", "max_power", "sample_count")
    )


def start_climate_pairs_stream(
    sink: StoreSink,
    temperature_feed: DataFrame,
    humidity_feed: DataFrame,
    temperature_threshold: float = 24.0,
    humidity_threshold: float = 50.0,
    tolerance: timedelta = MINUTE,
) -> StreamingQuery:
    """Start a query that joins high temperature and humidity readings into `CLIMATE_PAIRS`.

    Readings match if they share a location and their timestamps are within `tolerance`. Each feed
    is filtered to its own measure type. Readings at or above their threshold are persisted so that
    late arrivals from the other feed can still join to them.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        tags = sensors.get_active_tags(draft.dimensions(), TEMPERATURE, HUMIDITY)
        readings = lookup_join(
            batch.filter(is_finite()), tags, "tag_id", spread_by="timestamp"
        )
        valid_readings = readings.filter(F.col("measure_type_name") == F.col("feed"))
        change = draft.upsert(tables.CLIMATE_READINGS, valid_readings)
        stored = draft.base.read(
            tables.CLIMATE_READINGS, _include_adjacent_days(change.days)
        )
        candidates = _filter_join_candidates(stored, change.rows, tolerance)
        is_temperature = F.col("feed") == TEMPERATURE
        new_humidity = change.rows.filter(~is_temperature)
        all_humidity = candidates.filter(~is_temperature).unionByName(new_humidity)
        pairs = climate.join_climate_readings(
            change.rows.filter(is_temperature), all_humidity, tolerance
        )
        late_pairs = climate.join_climate_readings(
            candidates.filter(is_temperature), new_humidity, tolerance
        )
        draft.upsert(tables.CLIMATE_PAIRS, pairs.unionByName(late_pairs))

    if tolerance > DAY:
        raise ValueError("the tolerance must not exceed a day")
    high_temperature_feed, high_humidity_feed = (
        feed.filter(F.col("value") >= threshold).withColumn("feed", F.lit(measure_type))
        for feed, measure_type, threshold in (
            (temperature_feed, TEMPERATURE, temperature_threshold),
            (humidity_feed, HUMIDITY, humidity_threshold),
        )
    )
    return sink.start(
        high_temperature_feed.unionByName(high_humidity_feed), process_batch
    )


def _filter_join_candidates(
    stored: DataFrame, incoming: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return stored readings matching an incoming one by location and same or adjacent time bucket."""
    bucket_width = max(tolerance, MINUTE)
    bucket = time_bucket("timestamp", bucket_width).alias("cell")
    step = F.lit(bucket_width)
    nearby_buckets = F.explode(
        F.array(F.col("cell") - step, "cell", F.col("cell") + step)
    ).alias("cell")
    lookup_keys = (
        incoming.select("location_id", bucket)
        .select("location_id", nearby_buckets)
        .distinct()
    )
    return (
        stored.select("*", bucket)
        .join(broadcast_if_small(lookup_keys), lookup_keys.columns, "left_semi")
        .drop("cell")
    )


def _include_adjacent_days(days: set[date]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
