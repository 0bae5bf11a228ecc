"""Streaming jobs that consume parsed cells (`schemas.INCOMING_READINGS`).

The stream may contain invalid cells, replays and corrections, which can arrive out of order and
arbitrarily late. Tags are read from the sink's store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.domain import POWER_1MIN, TEMP_1MIN, Rollup
from meterloom.execution import run_concurrently
from meterloom.functions.time import HOUR, time_bucket
from meterloom.jobs.readings import merge_readings, set_rejected_aside, upsert_accepted
from meterloom.jobs.refresh import (
    get_readings_in_changed_buckets,
    update_counter_incrementally,
)
from meterloom.operators import deliveries, rollups
from meterloom.store import Draft, tables
from meterloom.streaming.sink import StoreSink


def _validate_batch(draft: Draft, batch_df: DataFrame) -> DataFrame:
    return deliveries.validate_readings(batch_df, draft.read(tables.TAGS))


def keep_measurements(sink: StoreSink, cells: DataFrame) -> StreamingQuery:
    """Upsert valid readings into `MEASUREMENTS` and quarantine the rest with a reject reason."""
    return sink.start(cells, merge_readings)


def keep_statistics(
    sink: StoreSink, cells: DataFrame, kept: Sequence[Rollup] = (TEMP_1MIN, POWER_1MIN)
) -> StreamingQuery:
    """Maintain `LIVE_STATISTICS` for rollups with distinct measure types.

    A corrected value cannot be retracted from an aggregate such as a minimum, so the buckets that
    a batch changes are recomputed from the deduplicated readings.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        changed_df = upsert_accepted(draft, _validate_batch(draft, batch_df)).rows
        readings_df = get_readings_in_changed_buckets(draft, changed_df, kept)
        statistics_df = rollups.compute_pooled_statistics(
            readings_df, draft.dimensions(), kept
        )
        draft.upsert(tables.LIVE_STATISTICS, statistics_df)

    return sink.start(cells, process_batch)


def keep_counters(sink: StoreSink, cells: DataFrame) -> StreamingQuery:
    """Maintain `LIVE_COUNTER`: half-hourly closing readings and reset flags of energy meters."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        def compute_closings(readings_df: DataFrame) -> DataFrame:
            closings_df = rollups.get_closing_readings(readings_df, draft.dimensions())
            return closings_df.drop("building_id", "location_id")

        changed_df = upsert_accepted(draft, _validate_batch(draft, batch_df)).rows
        update_counter_incrementally(
            draft,
            tables.LIVE_COUNTER,
            tables.LIVE_METER_DAYS,
            changed_df,
            compute_closings,
        )

    return sink.start(cells, process_batch)


def keep_board(sink: StoreSink, cells: DataFrame) -> StreamingQuery:
    """Maintain the latest value per tag in `LIVE_BOARD`.

    A value is replaced only by a reading with a later timestamp or by a correction.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = deliveries.get_latest_per_tag(_validate_batch(draft, batch_df))
        draft.upsert(
            tables.LIVE_BOARD,
            latest_df,
            prefer=("timestamp", *deliveries.SOURCE_COLUMNS),
        )

    return sink.start(cells, process_batch)


def keep_outcome_counts(sink: StoreSink, cells: DataFrame) -> StreamingQuery:
    """Maintain `OUTCOME_COUNTS` per delivery hour and quarantine rejected cells.

    A replayed cell keeps its original delivery time, so deduplicating against that single day of
    `CELL_OUTCOMES` is enough to count it exactly once, no matter how late it arrives.
    """

    def update_counts(draft: Draft, validated_df: DataFrame) -> None:
        outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
        outcomes_df = validated_df.select(*deliveries.CELL_KEY, outcome).distinct()
        change = draft.upsert(tables.CELL_OUTCOMES, outcomes_df)
        delivery_hour = time_bucket("modified", HOUR).alias("delivery_hour")
        changed_hours_df = change.rows.select(delivery_hour).distinct()
        counts_df = (
            draft.read(tables.CELL_OUTCOMES, change.days)
            .groupBy(delivery_hour, "outcome")
            .agg(F.count("*").alias("cell_count"))
            .join(changed_hours_df, "delivery_hour", "left_semi")
        )
        draft.replace_groups(
            tables.OUTCOME_COUNTS, counts_df, changed_hours_df, change.days
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = _validate_batch(draft, batch_df)
        run_concurrently(
            draft.spark,
            lambda: update_counts(draft, validated_df),
            lambda: set_rejected_aside(draft, validated_df),
        )

    return sink.start(cells, process_batch)
