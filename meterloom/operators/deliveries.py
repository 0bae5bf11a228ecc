"""Validation and deduplication of delivered readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.domain import STORABLE_PERIOD, Period
from meterloom.execution import (
    collect_distinct_dates,
    can_broadcast,
    materialize,
    estimate_num_tasks,
)
from meterloom.functions.time import day_of, in_period
from meterloom.functions.values import first_match
from meterloom.operators.joins import lookup_join, hint_shuffle_join

READING_KEY = ("timestamp", "tag_id")
CELL_KEY = ("path", "modified", "row_no", "col_no")

# For each reading key, deduplication keeps the cell that sorts highest on these columns. This is
# a total ordering, so the result does not depend on arrival order.
PRECEDENCE_COLUMNS = ("modified", "path", "row_no", "col_no")
SOURCE_COLUMNS = tuple(f"source_{column}" for column in PRECEDENCE_COLUMNS)

# Maximum number of cells to sort in their input partitions, without repartitioning first.
SORTED_IN_PLACE = 250_000


def bounds_as_doubles() -> list[Column]:
    """Cast a tag's bounds to double to match its values, so 25.3 passes a maximum of 25.300."""
    return [
        F.col(bound).cast("double").alias(bound) for bound in ("min_value", "max_value")
    ]


def reject_reason(storable: Period = STORABLE_PERIOD) -> Column:
    """Return the rejection reason for a known tag's reading, or null if valid. Nothing is clamped."""
    value = F.col("value")
    return first_match(
        {
            "bad_timestamp": F.col("timestamp").isNull(),
            "outside_time_range": ~in_period("timestamp", storable),
            "not_numeric": value.isNull(),
            "nan": F.isnan(value),
            "below_minimum": value < F.col("min_value"),
            "above_maximum": value > F.col("max_value"),
        }
    )


def validate_readings(
    readings: DataFrame, tags: DataFrame, storable: Period = STORABLE_PERIOD
) -> DataFrame:
    """Add `reject_reason` to parsed readings. Inactive tags are treated as known tags."""
    tag_bounds = tags.select(
        "tag_id", *bounds_as_doubles(), F.lit(True).alias("_known")
    )
    reason = F.when(F.col("_known"), reject_reason(storable)).otherwise("unknown_tag")
    return lookup_join(
        readings, tag_bounds, "tag_id", spread_by="row_no", how="left"
    ).select(*readings.columns, reason.alias("reject_reason"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull())


def _max_row_per_key(
    readings: DataFrame, keys: tuple[str, ...], *leading_sort_columns: str
) -> DataFrame:
    source_columns = (
        F.col(column).alias(name)
        for column, name in zip(PRECEDENCE_COLUMNS, SOURCE_COLUMNS)
    )
    max_row = F.max(F.struct(*leading_sort_columns, *source_columns, "value")).alias(
        "best"
    )
    return readings.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def deduplicate_readings(validated: DataFrame, cells: int = 0) -> DataFrame:
    """Keep the highest-precedence accepted reading per key, with its lineage in `SOURCE_COLUMNS`.

    This requires a sort. If the cell count `cells` is large, the input is first repartitioned to
    bound task size: one split of a compressed file can hold more than a task can sort in memory.
    """
    candidates = accepted(validated).select(*READING_KEY, *PRECEDENCE_COLUMNS, "value")
    if cells > SORTED_IN_PLACE:
        candidates = candidates.repartition(
            estimate_num_tasks(validated.sparkSession, cells), *READING_KEY
        )
    return _max_row_per_key(candidates, READING_KEY)


def get_latest_per_tag(validated: DataFrame) -> DataFrame:
    """Return the latest accepted reading for each tag, breaking ties by source precedence."""
    return _max_row_per_key(accepted(validated), ("tag_id",), "timestamp")


def build_change_log(updates: DataFrame, measurements: DataFrame) -> DataFrame:
    """Preview upserting deduplicated `updates` into `measurements`: action and days late per key."""
    day = day_of("timestamp").alias("day")
    existing = measurements.select(*READING_KEY, day, F.col("value").alias("old_value"))
    # Prune history to the affected (tag, day) pairs before the shuffle, or else to the affected days.
    affected_tag_days = materialize(updates.select("tag_id", day).distinct())
    if can_broadcast(affected_tag_days):
        existing = existing.join(
            F.broadcast(affected_tag_days), ["tag_id", "day"], "left_semi"
        )
    else:
        existing = existing.filter(
            F.col("day").isin(collect_distinct_dates(affected_tag_days, "day"))
        )
    old, new = F.col("old_value"), F.col("value")
    action = first_match({"insert": old.isNull(), "unchanged": old == new}).otherwise(
        "update"
    )
    return updates.join(hint_shuffle_join(existing), list(READING_KEY), "left").select(
        *READING_KEY,
        action.alias("action"),
        old,
        new.alias("new_value"),
        "source_path",
        F.datediff(day_of("source_modified"), day_of("timestamp")).alias("days_late"),
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Find duplicate keys across valid and invalid readings, and flag conflicting values."""
    # Adding zero normalizes -0.0 to 0.0.
    normalized_value = F.when(~F.isnan("value"), F.col("value") + 0.0)
    # This is the only shuffle, so its partition count bounds task memory in all three aggregations.
    cell_counts = (
        readings.dropna(subset=list(READING_KEY))
        .repartition(
            estimate_num_tasks(readings.sparkSession, readings.count()), *READING_KEY
        )
        .groupBy(*READING_KEY, *CELL_KEY, normalized_value.alias("number"))
        .agg(F.count("*").alias("copies"))
    )
    # Group each key into one row per delivery and one per value to avoid two distinct aggregations.
    column_kinds = {"path": "delivery", "modified": "delivery", "number": "value"}
    group_columns = (
        F.when(F.col("kind") == kind, F.col(name)).alias(name)
        for name, kind in column_kinds.items()
    )
    is_delivery = F.col("path").isNotNull()
    return (
        cell_counts.withColumn("kind", F.explode(F.lit(["delivery", "value"])))
        .groupBy(*READING_KEY, *group_columns)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("cells"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum(F.when(is_delivery, F.col("rows"))).alias("row_count"),
            F.sum(F.when(is_delivery, F.col("cells"))).alias("cell_count"),
            F.count("path").alias("delivery_count"),
            F.count("number").alias("value_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("value_count") > 1)
    )


def with_archive_names(receipts: DataFrame, run_time: datetime) -> DataFrame:
    """Add each file's `status` and the time-stamped `archive_name` it is recorded under."""
    has_error = F.col("error").isNotNull()
    archive_name = F.concat(
        F.when(has_error, "ERROR_").otherwise(""),
        F.lit(f"{run_time:%Y%m%d_%H%M%S}_"),
        F.substring_index("path", "/", -1),
    )
    status = F.when(has_error, "error").otherwise("processed")
    return receipts.withColumns({"status": status, "archive_name": archive_name})
