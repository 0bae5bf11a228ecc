"""Control totals for the five rollups and change detection between two builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import COUNTER_30MIN
from meterloom.execution import materialize
from meterloom.functions.time import day_of
from meterloom.functions.values import first_match
from meterloom.operators.joins import semi_join, hint_shuffle_join

SERIES_KEY = ["rollup_name", "time_bucket", "building_id", "location_id", "series_id"]


def union_as_series(statistics_rows: DataFrame, counter_rows: DataFrame) -> DataFrame:
    """Union all five rollups into a common schema: `SERIES_KEY`, value, sample_count and reset.

    `series_id` is the measure type id for statistics rows and the tag id for counter rows.
    """
    statistics_series = statistics_rows.withColumns(
        {
            "series_id": F.col("measure_type_id"),
            "value": F.col("avg_value"),
            "reset": F.lit(False),
        }
    )
    counter_series = counter_rows.withColumns(
        {
            "rollup_name": F.lit(COUNTER_30MIN.name),
            "time_bucket": F.col("half_hour_bucket"),
            "series_id": F.col("tag_id"),
            "value": F.col("last_value"),
            "sample_count": F.lit(1).cast("long"),
            "reset": F.col("monthly_reset"),
        }
    )
    columns = [*SERIES_KEY, "value", "sample_count", "reset"]
    return statistics_series.select(*columns).unionByName(
        counter_series.select(*columns)
    )


def compute_daily_totals(series: DataFrame) -> DataFrame:
    """Compute row, sample and reset counts and the sum of values per rollup, building and day."""
    day = day_of("time_bucket").alias("bucket_date")
    return series.groupBy("rollup_name", "building_id", day).agg(
        F.count("*").alias("row_count"),
        F.sum("sample_count").alias("sample_count"),
        F.sum("value").alias("value_sum"),
        F.count_if("reset").alias("reset_count"),
    )


def summarize_expired_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report how advancing the lookback changed `union_as_series` rows, per rollup and building."""
    group_keys = ["rollup_name", "building_id"]
    flagged_before = materialize(before.filter("reset").select(*SERIES_KEY))
    unflagged_after = after.filter(
        (F.col("rollup_name") == COUNTER_30MIN.name) & ~F.col("reset")
    )
    cleared_counts = (
        semi_join(unflagged_after, flagged_before, SERIES_KEY)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("flags_cleared"))
    )
    retained_stats = after.groupBy(*group_keys).agg(
        F.count("*").alias("rows_after"), F.min("time_bucket").alias("first_bucket")
    )
    return (
        before.groupBy(*group_keys)
        .agg(F.count("*").alias("rows_before"))
        .join(retained_stats, group_keys, "left")
        .join(cleared_counts, group_keys, "left")
        .fillna(0, ["rows_after", "flags_cleared"])
    )


def find_sample_count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `union_as_series` rows in `after` that are new or whose sample count changed."""

    def suffix_metrics(series: DataFrame, suffix: str) -> DataFrame:
        column_mapping = {"value": f"value_{suffix}", "sample_count": f"count_{suffix}"}
        return series.drop("reset").withColumnsRenamed(column_mapping)

    return (
        suffix_metrics(after, "after")
        .join(hint_shuffle_join(suffix_metrics(before, "before")), SERIES_KEY, "left")
        .fillna(0, ["count_before"])
        .filter(F.col("count_before") != F.col("count_after"))
        .select(
            *SERIES_KEY, "value_before", "value_after", "count_before", "count_after"
        )
    )


def classify_counter_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each counter row in `after` with its change type: "new", "reading", "flag" or "none"."""
    join_keys = ["tag_id", "half_hour_bucket"]
    compare_cols = ("last_value", "last_timestamp", "monthly_reset")
    value_changed, time_changed, flag_changed = (
        F.col(f"old.{name}") != F.col(name) for name in compare_cols
    )
    change_type = first_match(
        {
            "new": F.col("old").isNull(),
            "reading": value_changed | time_changed,
            "flag": flag_changed,
        }
    )
    old_rows = before.select(*join_keys, F.struct(*compare_cols).alias("old"))
    return after.join(hint_shuffle_join(old_rows), join_keys, "left").select(
        *join_keys, *compare_cols, change_type.otherwise("none").alias("change")
    )
