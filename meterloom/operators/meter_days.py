"""Incremental maintenance of reset flags when only some days of a counter rollup are recomputed.

A reset flag compares a closing reading with the meter's previous one, with unbounded lookback. A
*meter day* summarises one meter's rows for one day: the first bucket, that bucket's value and flag,
and the day's last value. Unchanged days are read only through these summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import COUNTER_30MIN
from meterloom.functions.time import time_bucket, day_of
from meterloom.operators.rollups import flag_resets, meter_history_window


def summarise(counter_rows: DataFrame) -> DataFrame:
    """Aggregate flagged closing readings into one summary row per meter and day."""
    bucket_col = "half_hour_bucket"
    return (
        counter_rows.groupBy("tag_id", day_of(bucket_col).alias("day"))
        .agg(
            F.min(bucket_col).alias(bucket_col),
            F.min_by("last_value", bucket_col).alias("opening_value"),
            F.min_by("monthly_reset", bucket_col).alias("opening_reset"),
            F.max_by("last_value", bucket_col).alias("last_value"),
        )
        .drop("day")
    )


def flag_resets_with_history(closings: DataFrame, other_days: DataFrame) -> DataFrame:
    """Flag resets in complete days of `closings`, using summaries of all other days as history."""
    flagged = flag_resets(closings.unionByName(other_days, allowMissingColumns=True))
    return flagged.filter(F.col("opening_reset").isNull()).select(
        *closings.columns, "monthly_reset"
    )


def flag_affected_rows(
    closings: DataFrame, other_days: DataFrame, changed: DataFrame
) -> DataFrame:
    """Flag resets as in `flag_resets_with_history` and mark rows that `changed` readings may affect.

    `affected` is true for each changed bucket, the row after it, and the first row of each day.
    """
    bucket_col = "half_hour_bucket"
    window = meter_history_window()
    changed_buckets = changed.select(
        "tag_id", time_bucket("timestamp", COUNTER_30MIN.width).alias(bucket_col)
    )
    rows = closings.unionByName(other_days, allowMissingColumns=True).unionByName(
        changed_buckets.distinct().withColumn("_mark", F.lit(True)),
        allowMissingColumns=True,
    )
    is_changed = F.count("_mark").over(window.rangeBetween(0, 0)) > 0
    marked = rows.withColumn("_changed", is_changed).filter(F.col("_mark").isNull())
    is_first_of_day = ~day_of(bucket_col).eqNullSafe(
        day_of(F.lag(bucket_col).over(window))
    )
    is_affected = is_first_of_day | F.col("_changed") | F.lag("_changed").over(window)
    flagged = flag_resets(marked.withColumn("affected", is_affected))
    flagged_closings = flagged.filter(F.col("opening_reset").isNull())
    return flagged_closings.select(*closings.columns, "monthly_reset", "affected")


def find_stale_days(closings: DataFrame, other_days: DataFrame) -> DataFrame:
    """Return the `other_days` whose opening reset flag is stale once `closings` are merged in."""
    has_decreased = F.lag("last_value").over(meter_history_window()) > F.col(
        "opening_value"
    )
    bucket_col = "half_hour_bucket"
    daily_closings = closings.groupBy("tag_id", day_of(bucket_col).alias("_day")).agg(
        F.max(bucket_col).alias(bucket_col),
        F.max_by("last_value", bucket_col).alias("last_value"),
    )
    return (
        daily_closings.unionByName(other_days, allowMissingColumns=True)
        .withColumn("_right", F.coalesce(has_decreased, F.lit(False)))
        .filter(F.col("opening_reset") != F.col("_right"))
        .select(*other_days.columns)
    )
