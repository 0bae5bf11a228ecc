"""Row numbers and exact order statistics within groups of any size.

A window function would sort each group in a single task. Instead, rows are range-partitioned into
blocks of roughly equal size, so a large group spans many tasks. Running totals are computed per
block and then offset by the totals of the group's preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.execution import materialize

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` per group, and `group_total`.

    The keys must not be null, and `order_by` must leave no ties within a group.
    """
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))

    # These windows process one aggregated row per block rather than every row in the group.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_block",
            F.coalesce(F.sum("_weight").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    block_cumsum = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.join(offsets.hint("shuffle_hash"), [*keys, "_block"])
        .withColumn("running_total", F.col("_offset") + block_cumsum)
        .select(*df.columns, "running_total", "group_total")
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    numbered = with_running_total(df, keys, order_by, F.lit(1))
    return numbered.withColumnRenamed("running_total", "position").drop("group_total")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value of `value_col`, with its ascending rank range.

    Occurrences of the value occupy ranks `first_rank` to `last_rank` out of `group_size`.
    `copies` names an optional frequency column; without it, each row counts once.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.sum(copies or F.lit(1)).alias("_copies")
    )
    return with_running_total(value_counts, keys, [value_col], F.col("_copies")).select(
        *keys,
        value_col,
        (F.col("running_total") - F.col("_copies") + 1).alias("first_rank"),
        F.col("running_total").alias("last_rank"),
        F.col("group_total").alias("group_size"),
    )


def contains_rank(rank: Column) -> Column:
    """Return whether `rank` falls within the rank range of a `rank_distinct_values` row."""
    return rank.between(F.col("first_rank"), F.col("last_rank"))


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Compute the exact `lower_median`, `upper_median` and `group_size` of each group."""
    lower_rank = F.expr("(group_size + 1) div 2")
    upper_rank = F.expr("group_size div 2 + 1")
    return (
        rank_distinct_values(df, keys, value_col, copies)
        .filter(contains_rank(lower_rank) | contains_rank(upper_rank))
        .groupBy(*keys, "group_size")
        .agg(
            F.min(value_col).alias("lower_median"),
            F.max(value_col).alias("upper_median"),
        )
    )


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows, numbered by `position`. Each task keeps only its local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    # A sort followed by a limit yields one sorted partition, so row ids are consecutive from 0.
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
