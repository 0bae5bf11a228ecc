"""Per-sensor baseline statistics, computed by iterative sigma clipping.

Each iteration is an aggregation over the tags that have not converged, so no series is ever
collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.execution import materialize
from meterloom.operators.joins import join_groups

# Keeps values exactly on the threshold, despite rounding error that depends on summation order.
ROUNDING_MARGIN = 1 + 1e-9


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute per-tag statistics of finite `readings` after sigma clipping.

    Each iteration permanently drops values more than `num_stddevs` sample standard deviations from
    the mean of the remaining values. `rounds` counts the iterations that dropped at least one
    value, up to `max_iterations`.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with less than one deviation, a pass could discard every reading"
        )

    def is_outlier(column: str) -> Column:
        distance = F.abs(F.col(column) - F.col("mean_value"))
        has_variance = F.col("min_value") < F.col("max_value")
        return has_variance & (
            distance > num_stddevs * ROUNDING_MARGIN * F.col("stddev_value")
        )

    values = materialize(readings.select("tag_id", "timestamp", "value"))
    stats = materialize(
        _compute_tag_statistics(values).withColumn("total", F.col("kept_count"))
    )
    has_outliers = is_outlier("min_value") | is_outlier("max_value")
    # A tag's current min and max exclude every value dropped in earlier iterations.
    is_inlier = F.col("value").between(
        F.col("min_value"), F.col("max_value")
    ) & ~is_outlier("value")
    results, iteration = [], 0
    while iteration < max_iterations and not stats.filter(has_outliers).isEmpty():
        results.append(
            stats.filter(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        unconverged = stats.filter(has_outliers)
        joined = join_groups(
            values, unconverged, "tag_id", size="total", spread_by="timestamp"
        )
        stats = materialize(_compute_tag_statistics(joined.filter(is_inlier), "total"))
        iteration = iteration + 1
    results.append(stats.withColumn("rounds", F.lit(iteration)))
    return reduce(DataFrame.unionByName, results).select(
        "tag_id",
        "rounds",
        "kept_count",
        (F.col("total") - F.col("kept_count")).alias("discarded_count"),
        *(f"{statistic}_value" for statistic in ("mean", "stddev", "min", "max")),
    )


def _compute_tag_statistics(values: DataFrame, *extra_keys: str) -> DataFrame:
    return values.groupBy("tag_id", *extra_keys).agg(
        F.count("*").alias("kept_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
