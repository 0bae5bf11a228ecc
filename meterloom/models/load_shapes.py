"""Cluster daily power load shapes with deterministic k-means.

MLlib's k-means samples its initial centroids per partition, so its results can depend on the input
partitioning even with a fixed seed. Here each row's random draw is a hash of its key. Centroid
initialization and every later iteration are aggregations over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.execution import materialize
from meterloom.functions.time import day_of
from meterloom.operators import sensors

HOURS = 24
CANDIDATES_PER_CENTRE = 8

# Squared distance assigned to every row before the first centroid is chosen.
DISTANCE_SENTINEL = 1e100

Centres = dict[int, list[float]]


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Normalize each tag's 24 hourly means by the daily mean, for full days where it is positive."""
    return (
        sensors.compute_hourly_means(readings, "tag_id")
        .groupBy("tag_id", day_of("hour_start").alias("reading_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "value")))[
                "value"
            ].alias("means")
        )
        .filter(F.size("means") == HOURS)
        .withColumn(
            "level", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x) / HOURS
        )
        .filter(F.col("level") > 0)
        .withColumn("shape", F.transform("means", lambda mean: mean / F.col("level")))
        .select("tag_id", "reading_date", "shape")
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each shape's `cluster` and its Euclidean `distance` from that cluster's mean."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    # The assignments have converged once a set of centroids repeats.
    centroid_history = [_init_centres(shapes, num_clusters)]
    while (
        means := _compute_cluster_means(shapes, centroid_history[-1])
    ) not in centroid_history:
        centroid_history.append(means)

    assigned = shapes.withColumn("cluster", _nearest_cluster(centroid_history[-1]))
    cluster_mean = F.coalesce(
        *(F.when(F.col("cluster") == c, _array_literal(m)) for c, m in means.items())
    )
    return assigned.withColumn("distance", F.sqrt(_squared_distance(cluster_mean)))


def _array_literal(centroid: list[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in centroid)})")


def _squared_distance(centroid: Column) -> Column:
    differences = F.zip_with("shape", centroid, lambda x, y: x - y)
    return F.aggregate(differences, F.lit(0.0), lambda acc, d: acc + d * d)


def _nearest_cluster(centroids: Centres) -> Column:
    candidates = (
        F.struct(
            _squared_distance(_array_literal(centroid)).alias("distance"),
            F.lit(c).alias("cluster"),
        )
        for c, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["cluster"]


def _compute_cluster_means(shapes: DataFrame, centroids: Centres) -> Centres:
    """Compute each cluster's mean, rounded so summation order cannot affect later iterations."""
    mean = F.array(*(F.expr(f"round(avg(shape[{hour}]), 10)") for hour in range(HOURS)))
    clustered = shapes.withColumn("cluster", _nearest_cluster(centroids))
    return dict(clustered.groupBy("cluster").agg(mean).collect())


def _init_centres(shapes: DataFrame, num_clusters: int) -> Centres:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007) over all rows.

    Candidates for each centroid are sampled in proportion to their squared distance from the
    nearest existing centroid, and always include the farthest row. The candidate that minimizes the
    mean squared error is selected.
    """
    keys = ("tag_id", "reading_date")

    def sample_candidate(seed: int) -> Column:
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5
        ) / 2.0**52
        return F.min_by("shape", F.struct(-F.log(uniform_draw) / F.col("error"), *keys))

    centroids: list[list[float]] = []
    while len(centroids) < num_clusters:
        squared_distances = [
            _squared_distance(_array_literal(centroid)) for centroid in centroids
        ]
        scored = shapes.withColumn(
            "error", F.array_min(F.array(F.lit(DISTANCE_SENTINEL), *squared_distances))
        )
        seeds = range(
            len(centroids), num_clusters * CANDIDATES_PER_CENTRE, num_clusters
        )
        farthest = F.max_by("shape", F.struct("error", *keys))
        candidates = (
            scored.filter("error > 0")
            .agg(*map(sample_candidate, seeds), farthest)
            .first()
        )
        if candidates[0] is None:
            break
        costs = (
            F.avg(F.least("error", _squared_distance(_array_literal(c))))
            for c in candidates
        )
        centroids.append(
            min(
                zip(
                    scored.agg(*(F.round(cost, 10) for cost in costs)).first(),
                    candidates,
                )
            )[1]
        )
    return dict(enumerate(centroids))
