"""Range partitioning of readings to match the storage sort order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.execution import estimate_num_tasks
from meterloom.functions.time import day_of
from meterloom.operators import kernels

READING_TYPES = {"timestamp": "timestamp_ntz", "tag_id": "bigint", "value": "double"}

# Target readings per partition: takes a few hundred MB to sort and produces a file of a few MB.
RANGE_READINGS = 2_000_000
SAMPLES_PER_RANGE = 100


def repartition_by_day_and_tag(measurements: DataFrame) -> DataFrame:
    """Partition readings into roughly equal ranges of day, tag and descending timestamp.

    Readings are shuffled as columnar blocks, which compress far better than rows. Sampled keys
    determine only the range boundaries, so skewed days and tags are split like any others.
    """
    readings = measurements.select(
        *(F.col(c).cast(dtype) for c, dtype in READING_TYPES.items())
    )
    row_count = readings.count()
    num_partitions = estimate_num_tasks(
        readings.sparkSession, row_count, RANGE_READINGS
    )
    sample = (
        readings.drop("value")
        .sample(
            min(1.0, num_partitions * SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
        )
        .withColumn("day", day_of("timestamp"))
        .toArrow()
        .sort_by(
            [("day", "ascending"), ("tag_id", "ascending"), ("timestamp", "descending")]
        )
    )
    split_indices = [
        i * len(sample) // num_partitions for i in range(1, num_partitions)
    ]
    bounds = sample.take(split_indices) if split_indices and len(sample) else sample[:0]
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in READING_TYPES.items()
    )
    blocks = readings.mapInArrow(
        partial(kernels.pack_ranges, bounds), f"part int, {array_fields}"
    )
    return blocks.repartitionById(num_partitions, "part").select(
        F.inline(F.arrays_zip(*READING_TYPES))
    )
