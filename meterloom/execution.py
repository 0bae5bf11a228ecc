"""Spark execution helpers: scratch space, lineage truncation, size estimates, parallel actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterloom.filesystem import TemporaryFolder
from meterloom.functions.time import day_of

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Below this input size per core, Spark's file splits may leave most cores idle.
REPARTITION_THRESHOLD_BYTES = 16 * 1024**2

# Number of rows one task can sort or aggregate in a few hundred megabytes of memory.
TASK_ROWS = 500_000

# File size matters because every batch writes scratch tables and rewrites the files it updates.
# Parquet v2 uses delta encoding for sorted timestamps and IDs.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Read each file unsplit in its own task, and preserve row order in partitioned writes.
FILE_PER_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch folders"
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is accessible to all executors and deleted on application exit.

    Uses the session's checkpoint directory, falling back to the warehouse directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    folder = TemporaryFolder(spark, shared_dir, f"meterloom-{label}")
    _scoped_scratch_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit."""
    scratch_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    The result survives executor loss. Unlike a checkpoint, it also has accurate size statistics
    and supports column pruning. If `spark` is given, the result is bound to that session.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(spark, rows, create_scratch_folder(spark, "rows"))


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize with compression suited to large tables of IDs, timestamps and numbers."""
    spark = rows.sparkSession
    return _write_and_read_back(
        spark, rows, create_scratch_folder(spark, "rows"), **PARQUET_OPTIONS
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _write_and_read_back(spark, compute(), folder)


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: str, **options: str
) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def create_copy_session(spark: SparkSession) -> SparkSession:
    """Create a session based on `spark` that copies sorted files one-to-one without re-sorting."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (
        spark.conf.getAll | FILE_PER_PARTITION_CONF
    ).items() - inherited_conf.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, rows: int, each: int | None = None) -> int:
    """Return a task count that uses all cores and limits each task to roughly `each` rows.

    `each` defaults to `TASK_ROWS`. Adaptive query execution sizes partitions by compressed bytes,
    which is a poor proxy for task memory usage.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // (each or TASK_ROWS)))


def batch_by_size(sizes: Mapping[Any, int], max_size: int) -> list[list]:
    """Group keys into batches totaling at most `max_size`. An oversized key gets its own batch."""
    batches, remaining_capacity = [], 0
    for key, size in sorted(sizes.items()):
        if size > remaining_capacity or not batches:
            batches.append([])
            remaining_capacity = max_size
        batches[-1].append(key)
        remaining_capacity -= size
    return batches


def collect_distinct_dates(rows: DataFrame, time_column: str) -> set[date]:
    """Collect the distinct dates in `time_column`. Low cardinality keeps the result small."""
    return {day for (day,) in rows.select(day_of(time_column)).distinct().collect()}


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of `rows`. Unknown sizes are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether the total unfiltered input size of `rows` is within the broadcast threshold."""
    return estimate_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all cores before CPU-intensive work such as parsing.

    A large input already has enough splits and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *key)
        if estimate_input_bytes(rows) < num_cores * REPARTITION_THRESHOLD_BYTES
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to complete or fail before raising the first exception.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        actions_in_job_group = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in actions_in_job_group
        ]
    return [future.result() for future in futures]
