"""Broadcast and Arrow batching helpers for sending models, vocabularies and texts to workers."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 3 * 1024**2


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    The executor and its Python worker hold several off-heap copies of each batch, which takes
    hundreds of megabytes at Spark's default size. The limit does not affect results. It remains
    set because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, TEXT_BATCH_BYTES)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value along with its class definitions, which workers may not have installed.

    Each worker deserialises the value once and reuses it, with any internal cache, across tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
