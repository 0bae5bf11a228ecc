"""Write binary files from Spark tasks to a shared folder.

Each task attempt uses unique file names. A file is committed only if it is listed in the folder's
manifest, a Parquet table that Spark commits with the job. Failed, retried or speculative tasks
can therefore leave orphan files, but cannot produce incorrect results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.filesystem import Folder
from meterloom.llm.vectors import Batches

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = "name string, file_bytes bigint, items bigint"
BUFFER_BYTES = 1024**2

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

FileWriter = Callable[[Iterator[Any], pa.NativeFile], int]


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    items_of: Callable[[pa.RecordBatch], Iterable[Any]],
    fill: FileWriter,
) -> DataFrame:
    """Write each partition to as many files as needed, and return the manifest.

    `fill` consumes any number of items to write one file and returns a count for the manifest.
    Sorting the files by name preserves row order. A folder can be written only once.
    """
    folder = Folder(df.sparkSession, folder).location
    manifest_df = df.mapInArrow(
        partial(_write, folder, suffix, items_of, fill), MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST_NAME}")
    return read_manifest(df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with `path`, `file_bytes` and `items`."""
    folder = Folder(spark, folder).location
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{folder}/{MANIFEST_NAME}"
    )
    return manifest_df.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "file_bytes", "items"
    )


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing by path, since it is small but each row is costly to process."""
    return files_df.repartitionByRange(max(files_df.count(), 1), "path")


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _write(
    folder: str, suffix: str, items_of: Callable, fill: FileWriter, batches: Batches
) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(folder)
    items = chain.from_iterable(map(items_of, batches))
    for file_idx, first_item in enumerate(items):
        name = f"part-{TaskContext.get().partitionId():08d}-{file_idx:05d}-{uuid4().hex}{suffix}"
        filesystem.create_dir(fs_path)
        with filesystem.open_output_stream(
            f"{fs_path}/{name}", None, BUFFER_BYTES
        ) as file:
            item_count = fill(chain([first_item], items), file)
            file_bytes = file.tell()
        yield pa.record_batch(
            {"name": [name], "file_bytes": [file_bytes], "items": [item_count]}
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop path string to an Arrow file system and path."""
    scheme, location = re.fullmatch(
        r"(?:([\w+.-]+):(?=/))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", location)
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
