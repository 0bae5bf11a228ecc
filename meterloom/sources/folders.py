"""List a folder as a batch or streaming DataFrame of (path, modified), and read file contents.

Spark's `binaryFile` source is unsuitable for a landing folder. It skips empty files and names that
start with "_" or ".", so they would be missing from the ledger, and in streaming mode it ignores
files redelivered under the same name. Here only file metadata is listed on the driver; executors
read the contents. Folder paths are resolved through Hadoop and opened with `pyarrow.fs`.

This module is pickled by value with each task and must not import the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, modified timestamp_ntz"

# Skip files modified within this interval, as a write may still be in progress.
SETTLE_TIME = timedelta(seconds=2)
MAX_FILES_PER_BATCH = 10_000
TASKS_PER_CORE = 2

FileEntry = tuple[str, datetime]


def resolve_folder_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path, omitting the scheme for local paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return filesystem.makeQualified(path).toString().removeprefix("file:")


def _get_mtime_utc(info: fs.FileInfo) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=info.mtime_ns // 1000)


def _list_stable_files(
    folder: str, settle_time: timedelta
) -> list[tuple[str, datetime, int]]:
    """List (path, UTC mtime, size) for stable files directly in `folder`, oldest first."""
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    now = datetime.now(timezone.utc)
    files = [
        (f"{folder}/{info.base_name}", _get_mtime_utc(info), info.size)
        for info in filesystem.get_file_info(fs.FileSelector(base_path))
        if info.is_file and abs(now - info.mtime) >= settle_time
    ]
    return sorted(files, key=lambda file: (file[1], file[0]))


def list_folder(
    spark: SparkSession, folder: str, settle_time: timedelta = SETTLE_TIME
) -> DataFrame:
    """List files not modified within `settle_time`, including their `size_bytes`."""
    fields = {
        "path": pa.string(),
        "modified": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
    files = pa.array(
        _list_stable_files(resolve_folder_path(spark, folder), settle_time),
        pa.struct(fields),
    )
    return spark.createDataFrame(
        pa.Table.from_struct_array(files), f"{LISTING_SCHEMA}, size_bytes bigint"
    )


class _FileSystemCache(dict):
    """Per-task cache mapping each folder to its filesystem and base path."""

    def __missing__(self, folder: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = self[folder] = fs.FileSystem.from_uri(folder)
        if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
            raise FileNotFoundError(f"this executor cannot see the folder {folder}")
        return filesystem, base_path

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        folder, _, name = path.rpartition("/")
        filesystem, base_path = self[folder]
        return filesystem, f"{base_path}/{name}"


def _read_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = _FileSystemCache()
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            filesystem, fs_path = fs_cache.locate(path)
            try:
                with filesystem.open_input_file(fs_path) as file:
                    content, error = file.read(), None
            except OSError as exc:
                content, error = b"", f"the file cannot be opened: {exc}"
            row = batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
            yield row.append_column("open_error", pa.array([error], pa.string()))


def _repartition_by_path(files: DataFrame) -> DataFrame:
    num_partitions = files.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    return files.repartition(num_partitions, "path")


def with_content(listing: DataFrame) -> DataFrame:
    """Add file contents. Missing, locked or inaccessible files get empty content and `open_error`."""
    files = _repartition_by_path(listing.select("path", "modified"))
    return files.mapInArrow(
        _read_file_batches, f"{LISTING_SCHEMA}, content binary, open_error string"
    )


def _move_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = _FileSystemCache()
    for batch in batches:
        for file in batch.to_pylist():
            (filesystem, source), (_, target) = map(
                fs_cache.locate, (file["path"], file["target"])
            )
            source_info, target_info = filesystem.get_file_info([source, target])
            if (
                source_info.is_file
                and _get_mtime_utc(source_info) == file["modified"]
                and not target_info.is_file
            ):
                with suppress(PermissionError):
                    filesystem.move(source, target)
        yield batch


def move_files(moves: DataFrame) -> None:
    """Move each `path` to its `target`, in an existing folder on the same filesystem.

    Existing targets are never overwritten. Files that are locked or have changed since `modified`
    are also skipped, so a retried task cannot move a newer delivery by mistake.
    """
    moves = _repartition_by_path(moves.select("path", "modified", "target"))
    moves.mapInArrow(_move_file_batches, moves.schema).write.format("noop").mode(
        "append"
    ).save()


class _FolderStreamReader(SimpleDataSourceStreamReader):
    """Emits each delivery once per run. Files still present after a restart are emitted again.

    Each end offset lists the files in its batch, so replaying a batch is deterministic.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self._folder = options["folder"]
        self._settle_time = timedelta(seconds=float(options["settle_seconds"]))
        self._max_files = int(options["max_files"])
        self._offered: set[FileEntry] = set()

    def initialOffset(self) -> dict:
        return {"batch": 0, "files": []}

    def read(self, start: dict) -> tuple[Iterator[FileEntry], dict]:
        current_entries = [
            file[:2] for file in _list_stable_files(self._folder, self._settle_time)
        ]
        new_entries = [
            entry for entry in current_entries if entry not in self._offered
        ][: self._max_files]
        self._offered = self._offered.intersection(current_entries).union(new_entries)
        files = [[path, modified.isoformat()] for path, modified in new_entries]
        return iter(new_entries), (
            {"batch": start["batch"] + 1, "files": files} if new_entries else start
        )

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[FileEntry]:
        return iter(
            [
                (path, datetime.fromisoformat(modified))
                for path, modified in end.get("files", [])
            ]
        )


class FolderListing(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _FolderStreamReader(self.options)


def stream_listing(
    spark: SparkSession,
    folder: str,
    settle_time: timedelta = SETTLE_TIME,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a listing of the existing files in `folder`, followed by new or modified files.

    Delivery is at-least-once, so consumers should skip entries they have already processed.
    """
    spark.dataSource.register(FolderListing)
    return spark.readStream.format(FolderListing.name()).load(
        folder=resolve_folder_path(spark, folder),
        settle_seconds=settle_time.total_seconds(),
        max_files=max_files_per_batch,
    )
