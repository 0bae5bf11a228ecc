"""File operations needed outside Spark jobs, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        path = self._hadoop.Path(str(location))
        self._fs = path.getFileSystem(self._conf)
        self.location: str = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching `pattern`, in ascending order."""
        return [self._name(status) for status in self._statuses(pattern)]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching `pattern`, keyed by basename."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._statuses(pattern)
        }

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.pending")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        # Unlike FileSystem.rename, FileContext.rename rejects overwrites on all file systems.
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        rename_option_class = getattr(self._hadoop, "Options$Rename").NONE.getClass()
        empty_options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_option_class, 0
        )
        try:
            context.rename(temp_path, self._resolve(name), empty_options)
        except Py4JJavaError as error:
            if self.exists(name):
                raise FileExistsError(
                    f"{self.path(name)} was written by someone else"
                ) from error
            raise

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop.Path(self.location))

    def move(self, name: str, new_name: str) -> None:
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def _resolve(self, name: str):
        return self._hadoop.Path(self.path(name))

    def _statuses(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")


class NewFolder:
    """An output folder for the current run. Cleanup is limited to the files this run wrote."""

    def __init__(self, parent: Folder, name: str) -> None:
        if parent.exists(name):
            raise FileExistsError(parent.path(name))
        self._parent, self._name = parent, name
        self._files: list[str] = []
        self.filled_at = datetime.now(UTC)

    @contextmanager
    def filling(self) -> Iterator[str]:
        """Yield the output path for a Spark Parquet write, then record the files written."""
        try:
            yield self._parent.path(self._name)
        finally:
            part_file_globs = ",".join(f"{'*=*/' * depth}part-*" for depth in range(4))
            self._files = self._parent.glob(
                f"{self._name}/{{{part_file_globs},_SUCCESS}}"
            )
            self.filled_at = datetime.now(UTC)

    def keep_only(self, should_keep: Callable[[str], bool]) -> bool:
        """Delete files failing `should_keep` and emptied folders. Return True if files remain."""
        fs = self._parent._fs
        resolve = self._parent._resolve
        for name in [file for file in self._files if not should_keep(file)]:
            fs.delete(resolve(name), False)
            while name != self._name:
                name = name.rpartition("/")[0]
                if not fs.exists(resolve(name)) or fs.listStatus(resolve(name)):
                    break
                fs.delete(resolve(name), False)
        self._files = list(filter(should_keep, self._files))
        return bool(self._files)


class TemporaryFolder(Folder):
    """A uniquely named folder, created on initialization and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._created = self._hadoop.Path(self.location)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
