"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory at a Spark path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(self._settings)

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def version(self) -> tuple[int, int]:
        """Return the file's length and modification time, used to detect rewrites."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def files(self) -> list[str]:
        """List this file or the files in this directory, sorted by name, excluding those Spark treats as hidden."""
        paths = (
            entry.getPath().toString()
            for entry in self._system.listStatus(self._path)
            if entry.isFile()
        )
        return sorted(
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def first_line(self) -> str | None:
        """Return the first line of an optionally compressed UTF-8 file, or None if it is empty."""
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(self._path)
        raw_stream = self._system.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            ).readLine()

    def create(self, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Yield a unique temporary path in this directory, ignored by Spark readers and deleted on exit."""
        child = self / f"_temporary-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._system.delete(child._path, True)


def count_numbered_files(get_file: Callable[[int], Location]) -> int:
    """Count files numbered consecutively from 0, using binary search to avoid a directory listing."""
    low, high = -1, 0
    while get_file(high).exists():
        low, high = high, 2 * high + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if get_file(mid).exists() else (low, mid)
    return high
