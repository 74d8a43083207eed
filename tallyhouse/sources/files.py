"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.session import new_scratch_path


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._fs.makeQualified(self._path_of(path))
        self.uri: str = self._folder.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._folder):
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._fs.exists(self._path_of(self._folder, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._folder).getLength()

    def last_in_sequence(self, template: str) -> int:
        """Return the highest n for which ``template.format(n)`` exists, or 0 if there is none.

        Assumes contiguous numbering from 1. Uses binary search to avoid listing a long history.
        """
        low, high = 0, 1
        while self.has(template.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.has(template.format(mid)):
                low = mid
            else:
                high = mid
        return low

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path_of(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path_of(self._folder, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename ``temp_name`` to ``name``, raising ``FileExistsError`` if the target exists."""
        source = self._path_of(self._folder, temp_name)
        target = self._path_of(self._folder, name)
        if self.has(name) or not self._fs.rename(source, target):
            raise FileExistsError(f"{self.uri}/{name} was published by another writer.")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared directory and delete it on exit."""
    scratch = Folder(spark, new_scratch_path(spark))
    try:
        yield scratch.uri
    finally:
        scratch._fs.delete(scratch._folder, True)
