"""Paths on any file system available to the Spark session: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop file or directory path, for small metadata operations that need no Spark job."""

    def __init__(self, spark: SparkSession, location: str | SharedPath):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, so the catalog and executors resolve it identically."""
        return SharedPath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self, pattern: str = "*") -> list[SharedPath]:
        """List entries matching the glob `pattern` in name order; empty for a missing directory."""
        names = sorted(entry.getPath().getName() for entry in self._matches(pattern))
        return [self / name for name in names]

    def has_child(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob `pattern`."""
        return len(self._matches(pattern)) > 0

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create a file by renaming a temporary file, so readers never see a partial write."""
        temp_path = SharedPath(self.spark, f"{self}.draft")
        temp_path.write_text(text)
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename to `target`, which must not exist yet."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []


class OwnedFolder(SharedPath):
    """A directory created on construction that outlives the application unless it is removed.

    Existing locations are rejected, so it can only ever delete its own files.
    """

    def __init__(self, location: SharedPath):
        super().__init__(location.spark, location)
        if self.exists():
            raise FileExistsError(str(location))
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class ScratchFolder(OwnedFolder):
    """A temporary `OwnedFolder` that is deleted on application exit, if not removed earlier."""

    def __init__(self, location: SharedPath):
        super().__init__(location)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._path)
