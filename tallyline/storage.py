"""File system operations that jobs need in addition to DataFrame reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop file system available to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default file system if the path has no scheme."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._files.makeQualified(self._handle).depth()

    def is_same(self, other: Location) -> bool:
        return self._files.makeQualified(self._handle).equals(
            other._files.makeQualified(other._handle)
        )

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> list[str]:
        """List the folder's entries, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        with self.draft() as staging:
            stream = self._files.create(staging._handle, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def draft(self) -> Iterator[NewLocation]:
        """Yield a hidden staging location in the same folder, and rename it to this location on success."""
        if self.exists():
            raise FileExistsError(self.path)
        staging = NewLocation(
            self._spark,
            f"{self._handle.getParent().toString() or '.'}/_draft-{uuid.uuid4().hex}",
        )
        try:
            yield staging
            if self.exists() or not self._files.rename(staging._handle, self._handle):
                raise OSError(
                    f"could not publish {self.path}; is another job writing to it?"
                )
        finally:
            staging.discard()


class NewLocation(Location):
    """A location that did not exist when this object was created. Only these locations can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)
