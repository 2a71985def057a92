"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so a path may be any URI that Spark can read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Raised by checksummed file systems when a file was written without its checksum sidecar, or vice versa.
_TRUNCATED_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class Location:
    """A file or directory on any file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._system.makeQualified(self._path).toString()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob ``pattern``, including hidden ones."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus((self / pattern)._path) or ()
        ]

    def visible(self) -> Iterator[Location]:
        """Yield the entries in this directory that Spark does not treat as hidden."""
        for entry in self._system.listStatus(self._path):
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def read_json(self) -> Any:
        """Parse a small JSON file. Return ``None`` if it is missing or was truncated by an interrupted write."""
        if not self.exists():
            return None
        try:
            with closing(self._system.open(self._path)) as stream:
                return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in _TRUNCATED_FILE_ERRORS:
                return None
            raise

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target.parent._path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedDirectory(Location):
    """A uniquely named directory created by this run. This is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Defer deletion until the application exits, so lazily evaluated reads still work."""
        self._system.deleteOnExit(self._path)
