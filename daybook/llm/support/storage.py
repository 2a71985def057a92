"""Executor-side file I/O for formats that Spark has no writer for.

Paths must be URIs that Arrow can open on every node: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from daybook.sources.files import Location

_WRITE_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the output location. Raise if it is not empty, so earlier output is never deleted or mixed in."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a retried task replaces the whole file."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in uri:
        return fs.LocalFileSystem(), posixpath.abspath(uri)
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
