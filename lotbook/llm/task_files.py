"""Streaming file I/O within tasks, for formats that have no Spark reader or writer.

The folder can be on any file system accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lotbook.sources.storage import Folder, resolve_arrow_path

BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, address: str) -> Folder:
    """Create a job's output folder. Raises FileExistsError if it already exists, to avoid overwriting data."""
    folder = Folder(spark, address)
    if folder.exists(""):
        raise FileExistsError(folder.root)
    folder.create_folder("")
    return folder


def partition_file_name(extension: str) -> str:
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to `address` on success.

    Readers never see partial output from a failed task, and retries cannot create duplicates.
    """
    filesystem, path = resolve_arrow_path(address)
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open an input stream, decompressing automatically if the file name ends in '.gz'."""
    filesystem, path = resolve_arrow_path(address)
    return filesystem.open_input_stream(path, buffer_size=BUFFER_BYTES)
