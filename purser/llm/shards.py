"""Direct file I/O from Spark tasks, for formats that have no Spark writer.

Each task attempt writes to a unique file name and emits that name as a row. Spark keeps the output of only one
attempt, so a manifest built from those rows lists only complete files, regardless of retries, speculative execution
or lost tasks. Orphan files from failed attempts never appear in a manifest and are never read.
"""

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is unescaped and uses `s3a` for S3."""
    scheme, separator, remainder = location.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


def create_shard(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a shard file for the current task's partition and return its location and open output stream."""
    filename = f"shard-{TaskContext.get().partitionId():06d}-{uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return f"{folder}/{filename}", filesystem.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=2**20
    )


def open_stream(location: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompressing it."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None, buffer_size=2**20)


def open_seekable(location: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a locally mounted file system."""
    filesystem, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing (one row per `path`), which Spark would otherwise consider too small to split."""
    return files.repartitionByRange(max(files.count(), 1), "path")
