"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

import os
import shutil
from collections.abc import Iterator, Mapping
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Row, SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(path) or ()
    }


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file rather than a directory, a glob pattern or a nonexistent path."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.createNewFile(path)


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file with the given content. The path must not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def concatenate_files(
    spark: SparkSession, first_file: str, part_sizes: Mapping[str, int], target: str
) -> None:
    """Concatenate `first_file` and the part files in its directory into a new file. The inputs may be moved or deleted.

    `part_sizes` maps each part's path to its size, in output order. No data passes through the Spark driver. On a
    mounted file system, tasks copy the parts to their byte offsets, which is idempotent. HDFS concatenates the blocks
    natively. A file system that supports neither raises an error.
    """
    if glob_paths(spark, target):
        raise FileExistsError(f"{target} exists already")
    fs, first_path = _get_filesystem_and_path(spark, first_file)
    resolved_uri = fs.resolvePath(first_path).toUri()
    if resolved_uri.getScheme() == "file":
        parent_dir = os.path.dirname(resolved_uri.getPath())
        merged_path = f"{resolved_uri.getPath()}-joined"
        local_paths = [
            os.path.join(parent_dir, os.path.basename(part))
            for part in (first_file, *part_sizes)
        ]
        part_offsets = list(
            zip(
                local_paths,
                accumulate(
                    [0, fs.getFileStatus(first_path).getLen(), *part_sizes.values()]
                ),
            )
        )

        def copy_parts(rows: Iterator[Row]) -> None:
            with open(
                os.open(merged_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as merged_file:
                for part_path, offset in (part_offsets[row.id] for row in rows):
                    with open(part_path, "rb") as part_file:
                        merged_file.seek(offset)
                        shutil.copyfileobj(part_file, merged_file)

        spark.range(len(part_offsets)).foreachPartition(copy_parts)
        first_file = f"{first_file}-joined"
    elif part_sizes:
        sources = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(part_sizes)
        )
        for index, part in enumerate(part_sizes):
            sources[index] = _get_filesystem_and_path(spark, part)[1]
        fs.concat(first_path, sources)
    rename_folder(spark, first_file, target)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent`. Only that directory is deleted when Spark exits."""
    temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def rename_folder(spark: SparkSession, folder: str, new_name: str) -> None:
    """Rename a directory or file. The destination must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, folder
    ), _get_filesystem_and_path(spark, new_name)
    if fs.exists(target):
        raise FileExistsError(f"{new_name} is in the way of {folder}")
    if not fs.rename(source, target):
        raise OSError(f"{folder} could not be renamed to {new_name}")


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created earlier in the same run."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)
