"""Versioned output tables with atomic commits, so a rerun never exposes a partial write.

Spark's overwrite mode deletes a table before writing the new one, so a failed job loses the data and a job
cannot read the table it overwrites. Here each write goes to a new, numbered directory and is committed by
creating a marker file. Nothing is renamed or deleted, so this is also safe on object stores. Each table
supports only one writer at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.sources.filesystem import create_empty_file, glob_paths
from purser.workspace import create_local_df

COMMIT_MARKER = "_FINISHED"

_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<folder>.*-(?P<number>\d+)-attempt-\d+)/{COMMIT_MARKER}"
)


@dataclass(frozen=True)
class _VersionedDirectories:
    """Directories named `<stem>-<version>-attempt-<attempt>`. Each version resolves to its latest committed attempt."""

    spark: SparkSession
    stem: str

    def finished(self, version: int | None = None) -> dict[int, str]:
        """Map every committed version, or only the given one, to its directory, in ascending order."""
        markers = glob_paths(self.spark, f"{self._attempts(version)}*/{COMMIT_MARKER}")
        return {
            int(match["number"]): match["folder"]
            for match in map(_COMMIT_MARKER_PATTERN.fullmatch, markers)
            if match
        }

    def add(self, version: int, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new attempt directory for the version, then commit it and return its path."""
        attempt_dirs = (
            f"{self._attempts(version)}{attempt:04d}" for attempt in count(1)
        )
        directory = next(
            path for path in attempt_dirs if not glob_paths(self.spark, path)
        )
        write_fn(directory)
        create_empty_file(self.spark, f"{directory}/{COMMIT_MARKER}")
        return directory

    def _attempts(self, version: int | None) -> str:
        return f"{self.stem}-{'*' if version is None else format(version, '010d')}-attempt-"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `location` that each write replaces. Providing `schema` avoids an inference job on every read."""

    spark: SparkSession
    location: str
    schema: StructType | None = None

    def versions(self) -> dict[int, str]:
        """Map every committed version to its directory, oldest first."""
        return self._folders.finished()

    def folder(self, version: int | None = None) -> str | None:
        """Return the directory of a version (the latest by default), or None if it has not been committed."""
        committed = self._folders.finished(version)
        return committed[max(committed)] if committed else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, the latest by default."""
        directory = self.folder(version)
        if directory is None:
            raise FileNotFoundError(
                f"{self.location} has no finished version {'yet' if version is None else version}"
            )
        return self.spark.read.load(directory, "parquet", self.schema)

    def read_or_empty(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none is committed. Requires `schema`."""
        return (
            self.read()
            if self.folder()
            else create_local_df(self.spark, [], self.schema)
        )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table, or one version of it, and return the rows read back from storage."""
        return self.spark.read.schema(df.schema).parquet(
            self.add_version(df.write.parquet, version)
        )

    def add_version(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Like `write`, but `write_fn` populates the new directory. Returns the directory's path."""
        return self._folders.add(
            max(self.versions(), default=0) + 1 if version is None else version,
            write_fn,
        )

    def superseded(self) -> list[str]:
        """Return the directories that a retention job may delete: those older than the last two versions.

        The previous version is retained because a reader or a retried batch may still be using it.
        """
        oldest_retained = min(list(self.versions().values())[-2:], default="")
        return [
            path
            for path in glob_paths(self.spark, f"{self._folders.stem}-*")
            if path < oldest_retained
        ]

    @property
    def _folders(self) -> _VersionedDirectories:
        return _VersionedDirectories(self.spark, f"{self.location}/version")


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table at `location`, written in numbered batches."""

    spark: SparkSession
    location: str
    schema: StructType | None = None

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows read back from storage. Reusing a `batch_id` replaces that batch."""
        return self.spark.read.schema(df.schema).parquet(
            self._folders.add(batch_id, df.write.parquet)
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.load(
            list(self._folders.finished().values()), "parquet", self.schema
        )

    @property
    def _folders(self) -> _VersionedDirectories:
        return _VersionedDirectories(self.spark, f"{self.location}/batch")
