"""CSV exports for downstream tools that expect a table at a fixed path."""

from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.operators.columns import project_as
from purser.sources.csv_files import read_passenger_csv, write_csv
from purser.sources.filesystem import create_empty_file, glob_paths, rename_folder
from purser.sources.schemas import CSV_HEADERS, PASSENGER_SCHEMA


@dataclass(frozen=True)
class PassengerCsv:
    """A CSV export in `location`/current, with passenger columns (all twelve by default) under their header names.

    Each write goes to a hidden staging directory, which is renamed to `current` once complete. The previous directory
    is retained as `_superseded-<id>`, which Spark and Hadoop readers ignore; nothing is deleted. A `current` directory
    that this class did not write is never modified. If a write is interrupted between the two renames, the next access
    to the table completes the second one.
    """

    spark: SparkSession
    location: str
    schema: StructType | None = None

    def folder(self, version: int | None = None) -> str | None:
        """Return the current directory, or None if it does not exist or does not hold the given version."""
        self._finish_replacing()
        markers = glob_paths(
            self.spark,
            f"{self._current}/_VERSION-{'*' if version is None else version}",
        )
        return markers[0].rpartition("/")[0] if markers else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current export, which must match `version` if one is given."""
        if not self.folder(version):
            raise FileNotFoundError(
                f"{self.location} has no finished version {'yet' if version is None else version}"
            )
        return read_passenger_csv(
            self.spark, self._current, self.schema or PASSENGER_SCHEMA, line_end="\n"
        )

    def write(self, df: DataFrame, version: int = 0) -> DataFrame:
        """Overwrite the current export and return the rows read back from storage."""
        write_id = uuid4().hex
        staging_dir = f"{self.location}/_draft-{write_id}"
        write_csv(
            project_as(df, {name: CSV_HEADERS[name] for name in df.columns}),
            staging_dir,
        )
        create_empty_file(self.spark, f"{staging_dir}/_VERSION-{version}")
        if self.folder():
            rename_folder(
                self.spark, self._current, f"{self.location}/_superseded-{write_id}"
            )
        self._promote(staging_dir)
        return PassengerCsv(self.spark, self.location, df.schema).read()

    def _finish_replacing(self) -> None:
        """Recover an interrupted write. A staging directory with a superseded directory's ID is complete and safe to promote."""
        if not glob_paths(self.spark, self._current):
            for staging_dir in glob_paths(self.spark, f"{self.location}/_draft-*"):
                if glob_paths(
                    self.spark,
                    f"{self.location}/_superseded-{staging_dir.rpartition('-')[2]}",
                ):
                    self._promote(staging_dir)

    def _promote(self, staging_dir: str) -> None:
        """Rename a staging directory to `current`. The writer and a reader may race here; only one needs to succeed."""
        try:
            rename_folder(self.spark, staging_dir, self._current)
        except (OSError, Py4JJavaError):
            if glob_paths(self.spark, staging_dir) or not glob_paths(
                self.spark, self._current
            ):
                raise

    @property
    def _current(self) -> str:
        return f"{self.location}/current"
