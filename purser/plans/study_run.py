"""Write a set of result tables as a single resumable run.

Each run has a number, which is the version of every table it writes. A run completes by writing its manifest.
Restarting an incomplete run on unchanged inputs reuses its number and skips the tables already written at that
version. Otherwise the run takes the next number and supersedes all earlier output.
"""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from purser.sources.exports import PassengerCsv
from purser.sources.store import StoredTable
from purser.sources.tables import fingerprint
from purser.workspace import create_local_df

log = logging.getLogger(__name__)

# Most reports end in a few small stages that leave the cluster idle, so several are built concurrently.
MAX_CONCURRENT_TABLES = 6


class StudyRun:
    """Context manager for a single study run that writes to the `output` folder."""

    def __init__(
        self, spark: SparkSession, input_locations: list[str], output: str
    ) -> None:
        self.spark, self.output = spark, output
        self.manifests = StoredTable(spark, f"{output}/manifest")
        self.number = self._take_number(fingerprint(spark, input_locations))
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_TABLES)
        self._entries: list[tuple[str, StoredTable, Future]] = []

    def __enter__(self) -> "StudyRun":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def keep(
        self, name: str, build: Callable[..., DataFrame], *inputs: DataFrame | Future
    ) -> Future:
        """Write `build(*inputs)` as an intermediate table. Inputs may be futures returned by earlier calls."""
        return self._submit(
            self._store,
            StoredTable(self.spark, f"{self.output}/work/{name}"),
            build,
            *inputs,
        )

    def report(
        self,
        name: str,
        build: Callable[..., DataFrame],
        *inputs: DataFrame | Future,
        kind: type[StoredTable | PassengerCsv] = StoredTable,
    ) -> Future:
        """Like `keep`, but write a result table that is listed in the manifest."""
        table = kind(self.spark, f"{self.output}/{name}")
        future = self._submit(self._store, table, build, *inputs)
        self._entries.append((name, table, future))
        return future

    def finish(self) -> DataFrame:
        """Wait for all reports, then write and return the manifest `(report, row_count, location)`."""
        count_futures = [
            self._submit(lambda df: df.count(), future)
            for _, _, future in self._entries
        ]
        rows = [
            (name, count.result(), table.folder(self.number))
            for (name, table, _), count in zip(self._entries, count_futures)
        ]
        manifest = create_local_df(
            self.spark, rows, "report string, row_count long, location string"
        )
        return self.manifests.write(manifest, self.number)

    def _take_number(self, input_fingerprint: str) -> int:
        fingerprints = StoredTable(self.spark, f"{self.output}/work/inputs")
        last_run = max(fingerprints.versions(), default=0)
        if (
            last_run
            and not self.manifests.folder(last_run)
            and fingerprints.read(last_run).first().fingerprint == input_fingerprint
        ):
            log.info("resuming run %d in %s", last_run, self.output)
            return last_run
        fingerprints.write(
            create_local_df(self.spark, [(input_fingerprint,)], "fingerprint string"),
            last_run + 1,
        )
        return last_run + 1

    def _submit(self, func: Callable, *args: object) -> Future:
        """Submit a task to the pool. Tasks start in FIFO order, so a task's dependencies always start before it."""

        @inheritable_thread_target(self.spark)
        def run_task() -> object:
            return func(
                *(arg.result() if isinstance(arg, Future) else arg for arg in args)
            )

        return self._pool.submit(run_task)

    def _store(
        self, table: StoredTable, build: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        if table.folder(self.number):
            return table.read(self.number)
        log.info("writing %s", table.location)
        return table.write(build(*inputs), self.number)
