"""Streaming sources and sinks. Every sink provides exactly-once output across restarts."""

import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from purser.sources.filesystem import is_file, remove_owned_dir
from purser.sources.store import StoredTable

# Late data is always accepted, so state is never evicted and must be kept off-heap. These defaults apply
# only to keys that are not already set on the session.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONF_LOCK = threading.Lock()

# By default, Spark's file source ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class StreamingJob(NamedTuple):
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class SnapshotTable(StoredTable):
    """A versioned table that a streaming query overwrites repeatedly, with cleanup of old versions.

    Only directories written by this instance are deleted. The last few versions from a previous run are retained.
    """

    written: dict[int, str] = field(default_factory=dict, init=False)

    def add_version(self, save: Callable[[str], None], version: int) -> str:
        """Write a version and track its directory for later cleanup."""
        self.written[version] = super().add_version(save, version)
        return self.written[version]

    def retire_all_but(self, retained_versions: Collection[int]) -> None:
        """Delete all versions written by this instance except `retained_versions`."""
        for version in self.written.keys() - retained_versions:
            remove_owned_dir(self.spark, self.written.pop(version))


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if is_file(spark, path):
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output_dir`.

    `every` is the trigger interval, such as '1 minute'. If it is set, the query runs until stopped. Otherwise, the
    query processes the available data and terminates.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_conf(stream_df.sparkSession):
        return triggered_writer.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ).start()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults. A query copies the session config, so they are only needed at start."""
    with _CONF_LOCK:
        unset_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_to_table(
    stream_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Append the stream's rows to the Parquet table at `output_dir`/table."""
    table_path = f"{output_dir}/table"
    query = start(
        stream_df,
        stream_df.writeStream.format("parquet").option("path", table_path),
        output_dir,
        every,
    )
    return StreamingJob(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            table_path
        ),
    )


def overwrite_table_per_batch(
    agg_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Overwrite `output_dir`/table with the complete result of a small aggregation after each micro-batch."""
    table = SnapshotTable(agg_df.sparkSession, f"{output_dir}/table", agg_df.schema)

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        table.retire_all_but({batch_id - 1, batch_id})

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return StreamingJob(start(agg_df, writer, output_dir, every), table.read_or_empty)
