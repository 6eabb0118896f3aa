"""Log-structured storage for batches of versioned, keyed rows, designed so that small batches need little I/O."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from purser.operators.pruning import SMALL_PAGES, prefilter_by_keys
from purser.operators.rows import get_latest_versions
from purser.sources.filesystem import create_empty_file, glob_paths
from purser.sources.store import StoredTable
from purser.workspace import create_local_df


@dataclass(frozen=True)
class ChangeLog:
    """Batches of row versions stored as numbered segments of the `segments` table, which must have a schema set.

    Compaction is size-tiered: a batch is merged with the newest segments while the bit length of their row count does
    not exceed its own. So n rows occupy at most log2(n) + 1 segments, and a small batch never rewrites a large one. A
    batch depends only on earlier segments, so an interrupted one can be retried. With `is_sorted`, segments are
    sorted by key.
    """

    segments: StoredTable
    key: str
    version: Sequence[str]
    is_sorted: bool = False

    def append(self, batch: DataFrame, batch_number: int) -> None:
        """Write a batch to the log. Batch numbers start at 1."""
        row_count, segment_sizes, merged_ids = (
            batch.count(),
            self.live(batch_number - 1),
            [],
        )
        while (
            segment_sizes
            and segment_sizes[max(segment_sizes)].bit_length() <= row_count.bit_length()
        ):
            merged_ids.append(max(segment_sizes))
            row_count += segment_sizes.pop(merged_ids[-1])
        compacted = get_latest_versions(
            self._read(merged_ids).unionByName(batch), self.key, self.version
        )

        def write_segment(folder: str) -> None:
            if self.is_sorted:
                compacted.orderBy(self.key).write.options(**SMALL_PAGES).parquet(folder)
            else:
                compacted.write.parquet(folder)
            create_empty_file(
                compacted.sparkSession,
                f"{folder}/_AFTER-{max(segment_sizes, default=0)}-ROWS-{row_count}",
            )

        self.segments.add_version(write_segment, batch_number)

    def live(self, num_batches: int) -> dict[int, int]:
        """Map each segment covering the first `num_batches` batches to its row count before deduplication."""
        segment_sizes, segment_id = {}, num_batches
        while segment_id:
            (marker,) = glob_paths(
                self.segments.spark, f"{self.segments.folder(segment_id)}/_AFTER-*"
            )
            _, previous_id, _, row_count = marker.rsplit("-", 3)
            segment_sizes[segment_id], segment_id = int(row_count), int(previous_id)
        return segment_sizes

    def rows(self, num_batches: int) -> DataFrame:
        """Return the rows retained from the first `num_batches` batches: each key's latest version per segment."""
        return self._read(self.live(num_batches))

    def latest_of(self, keys_df: DataFrame, num_batches: int) -> DataFrame:
        """Return the latest version of each integer key in `keys_df`, as of the first `num_batches` batches.

        For sorted segments, only the Parquet pages around those keys are read; see `purser.operators.pruning`.
        """
        if not num_batches:
            return self.rows(num_batches)
        candidates = prefilter_by_keys(self.rows(num_batches), keys_df, self.key)
        return get_latest_versions(
            candidates.join(keys_df, self.key, "semi"), self.key, self.version
        )

    def superseded(self) -> list[str]:
        """Return the folders that a retention job can safely delete. Age alone does not make a segment obsolete."""
        folders = self.segments.versions()
        live_segments = (
            self.live(max(folders)) | self.live(max(folders) - 1) if folders else {}
        )
        return [
            folder
            for segment_id, folder in folders.items()
            if segment_id not in live_segments
        ]

    def _read(self, segment_ids: Iterable[int]) -> DataFrame:
        empty_df = create_local_df(self.segments.spark, [], self.segments.schema)
        return reduce(
            DataFrame.unionByName, map(self.segments.read, segment_ids), empty_df
        )
