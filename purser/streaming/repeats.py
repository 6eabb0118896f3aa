"""Exact streaming deduplication that tolerates heavy key skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from purser.functions.sql import quoted
from purser.operators.columns import is_floating


def get_latest_per_key(
    table: pa.Table, keys: Sequence[str], order_by: Sequence[str] = ()
) -> pa.Table:
    """Return the last row per key of an Arrow table sorted by `order_by`, or an arbitrary row if it is empty."""
    if order_by:
        table = table.sort_by([(name, "ascending") for name in order_by])
    indexed = table.select(keys).append_column(
        "_place", pa.array(np.arange(len(table)))
    )
    return table.take(
        indexed.group_by(keys, use_threads=False).aggregate([("_place", "max")])[
            "_place_max"
        ]
    )


def deduplicate_within_batches(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Apply `get_latest_per_key` to each Arrow batch, before a stateful operator that would drop the other rows anyway.

    Unlike aggregations, these operators have no map-side combine, so every row of a hot key would otherwise be
    shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_latest_per_key(
                pa.Table.from_batches([batch]), keys, order_by
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on `keys` (default: all columns). No watermark is used, so even very late duplicates are dropped."""
    keys = list(keys or stream_df.columns)
    # The state store compares raw bytes, so normalize -0.0 and the different NaN bit patterns first.
    normalized_columns = {
        field.name: expr(f"nanvl({quoted(field.name)} + 0, 'NaN')").cast(field.dataType)
        for field in stream_df.schema
        if field.name in keys and is_floating(field)
    }
    return deduplicate_within_batches(
        stream_df.withColumns(normalized_columns), keys
    ).dropDuplicates(keys)
