"""Bin-pack documents into fixed-capacity sequences without splitting any that fit (based on Ding et al., 2024).

The packing step shuffles only lengths. Pieces are hash-partitioned into groups of bounded size, each a representative
sample of the corpus, and `purser.llm.bin_completion` packs each group. The least-filled sequences of all groups are
then pooled and repacked until one group remains, so that unused capacity does not accumulate across groups.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from purser.llm.batches import broadcast_by_value, map_rows, ranges, spans
from purser.llm.bin_completion import pack_lengths
from purser.llm.corpus import deduplicate_by_id, unicode_text
from purser.llm.encoding import Encoder, Vocabulary
from purser.operators.skew import get_shuffle_partitions
from purser.workspace import stage

# Bytes of text to tokenize per batch.
ENCODE_BATCH_BYTES = 4 * 2**20

# Each group pools its least-filled sequences for repacking until they contain this fraction of its pieces.
POOLED_FRACTION = 1 / 16

# Size of the sequence id range reserved for each group.
IDS_PER_GROUP = 2**24

_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, sequence_id long, offset long, is_pooled boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: tokens per sequence, pieces per group and search budget per piece.

    The last two trade run time for packing density. Every piece is placed regardless of their values.
    """

    capacity: int = 2048
    group_pieces: int = 4096
    fillings_per_piece: int = 4


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and split them into pieces at the sequence capacity.

    Returns doc_id, the zero-based `piece`, `start` within the document, length, and `ids` as little-endian uint32 bytes.

    A null or empty text yields only the end id, and texts are never truncated. Ids are deduplicated with
    `deduplicate_by_id`. Extra columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text")
    ).withColumn("text", unicode_text())
    chunk_batches = partial(
        _pieces,
        broadcast_by_value(docs.sparkSession, Encoder(vocabulary)),
        end_id,
        packing.capacity,
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row from `tokenize_and_chunk` a `sequence_id` and an `offset`. Pieces are contiguous from offset 0.

    Only doc_id, piece and length are required. Existing sequence_id and offset columns are replaced, and other columns
    pass through. Pieces of equal length are placed in id order, so the result does not depend on partitioning or retries.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    pool = pieces.select(
        "doc_id", "piece", "length", lit(None).cast("long").alias("sequence_id")
    )
    finalized = []
    first_group = 0
    n_groups = _count_groups(pool, packing)
    while True:
        group_hash = xxhash64(coalesce("sequence_id", xxhash64("doc_id", "piece")))
        with_group = pool.select(
            (first_group + pmod(group_hash, lit(n_groups))).alias("group"),
            *pool.columns[:4],
        )
        partitioned = with_group.repartition(
            get_shuffle_partitions(pieces.sparkSession), "group"
        )
        ordered = partitioned.sortWithinPartitions("group", "doc_id", "piece")
        packed = stage(
            map_rows(ordered, partial(_pack_groups, packing), _PLACEMENT_SCHEMA)
        )
        finalized.append(packed.filter("NOT is_pooled"))
        pool = packed.filter("is_pooled")
        first_group = first_group + n_groups
        if n_groups == 1 or (next_n_groups := _count_groups(pool, packing)) >= n_groups:
            placements = reduce(DataFrame.union, finalized, pool).drop(
                "length", "is_pooled"
            )
            return pieces.join(placements, ["doc_id", "piece"])
        n_groups = next_n_groups


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, its concatenated `ids`, and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _count_groups(pool: DataFrame, packing: PackingConfig) -> int:
    return max(-(-pool.count() // packing.group_pieces), 1)


def _pieces(
    load_encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in spans(
            pc.binary_length(batch["text"]).to_numpy(), ENCODE_BATCH_BYTES
        ):
            tokens, token_counts = load_encoder().encode(batch["text"][start:end])
            ids = np.insert(tokens, np.cumsum(token_counts), end_id).astype("<u4")
            n_pieces = token_counts // capacity + 1
            rows = np.repeat(np.arange(end - start), n_pieces)
            piece = ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.minimum(token_counts[rows] + 1 - piece * capacity, capacity)
            offsets = np.append(0, np.cumsum(length * ids.itemsize)).astype(np.int32)
            piece_bytes = pa.Array.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
            columns = [
                batch["doc_id"].take(start + rows),
                piece.astype(np.int32),
                piece * capacity,
                length,
                piece_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )


def _pack_groups(packing: PackingConfig, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Bin-pack the pieces of each group. Repacking never increases the number of sequences."""
    for group, members in groupby(rows, itemgetter(0)):
        lengths, pieces_by_length, lengths_by_sequence = (
            [],
            defaultdict(list),
            defaultdict(list),
        )
        for _, doc_id, piece, length, sequence_id in members:
            if not 0 < length <= packing.capacity:
                raise ValueError(
                    f"piece {piece} of document {doc_id} has {length} tokens"
                )
            lengths.append(length)
            pieces_by_length[length].append((doc_id, piece))
            lengths_by_sequence[sequence_id].append(length)
        initial_bins = (
            None if None in lengths_by_sequence else list(lengths_by_sequence.values())
        )
        bins = pack_lengths(
            lengths,
            packing.capacity,
            packing.fillings_per_piece * len(lengths),
            initial_bins,
        )
        queues = {length: iter(queue) for length, queue in pieces_by_length.items()}
        n_placed = 0
        for sequence_id, bin_lengths in enumerate(
            sorted(bins, key=sum), group * IDS_PER_GROUP
        ):
            is_pooled = sum(
                bin_lengths
            ) < packing.capacity and n_placed < POOLED_FRACTION * len(lengths)
            offset = 0
            n_placed += len(bin_lengths)
            for length in bin_lengths:
                yield *next(queues[length]), length, sequence_id, offset, is_pooled
                offset += length
