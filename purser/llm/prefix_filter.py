"""Prefix filtering to rule out documents that have no near duplicate, without generating any pairs.

This is the positional filter of Xiao, Wang, Lin and Yu (2008). Given a global shingle order, if the first shingle that
A and B share is preceded by a shingles in A and b in B, their similarity is at most (|A| - a) / (|A| + b). The bound
holds for any order and is tight when rare shingles come first, because shared template content then sorts last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from purser.llm.batches import SLICE_BYTES, spans, start_offsets
from purser.llm.corpus import text_or_empty
from purser.llm.minhash import SimilarityConfig, shingle_hashes
from purser.operators.skew import HotKeys
from purser.workspace import stage

# Shingles are ordered by approximate frequency, counted in 2^20 hash cells. Only these 8 MiB are collected and broadcast.
CELL_BITS = 20


def find_candidate_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the doc_id of every document with a near duplicate in `docs` (doc_id, text). May include false positives.

    Ids must be unique and non-null. The full texts are scanned twice, and only their rarest shingles are shuffled.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_cells, similarity), "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy(), 2**CELL_BITS
    )
    select_prefixes = partial(
        _select_prefix_shingles,
        similarity,
        docs.sparkSession.sparkContext.broadcast(counts),
    )
    prefixes = stage(
        texts.mapInArrow(
            select_prefixes, "doc_id long, shingle long, before long, slack long"
        )
    )

    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("size"), F.min("before").alias("fewest_before")
    )
    shared = stage(shingle_stats.filter("size > 1"))
    matches = HotKeys.from_sizes(shared, ["shingle"], "size").join(
        prefixes, shared, ["doc_id"]
    )
    return (
        matches.filter(col("slack") >= similarity.percent * col("fewest_before"))
        .select("doc_id")
        .distinct()
    )


def _hash_shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, shingle counts and concatenated per-document sorted hashes for each slice of documents."""
    for batch in batches:
        for start, end in spans(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            texts = batch["text"][start:end].to_pylist()
            shingle_sets = [
                shingle_hashes(text.lower().split(), similarity.shingle_words)
                for text in texts
            ]
            yield batch["doc_id"][start:end].to_numpy(), np.fromiter(
                map(len, shingle_sets), np.int64
            ), np.concatenate(shingle_sets)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - CELL_BITS)).view(np.int64)


def _count_cells(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS, np.int64)
    for _, _, hashes in _hash_shingle_batches(similarity, batches):
        np.add.at(counts, _cells(hashes), 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def _select_prefix_shingles(
    similarity: SimilarityConfig, counts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's prefix: the shingles that could be the first it shares with a near duplicate.

    `slack` is the budget that the threshold leaves for preceding shingles in the other document, each of which costs
    `similarity.percent`. The sort is stable, so frequency ties are broken by hash in every document.
    """
    for doc_ids, sizes, hashes in _hash_shingle_batches(similarity, batches):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        ordered = hashes[np.lexsort((counts.value[_cells(hashes)], rows))].view(
            np.int64
        )
        positions = np.arange(len(rows)) - start_offsets(sizes)[rows]
        slack = 100 * (sizes[rows] - positions) - similarity.percent * sizes[rows]
        ranked = pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "shingle": ordered,
                "before": positions,
                "slack": slack,
            }
        )
        yield ranked.filter(slack >= 0)
