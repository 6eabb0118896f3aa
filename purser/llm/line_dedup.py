"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices.

Only line hashes and positions are sorted, and the result for each document is a bitmap of a few bytes. The texts are
not needed again until the bitmaps are applied.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, spark_partition_id
from xxhash import xxh3_128_digest

from purser.llm.batches import map_rows
from purser.llm.corpus import deduplicate_by_id, text_or_empty
from purser.operators.skew import get_shuffle_partitions
from purser.workspace import freeze, create_local_df, stage


def compute_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    min_length: int = 1,
    keep_first: bool = True,
) -> DataFrame:
    """Compute which lines of `docs` (doc_id, text) to keep. Returns doc_id, n_lines, n_dropped and keep_bitmap.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_length` characters and occurs in at least `min_documents` documents, all
    its lines are dropped, except the first (by document ID and position) when `keep_first` is set. The bitmap has
    one bit per line, least significant bit first, and is compressed with raw DEFLATE.

    Lines are range-partitioned by 128-bit key hash and document ID, so a line that occurs in every document is
    spread across many tasks. Each task streams its partition sorted by hash, document ID and position.

    A null or empty text counts as one empty line, and texts are never truncated. A key repeated within a document
    counts once towards `min_documents`. Duplicate IDs are resolved by `deduplicate_by_id`. Extra columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, position int, hash binary, opens_document boolean"
    lines = stage(
        map_rows(_cast_text_to_binary(docs), partial(_hash_lines, min_length), schema)
    )
    partitioned = lines.filter("hash IS NOT NULL").repartitionByRange(
        get_shuffle_partitions(spark), "hash", "doc_id"
    )
    sorted_lines = freeze(
        partitioned.sortWithinPartitions("hash", "doc_id", "position").select(
            spark_partition_id().alias("part"),
            "hash",
            "doc_id",
            "position",
            "opens_document",
        )
    )
    cross_partition_counts = spark.sparkContext.broadcast(
        _count_cross_partition_hashes(sorted_lines)
    )
    dropped = map_rows(
        sorted_lines,
        lambda rows: _find_dropped_lines(
            rows, cross_partition_counts.value, min_documents, keep_first
        ),
        "doc_id long, position int",
    )
    line_counts = lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    decisions = line_counts.join(
        dropped.groupBy("doc_id").agg(collect_list("position")), "doc_id", "left"
    )
    return map_rows(
        decisions,
        _pack_bitmaps,
        "doc_id long, n_lines long, n_dropped long, keep_bitmap binary",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `bitmaps` with a `text` column containing the kept lines of the corresponding document in `docs`."""

    def filter_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_lines, n_dropped, bitmap, text in rows:
            if n_dropped:
                text = b"\n".join(
                    compress(text.split(b"\n"), unpack_bitmap(bitmap, n_lines))
                )
            yield doc_id, n_lines, n_dropped, bitmap, text

    joined = bitmaps.select("doc_id", "n_lines", "n_dropped", "keep_bitmap").join(
        _cast_text_to_binary(docs), "doc_id"
    )
    schema = (
        "doc_id long, n_lines long, n_dropped long, keep_bitmap binary, text binary"
    )
    return map_rows(joined, filter_lines, schema).withColumn(
        "text", col("text").cast("string")
    )


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decompress a bitmap into a boolean mask that is True for each kept line."""
    packed = np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(packed, count=n_lines, bitorder="little").view(bool)


def _cast_text_to_binary(docs: DataFrame) -> DataFrame:
    """Deduplicate by ID and cast `text` to binary, so `strip` and `lower` affect only ASCII, as line keys require."""
    return deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty().cast("binary")
    )


def _hash_lines(min_length: int, docs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a row per line with its key hash (null if too short) and a flag for its first occurrence in a document."""
    for doc_id, text in docs:
        seen = set()
        for position, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            digest = (
                xxh3_128_digest(key)
                if len(key.decode(errors="replace")) >= min_length
                else None
            )
            yield doc_id, position, digest, digest not in seen
            seen.add(digest)


def _count_cross_partition_hashes(
    sorted_lines: DataFrame,
) -> dict[bytes, dict[int, int]]:
    """Count documents per partition for each hash that spans partitions (at most two such hashes per partition)."""
    bounds = sorted_lines.groupBy("part").agg(F.min("hash"), F.max("hash")).collect()
    boundary_counts = Counter(
        digest for _, first, last in bounds for digest in {bytes(first), bytes(last)}
    )
    spanning_hashes = create_local_df(
        sorted_lines.sparkSession,
        [(digest,) for digest, n in boundary_counts.items() if n > 1],
        "hash binary",
    )
    counts = (
        sorted_lines.filter("opens_document")
        .join(broadcast(spanning_hashes), "hash")
        .groupBy("hash", "part")
        .count()
    )
    doc_counts = defaultdict(dict)
    for digest, partition_id, count in counts.collect():
        doc_counts[bytes(digest)][partition_id] = count
    return dict(doc_counts)


def _find_dropped_lines(
    rows: Iterator[tuple],
    cross_partition_counts: dict[bytes, dict[int, int]],
    min_documents: int,
    keep_first: bool,
) -> Iterator[tuple]:
    """Yield the lines to drop from a sorted partition, buffering them only until their key reaches `min_documents`."""
    for (partition_id, digest), group in groupby(rows, itemgetter(0, 1)):
        doc_count, keep_next, pending = 0, keep_first, []
        if partition_counts := cross_partition_counts.get(digest):
            doc_count = sum(partition_counts.values()) - partition_counts[partition_id]
            keep_next = keep_first and partition_id == min(partition_counts)
        for _, _, doc_id, position, is_first_in_doc in group:
            doc_count += is_first_in_doc
            if not keep_next:
                pending.append((doc_id, position))
            keep_next = False
            if doc_count >= min_documents:
                yield from pending
                pending.clear()


def _pack_bitmaps(decisions: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, n_lines, dropped in decisions:
        dropped = dropped or []
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped] = False
        yield doc_id, n_lines, len(dropped), zlib.compress(
            np.packbits(keep_mask, bitorder="little"), wbits=-9
        )
