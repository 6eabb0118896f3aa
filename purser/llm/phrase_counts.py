"""Exact counts of all frequent phrases in a corpus, stored as one count transducer per prefix range.

A phrase is encoded as a path: its language followed by its words. Each text shard sorts its n-grams and builds one
transducer per range. Spark shuffles the transducers by range, and their union sums the weights. A phrase is assigned
to a range by the hash of its shortest non-hot prefix, and the ranges split the hash space evenly. This handles skew: a
word or bigram that starts a third of all phrases is partitioned by the next word, and its own count is shuffled as one
arc per shard.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from purser.llm.automata import (
    END,
    Automata,
    Paths,
    to_binary_array,
    build,
    compose,
    dictionary_encode_words,
    union,
)
from purser.llm.batches import (
    HASH_MULTIPLIER,
    broadcast_by_value,
    map_rows,
    start_offsets,
)
from purser.llm.corpus import unicode_text
from purser.operators.skew import HotKeys, get_shuffle_partitions
from purser.workspace import stage

UNKNOWN_LANGUAGE = "und"

# BLANKS separate words. STOPS are phrase boundaries, which no phrase crosses.
BLANKS = b" \t"
STOPS = b".,;:!?\n\v\f\r"

# Target bytes of input text per shard and per range.
SHARD_BYTES = 2 * 2**20
RANGE_BYTES = 4 * 2**20

# Maximum number of ranges a transducer is split into per stage, as smaller parts are not worth the overhead. Larger
# range counts take multiple stages.
FAN_OUT = 512

# Hot prefixes are detected on a 1-in-SAMPLING sample of documents, and at most MAX_HOT_PREFIXES hashes (32 MiB) are
# broadcast. Both settings affect only partitioning: the counts cover every document and do not change.
SAMPLING = 128
MAX_HOT_PREFIXES = 2**22

_WORD = b"[^%s]" % re.escape(BLANKS + STOPS)
_TRANSDUCERS = "range long, transducer binary"


@dataclass(frozen=True)
class PrefixRanges:
    """Phrase partitioner: the range count and a loader for the hot prefix hashes. A language-only prefix is always hot."""

    count: int
    load_hot: Callable[[], pd.Index]

    def divide(self, paths: Paths) -> tuple[Paths, np.ndarray, np.ndarray]:
        """Copy each path to every range that owns some of its weights. Returns the copies, range ids and source indices."""
        rows, parts = np.arange(paths.labels.shape[1]), []
        for depth, hashes in enumerate(_prefix_hashes(paths)):
            rows = rows[paths.labels[depth, rows] != END]
            is_hot = (
                self.load_hot().get_indexer(hashes[rows]) >= 0
                if depth
                else np.ones(len(rows), bool)
            )
            emit_mask = ~is_hot | (paths.weights[depth, rows] > 0)
            labels = paths.labels.take(rows[emit_mask], 1)
            weights = paths.weights.take(rows[emit_mask], 1)
            labels[depth + 1 :] *= ~is_hot[emit_mask]
            weights[:depth] = 0
            parts.append(
                (
                    labels,
                    weights,
                    (hashes[rows[emit_mask]] >> 32) * self.count >> 32,
                    rows[emit_mask],
                )
            )
            rows = rows[is_hot]
        labels, weights, range_ids, source_indices = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*parts)
        )
        return (
            Paths(paths.symbols, labels, weights),
            range_ids.view(np.int64),
            source_indices,
        )

    def transducers(self, paths: Paths) -> Iterator[tuple[int, bytes]]:
        """Partition the paths and yield (range id, serialized transducer) for each non-empty range."""
        partitioned, range_ids, _ = self.divide(paths)
        if len(range_ids):
            unique_range_ids, automata = build(partitioned, range_ids)
            yield from zip(unique_range_ids.tolist(), automata.dump())


@dataclass(frozen=True)
class PhraseCounts:
    """A materialized (range, transducer) table and the partitioner that maps phrases to ranges."""

    transducers: DataFrame
    ranges: PrefixRanges

    def phrases(self) -> DataFrame:
        """Return lang, words and count for every counted phrase. The empty phrase holds its language's total word count."""

        def decode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized in batch["transducer"]:
                    paths, counts = union(Automata.load([serialized.as_py()]))
                    yield pa.record_batch(
                        {"path": paths.cast(pa.list_(pa.string())), "count": counts}
                    )

        decoded = self.transducers.mapInArrow(
            decode_paths, "path array<string>, count long"
        )
        return decoded.selectExpr(
            "path[0] AS lang", "slice(path, 2, size(path)) AS words", "count"
        )

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Add a `count` to each row of `queries` (lang, words; no nulls), or 0 if the phrase is below the minimum count.

        Rows are shuffled by range and composed with that range's transducer in batches. Hot ranges are salted, and
        their transducers are replicated to every salt.
        """
        with_path = queries.drop("count").select(
            struct("*").alias("row"), expr("array(lang) || words AS path")
        )
        row_field, path_field = with_path.schema
        with_range = stage(
            with_path.mapInArrow(
                partial(_append_range_column, self.ranges),
                StructType([row_field, path_field]).add("range", "long"),
            )
        )
        hot = HotKeys.of(with_range, ["range"])
        combined = hot.salted(with_range, ["row"]).unionByName(
            hot.replicated(self.transducers), allowMissingColumns=True
        )
        ordered = combined.repartition("range", "_salt").sortWithinPartitions(
            "range", isnull("transducer")
        )
        return ordered.mapInArrow(
            _compose_with_transducers, StructType([row_field]).add("count", "long")
        ).select("row.*", "count")


def count_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30
) -> PhraseCounts:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per language in `docs` (text, lang).

    A-Z is lowercased, and occurrences may overlap. A null text is treated as empty and a null language as `und`.
    Duplicate rows are each counted. Long texts are processed in overlapping chunks and never truncated. Extra columns
    are ignored, and empty input returns no phrases.
    """
    spark = docs.sparkSession
    language = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        language.cast("binary").alias("lang"),
        unicode_text().cast("binary").alias("text"),
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_ranges = max(total_bytes // RANGE_BYTES + 1, get_shuffle_partitions(spark))
    load_hot = broadcast_by_value(spark, _find_hot_prefixes(texts, max_words, n_ranges))

    def merge_by_range(
        transducers: DataFrame, n_salts: int, threshold: int, ranges: PrefixRanges
    ) -> DataFrame:
        salted = transducers.select(
            "range",
            pmod(xxhash64("transducer"), lit(n_salts)).alias("lot"),
            "transducer",
        )
        partitioned = salted.repartition(
            get_shuffle_partitions(spark), "range", "lot"
        ).sortWithinPartitions("range", "lot")
        return map_rows(
            partitioned, partial(_merge_transducers, threshold, ranges), _TRANSDUCERS
        )

    ranges = PrefixRanges(min(n_ranges, FAN_OUT), load_hot)
    transducers = map_rows(
        texts, partial(_build_shard_transducers, max_words, ranges), _TRANSDUCERS
    )
    while ranges.count < n_ranges:
        n_salts, ranges = 4 * n_ranges // ranges.count, PrefixRanges(
            min(n_ranges, ranges.count * FAN_OUT), load_hot
        )
        transducers = merge_by_range(transducers, n_salts, 1, ranges)
    return PhraseCounts(
        stage(merge_by_range(transducers, 1, max(min_count, 1), ranges)), ranges
    )


def _find_hot_prefixes(texts: DataFrame, max_words: int, n_ranges: int) -> pd.Index:
    """Return the hashes of prefixes estimated to start more than a quarter of an average range's phrases."""

    def count_prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for paths in _iter_ngram_shards(rows, max_words):
            yield None, paths.labels.shape[1]
            hashes = _prefix_hashes(paths)[1:-1][paths.labels[1:-1] != END]
            prefixes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield from zip(prefixes[counts > 1].tolist(), counts[counts > 1].tolist())

    partial_counts = map_rows(
        texts.sample(1 / SAMPLING, seed=0), count_prefixes, "prefix long, n long"
    )
    counts = stage(partial_counts.groupBy("prefix").agg(F.sum("n").alias("n")))
    threshold = (counts.agg(F.max("n")).first()[0] or 0) // (4 * n_ranges)
    hot = counts.where(col("prefix").isNotNull() & (col("n") > threshold))
    if hot.count() > MAX_HOT_PREFIXES:
        hot = hot.orderBy(desc("n"), "prefix").limit(MAX_HOT_PREFIXES)
    return pd.Index(hot.toArrow()["prefix"].to_numpy().view(np.uint64))


def _prefix_hashes(paths: Paths) -> np.ndarray:
    """Hash every prefix of every path. The hashes are consistent across shards."""
    words = paths.symbols.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).take(
        paths.labels
    )
    for previous, current in pairwise(hashes):
        current += (previous ^ previous >> 32) * HASH_MULTIPLIER
    return hashes


def _iter_ngram_shards(rows: Iterator[tuple], max_words: int) -> Iterator[Paths]:
    """Yield the n-grams of (language, text) rows in shards of about `SHARD_BYTES` of text.

    Long texts are split at word boundaries. Each chunk includes the next few words as overlap, which completes its
    n-grams but starts no new ones.
    """
    overlap_pattern = re.compile(
        b"(%s*)(?:[%s]+%s+){0,%d}" % (_WORD, BLANKS, _WORD, max_words - 1)
    )
    chunks, shard_size = [], 0
    for language, text in rows:
        start = 0
        while start < len(text):
            boundary = overlap_pattern.match(text, start + SHARD_BYTES - shard_size)
            chunks.append(
                (language, text[start : boundary.end()], boundary.end(1) - start)
            )
            shard_size = shard_size + boundary.end(1) - start
            start = boundary.end(1)
            if shard_size >= SHARD_BYTES:
                yield _build_ngram_paths(*zip(*chunks), max_words)
                chunks, shard_size = [], 0
    if chunks:
        yield _build_ngram_paths(*zip(*chunks), max_words)


def _build_ngram_paths(
    languages: tuple[bytes],
    texts: tuple[bytes],
    overlap_offsets: tuple[int],
    max_words: int,
) -> Paths:
    """Build a path for the longest n-gram at each word, counting all its prefixes, and one for each text's word count."""
    content = b"\n".join([*texts, b""]).lower()
    data = np.frombuffer(
        content.translate(bytes.maketrans(BLANKS + STOPS, b"  " + b"." * len(STOPS))),
        np.uint8,
    )
    is_stop = data == ord(".")
    starts, ends = (
        np.flatnonzero(np.diff(is_stop | (data == ord(" ")), prepend=True))
        .reshape(-1, 2)
        .T
    )
    words = to_binary_array(content.translate(None, BLANKS + STOPS), ends - starts)
    symbols, symbol_ids = dictionary_encode_words(
        pa.concat_arrays([pa.array(languages, words.type), words])
    )
    language_ids, word_ids = np.split(symbol_ids, [len(texts)])

    text_starts = start_offsets(np.fromiter(map(len, texts), np.int64) + 1)
    text_index = np.searchsorted(text_starts, starts, "right") - 1
    segment_index = np.searchsorted(np.flatnonzero(is_stop), starts)
    labels = np.full((max_words + 1, len(word_ids)), END, np.int32)
    labels[0], labels[1] = language_ids[text_index], word_ids
    for shift in range(1, max_words):
        labels[shift + 1, :-shift] = word_ids[shift:] * (
            segment_index[shift:] == segment_index[:-shift]
        )
    is_ngram_start = starts < (text_starts + overlap_offsets)[text_index]

    labels = np.concatenate(
        [
            np.pad(language_ids[None], ((0, max_words), (0, 0))),
            labels.compress(is_ngram_start, 1),
        ],
        axis=1,
    )
    weights = (labels != END).astype(np.int32)
    weights[0] = np.bincount(text_index[is_ngram_start], minlength=labels.shape[1])
    return Paths(symbols, labels, weights)


def _build_shard_transducers(
    max_words: int, ranges: PrefixRanges, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for paths in _iter_ngram_shards(rows, max_words):
        yield from ranges.transducers(paths)


def _merge_transducers(
    min_count: int, ranges: PrefixRanges, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, group in groupby(rows, lambda row: row[:2]):
        yield from ranges.transducers(
            Paths.of(
                *union(Automata.load(serialized for *_, serialized in group), min_count)
            )
        )


def _append_range_column(
    ranges: PrefixRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, range_ids, source_indices = ranges.divide(Paths.of(batch["path"]))
        yield batch.append_column(
            "range", pa.array(range_ids[np.argsort(source_indices)])
        )


def _compose_with_transducers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up each row's count. Input must be sorted by range, with each range's transducer (if any) first."""
    loaded_range = transducer = None
    for batch in batches:
        range_ids, starts = np.unique(batch["range"].to_numpy(), return_index=True)
        for range_id, (start, end) in zip(
            range_ids, pairwise([*starts, batch.num_rows])
        ):
            if batch["transducer"][start].is_valid:
                loaded_range = range_id
                transducer = Automata.load([batch["transducer"][start].as_py()])
            rows = batch[start:end].select(["row", "path"]).drop_null()
            paths = Paths.of(rows["path"])
            counts = (
                compose(paths, transducer)
                if range_id == loaded_range
                else np.zeros(rows.num_rows, np.int64)
            )
            yield pa.record_batch({"row": rows["row"], "count": counts})
