"""Executor-side helpers for processing Arrow batches in chunks of bounded size."""

import codecs
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized code needs tens of bytes of memory per character, so text is processed in slices of this size.
SLICE_BYTES = 2**19

# Characters of overlap on either side of each chunk of a long text.
CONTEXT = 64

# An output batch is flushed when it reaches either limit.
OUTPUT_ROWS = 10_000
OUTPUT_BYTES = 8 * 2**20

SPACE = ord(" ")

# The odd number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Inclusive code point ranges treated as word separators: ASCII and Latin-1 other than letters, general
# punctuation and symbols, CJK punctuation, and pictographs.
SEPARATOR_RANGES = (
    (0x00, 0x40),
    (0x5B, 0x60),
    (0x7B, 0xBF),
    (0x2000, 0x2BFF),
    (0x3000, 0x3004),
    (0x3008, 0x3020),
    (0x1F000, 0x1FAFF),
)


def broadcast_by_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size together with its class, and return a function that loads it in a task.

    Python workers cache broadcasts, so each worker deserializes the object once and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def load() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = cloudpickle.loads(
                broadcast.value.pop("pickled")
            )
        return broadcast.value["loaded"]

    return load


def spans(weights: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split rows into consecutive ranges whose total weight, excluding the last row, is within `budget`."""
    boundaries = np.flatnonzero(np.diff(start_offsets(weights) // budget)) + 1
    return (
        list(pairwise([0, *boundaries.tolist(), len(weights)])) if len(weights) else []
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges `[start, start + length)`."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique`, which hashes integers before sorting."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_bytes` each, without splitting a text. Texts must be non-null."""
    for start, end in spans(pc.binary_length(texts).to_numpy() + 1, target_bytes):
        yield texts[start:end]


class LetterChunk(NamedTuple):
    """The concatenated code points of normalized texts, the start offset of each, and the row index of the first.

    Each text is lowercased and reduced to its runs of letters, with one space before, between and after them. A text
    with no letters becomes a single space. Only positions in `own` belong to this chunk; the rest are overlap.
    """

    points: np.ndarray
    starts: np.ndarray
    first_row: int
    own: slice


def iter_letter_chunks(texts: pa.Array) -> Iterator[LetterChunk]:
    """Yield non-null texts in chunks of bounded size. Long texts are split, with each position owned by one chunk."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in spans(sizes + 1, SLICE_BYTES):
        short_end = end - 1 if sizes[end - 1] > SLICE_BYTES else end
        if padded := [
            f" {text} " for text in pc.utf8_lower(texts[start:short_end]).to_pylist()
        ]:
            points, starts = _collapse_non_letters(
                _to_code_points("".join(padded)),
                start_offsets(np.fromiter(map(len, padded), np.int64)),
            )
            yield LetterChunk(points, starts, start, slice(0, len(points)))
        if short_end < end:
            yield from _split_long_text(
                memoryview(texts[short_end].as_buffer()), short_end
            )


def _split_long_text(content: memoryview, row: int) -> Iterator[LetterChunk]:
    chunks = (
        bytes(content[start : start + SLICE_BYTES])
        for start in range(0, len(content), SLICE_BYTES)
    )
    overlap = _to_code_points(" ")
    own_start = 0
    starts = np.zeros(1, np.int64)
    for text in chain(codecs.iterdecode(chunks, "utf-8"), " "):
        points, _ = _collapse_non_letters(
            np.concatenate([overlap, _to_code_points(pc.utf8_lower(text).as_py())]),
            starts,
        )
        own_end = max(len(points) - CONTEXT, own_start)
        yield LetterChunk(points, starts, row, slice(own_start, own_end))
        overlap = points[max(own_end - CONTEXT, 0) :]
        own_start = min(own_end, CONTEXT)
    yield LetterChunk(overlap, starts, row, slice(own_start, len(overlap)))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _collapse_non_letters(
    points: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    letter_lookup = np.ones(0x110000, bool)
    for first, last in SEPARATOR_RANGES:
        letter_lookup[first : last + 1] = False
    is_letter = letter_lookup.take(points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    return np.where(is_letter, points, SPACE)[keep_mask], start_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples, converting 512 rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 512).columns)
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of bounded size."""

    def to_batch(buffer: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, field.type)
                for field, values in zip(schema, zip(*buffer))
            ],
            schema,
        )

    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) >= OUTPUT_ROWS or buffer_size >= OUTPUT_BYTES:
            yield to_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield to_batch(buffer)


def frugal[T](
    task: Callable[[Iterator[T]], Iterable[T]],
) -> Callable[[Iterator[T]], Iterator[T]]:
    """Wrap a task function so it releases unused memory to the operating system when it finishes.

    Python workers are reused, so each would otherwise retain the peak memory of any task it has run.
    """

    @wraps(task)
    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a row generator function, using Arrow for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        frugal(
            lambda batches: rows_to_batches(
                func(batches_to_rows(batches)), arrow_schema
            )
        ),
        schema,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer key into small batches that never split a key's rows.

    All rows for a key are buffered in memory, so the caller must bound their size.
    """
    buffer = []
    for batch in batches:
        rows_per_chunk = max(
            batch.num_rows * 4 * SLICE_BYTES // max(batch.nbytes, 1), 1
        )
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
