"""Arrow IPC files of fixed-length token sequences, which a trainer can memory-map for random access.

Documents are concatenated and split into sequences. Each row of a file is one sequence:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of booleans; false only for the padding in a file's last sequence
    doc_ids          IDs of the documents that end in this sequence
    doc_ends         exclusive end offset of each of those documents within the sequence

Files are uncompressed and every batch but the last has the same number of rows, so a sequence can be located directly
from its index and read zero-copy.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from purser.llm.batches import broadcast_by_value, frugal, map_rows, spans
from purser.llm.corpus import unicode_text
from purser.llm.encoding import Encoder, Vocabulary
from purser.llm.shards import create_shard, repartition_by_file, open_seekable
from purser.sources.filesystem import qualify_path
from purser.sources.store import StoredTable
from purser.workspace import stage

# Bytes of text to tokenize per batch.
ENCODE_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TokenLayout:
    """The sequence length, batch size and end-of-document token ID, which is also used to pad the last sequence."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256


class SequenceFile:
    """A random-access view of the sequences in one token file, for use in a data loader. Close it when done."""

    def __init__(self, location: str) -> None:
        self._source = open_seekable(location)
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_index = self._reader.num_record_batches - 1
        self._length = (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask. Both are zero-copy views on a mounted file system."""
        batch_index, row_index = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def close(self) -> None:
        """Close the underlying file."""
        self._source.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenLayout,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into a shared folder, one file per range of `order`, and return the manifest.

    The manifest has one row per file: shard, path, n_sequences, n_tokens and first_token, the total token count of all
    preceding files. It is stored in the same folder, and only the files it lists are part of the dataset.

    Rows are not deduplicated. Nulls sort first and ties are broken by a hash of the text. Null or empty text produces
    only the end-of-document token, and long texts span multiple sequences. Extra columns are ignored, and empty input
    produces no token files.
    """
    spark = docs.sparkSession
    sort_keys = [f"key_{index}" for index in range(len(order) + 1)]
    keyed = docs.select(
        col("doc_id").cast("long"), unicode_text(), *order, xxhash64("text")
    )
    ordered = (
        keyed.toDF("doc_id", "text", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    id_type = (
        np.uint16 if max(vocabulary.size - 1, layout.end_id) < 2**16 else np.uint32
    )
    load_encoder = broadcast_by_value(spark, Encoder(vocabulary))
    write_partition = partial(
        _write_partition, qualify_path(spark, folder), load_encoder, layout, id_type
    )
    schema = "shard long, path string, n_sequences long, n_tokens long"
    files = stage(
        ordered.select("doc_id", "text").mapInArrow(frugal(write_partition), schema)
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return StoredTable(spark, f"{folder}/manifest").write(
        files.withColumn("first_token", first_token)
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from a folder of token files: doc_id, start, n_tokens and `ids` as little-endian uint32 bytes.

    `start` is the document's global token offset, excluding padding. Document boundaries come from the stored end
    offsets, because the end-of-document ID may also occur as a regular token.
    """
    files = repartition_by_file(
        StoredTable(spark, f"{folder}/manifest").read().select("path", "first_token")
    )
    return map_rows(
        files, _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_partition(
    folder: str,
    load_encoder: Callable[[], Encoder],
    layout: TokenLayout,
    id_type: type,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    packed = _pack_token_batches(
        _encode_documents(chain([first_batch], batches), load_encoder(), layout.end_id),
        layout,
        id_type,
    )
    first_packed = next(packed)
    schema = first_packed.schema.with_metadata(
        {"sequences_per_batch": str(layout.sequences_per_batch)}
    )
    path, stream = create_shard(folder, ".arrow")
    n_sequences = n_tokens = 0
    with stream, pa.ipc.new_file(stream, schema) as writer:
        for batch in chain([first_packed], packed):
            writer.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].values.true_count
    entry = {
        "shard": TaskContext.get().partitionId(),
        "path": path,
        "n_sequences": n_sequences,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document IDs, tokens, end offsets) per chunk of documents, appending `end_id` to each document."""
    for batch in batches:
        for start, end in spans(
            pc.binary_length(batch["text"]).to_numpy(), ENCODE_BATCH_BYTES
        ):
            tokens, lengths = encoder.encode(batch["text"][start:end])
            yield batch["doc_id"][start:end], np.insert(
                tokens, np.cumsum(lengths), end_id
            ), np.cumsum(lengths + 1)


def _pack_token_batches(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    layout: TokenLayout,
    id_type: type,
) -> Iterator[pa.RecordBatch]:
    """Pack the token stream into full batches, buffering the remainder. The last batch is padded."""
    batch_tokens = layout.sequence_length * layout.sequences_per_batch
    doc_ids = pa.array([], pa.int64())
    tokens = np.zeros(0, id_type)
    ends = np.zeros(0, np.int64)
    for chunk_doc_ids, chunk_tokens, chunk_ends in encoded:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        ends = np.concatenate([ends, len(tokens) + chunk_ends])
        tokens = np.concatenate([tokens, chunk_tokens.astype(id_type)])
        while len(tokens) >= batch_tokens:
            n_complete = np.searchsorted(ends, batch_tokens, "right")
            yield _build_sequence_batch(
                doc_ids[:n_complete], tokens[:batch_tokens], ends[:n_complete], layout
            )
            doc_ids = doc_ids[n_complete:]
            tokens = tokens[batch_tokens:]
            ends = ends[n_complete:] - batch_tokens
    if len(tokens):
        yield _build_sequence_batch(doc_ids, tokens, ends, layout)


def _build_sequence_batch(
    doc_ids: pa.Array, tokens: np.ndarray, ends: np.ndarray, layout: TokenLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(tokens, (0, -len(tokens) % seq_len), constant_values=layout.end_id)
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, seq_len), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(tokens), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % seq_len + 1).astype(np.int32)
            ),
        }
    )


def _read_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, start in files:
        with open_seekable(path) as source:
            for doc_id, token_ids in _iter_documents(pa.ipc.open_file(source)):
                yield doc_id, start, len(token_ids), token_ids.astype("<u4").tobytes()
                start += len(token_ids)


def _iter_documents(
    reader: pa.ipc.RecordBatchFileReader,
) -> Iterator[tuple[int | None, np.ndarray]]:
    carryover = []
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        tokens = batch["input_ids"].flatten().to_numpy()
        seq_len = batch["input_ids"].type.list_size
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        end_offsets = batch["doc_ends"].flatten()
        start = 0
        for doc_id, end in zip(
            batch["doc_ids"].flatten().to_pylist(),
            row_indices * seq_len + end_offsets.to_numpy(),
        ):
            yield doc_id, np.concatenate([*carryover, tokens[start:end]])
            carryover, start = [], end
        carryover.append(tokens[start:])
