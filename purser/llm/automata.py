"""Executor-side phrase counting with array-backed weighted acyclic automata over words.

Each automaton is a deterministic transducer from word sequences to counts: a sequence's count is the weight of the
arc that consumes its last word. An arc of weight 0 is only a prefix of longer sequences. A state's outgoing arcs are
stored contiguously, and each incoming arc holds their relative offset and count. The first arc enters the start state.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from purser.llm.batches import ranges, start_offsets

ARC_DTYPE = np.dtype(
    [("weight", "<i8"), ("jump", "<i4"), ("degree", "<i4"), ("label_bytes", "<i4")]
)

# Padding label for positions past the last word of a path.
END = 0


class Paths(NamedTuple):
    """Word sequences as indices into `symbols`, with their arc weights: one column per path, one row per depth."""

    symbols: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, sequences: pa.Array, counts: np.ndarray | int = 1) -> "Paths":
        """Build paths from non-empty word lists. Only full sequences are counted, not their prefixes."""
        symbols, word_ids = dictionary_encode_words(
            sequences.flatten().cast(pa.binary())
        )
        lengths = pc.list_value_length(sequences).to_numpy()
        depths = np.arange(lengths.max(initial=1))[:, None]
        labels = np.full((len(depths), len(lengths)), END, np.int32)
        labels.T[(depths < lengths).T] = word_ids
        return cls(symbols, labels, (depths == lengths - 1) * counts)


class Automata(NamedTuple):
    """Concatenated automata: their arcs, the word label of each arc, and the index of each automaton's entry arc."""

    arcs: np.ndarray
    labels: pa.Array
    entries: np.ndarray

    @classmethod
    def load(cls, blobs: Iterable[bytes]) -> "Automata":
        """Deserialize one or more blobs produced by `dump`."""
        decompressor = zstandard.ZstdDecompressor()
        arc_buffers = []
        label_buffers = []
        for blob in blobs:
            content = decompressor.decompress(blob)
            size = int.from_bytes(content[:8], "little") * ARC_DTYPE.itemsize
            arc_buffers.append(
                np.frombuffer(content, np.uint8, size, 8)
                .reshape(ARC_DTYPE.itemsize, -1)
                .T.copy()
            )
            label_buffers.append(content[8 + size :])
        arcs = np.concatenate(arc_buffers).view(ARC_DTYPE).ravel()
        labels = to_binary_array(b"".join(label_buffers), arcs["label_bytes"])
        return cls(
            arcs, labels, start_offsets(np.fromiter(map(len, arc_buffers), np.int64))
        )

    def dump(self) -> Iterator[bytes]:
        """Serialize each automaton to a compressed blob. Arcs are byte-shuffled first, since most bytes are zero."""
        compressor = zstandard.ZstdCompressor(level=1)
        arc_bytes = self.arcs.view(np.uint8).reshape(-1, ARC_DTYPE.itemsize)
        label_buffer = memoryview(self.labels.buffers()[2])
        offsets = np.append(0, np.cumsum(self.arcs["label_bytes"]))
        for start, end in pairwise([*self.entries.tolist(), len(self.arcs)]):
            header = (end - start).to_bytes(8, "little")
            words = label_buffer[offsets[start] : offsets[end]]
            yield compressor.compress(
                b"".join([header, arc_bytes[start:end].T.copy(), words])
            )

    def following(self, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated successors of the given arcs, and the number of successors of each."""
        degrees = self.arcs["degree"][arcs]
        return ranges(arcs + self.arcs["jump"][arcs], degrees), degrees


class _Layer(NamedTuple):
    """The arcs at one depth. `first` and `degree` are the offset and count of their successors in the next layer."""

    owner: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    degree: np.ndarray


def to_binary_array(content: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array that splits the buffer into values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words, with index 0 reserved for `END`, and each word's index in it."""
    encoded = words.dictionary_encode()
    return (
        pa.concat_arrays([pa.array([b""], words.type), encoded.dictionary]),
        encoded.indices.to_numpy() + 1,
    )


def build(paths: Paths, owners: np.ndarray) -> tuple[np.ndarray, Automata]:
    """Return the sorted distinct owners and one automaton per owner, built from its paths. Requires at least one path.

    This is the incremental construction for sorted input of Daciuk, Mihov, Watson and Watson (2000), vectorized over
    all paths: a path adds arcs only after its common prefix with the previous path, and a completed state is replaced
    by an equivalent registered state if one exists.
    """
    order = _fast_lexsort([owners, *paths.labels])
    owners = owners[order]
    is_new_prefix = np.append(True, owners[1:] != owners[:-1])
    arc_starts = np.flatnonzero(is_new_prefix)
    layers = [_Layer(owners[arc_starts], *np.zeros((4, len(arc_starts)), np.int64))]
    parents = []
    for labels, weights in zip(paths.labels, paths.weights):
        labels = labels[order]
        parent_arcs = np.cumsum(np.bincount(arc_starts, minlength=len(order))) - 1
        is_new_prefix[1:] |= labels[1:] != labels[:-1]
        run_starts = np.flatnonzero(is_new_prefix)
        is_arc = labels[run_starts] != END
        arc_starts = run_starts[is_arc]
        sums = np.add.reduceat(weights[order], run_starts, dtype=np.int64)[is_arc]
        layers.append(
            _Layer(
                owners[arc_starts],
                labels[arc_starts],
                sums,
                *np.zeros((2, len(arc_starts)), np.int64)
            )
        )
        parents.append(parent_arcs[arc_starts])
    for depth in reversed(range(len(parents))):
        layers[depth + 1] = _merge_equivalent_states(
            layers[depth], layers[depth + 1], parents[depth]
        )
    return layers[0].owner, _flatten_layers(layers, paths.symbols)


def union(automata: Automata, min_weight: int = 1) -> tuple[pa.Array, np.ndarray]:
    """Return the word sequences whose total weight across all automata is at least `min_weight`, and those totals.

    The automata are traversed in lockstep; each state of the union is the set of input states reached by one prefix.
    A sequence's count never exceeds that of its prefix, so the traversal is pruned at arcs whose total is too low.
    """
    arcs = automata.entries
    states = np.zeros_like(automata.entries)
    prefixes = np.zeros((1, 0), np.int64)
    symbols = automata.labels[:0]
    matches = []
    counts = []
    while len(arcs):
        arcs, degrees = automata.following(arcs)
        words, word_ids = dictionary_encode_words(automata.labels.take(arcs))
        merged_ids, keys = pd.factorize(np.repeat(states, degrees) << 32 | word_ids)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, merged_ids, automata.arcs["weight"][arcs])
        is_active = (sums >= min_weight) | (sums == 0)
        arcs = arcs[is_active[merged_ids]]
        states = (np.cumsum(is_active) - 1)[merged_ids[is_active[merged_ids]]]
        keys, sums = keys[is_active], sums[is_active]
        prefixes = np.column_stack(
            [prefixes[keys >> 32], len(symbols) + (keys & 0xFFFFFFFF)]
        )
        symbols = pa.concat_arrays([symbols, words])
        matches.append(prefixes[sums > 0])
        counts.append(sums[sums > 0])
    end_offsets = np.cumsum(
        np.repeat(np.arange(1, len(matches) + 1), list(map(len, matches)))
    )
    decoded_words = symbols.take(
        np.concatenate([sequences.ravel() for sequences in matches])
    )
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets), decoded_words
    ), np.concatenate(counts)


def compose(paths: Paths, transducer: Automata) -> np.ndarray:
    """Compose each path's linear acceptor with a single transducer and return its weight, or 0 if there is no match."""
    current_arcs = np.repeat(transducer.entries, paths.labels.shape[1])
    symbols = paths.symbols[1:].cast(transducer.labels.type)
    for labels in paths.labels:
        active_paths = np.flatnonzero((labels != END) & (current_arcs >= 0))
        states, incoming_arcs = pd.factorize(current_arcs[active_paths])
        arcs, degrees = transducer.following(incoming_arcs)
        word_ids = (
            pc.index_in(transducer.labels.take(arcs), symbols)
            .fill_null(END - 1)
            .to_numpy()
            + 1
        )
        transition_keys = (
            np.repeat(np.arange(len(degrees)), degrees) << 32 | word_ids
        )[word_ids != END]
        match_indices = pd.Index(transition_keys).get_indexer(
            states << 32 | labels[active_paths]
        )
        current_arcs[active_paths] = np.append(arcs[word_ids != END], -1)[match_indices]
    return np.where(current_arcs >= 0, transducer.arcs["weight"][current_arcs], 0)


def _fast_lexsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Sort like `np.lexsort` with the first column as primary key, but faster, by bit-packing keys with row indices."""
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    pending = [(column, int(column.max()).bit_length()) for column in columns]
    while pending:
        keys, used_bits = indices.copy(), index_bits
        while pending and used_bits + pending[-1][1] < 64:
            column, bits = pending.pop()
            keys |= column[order].astype(np.int64) << used_bits
            used_bits += bits
        keys.sort()
        order = order[keys & (2**index_bits - 1)]
    return order


def _merge_equivalent_states(
    parent_layer: _Layer, layer: _Layer, parents: np.ndarray
) -> _Layer:
    """Keep the arcs of one state per equivalence class, and update `parent_layer` in place to point to them."""
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    degrees = np.diff(starts, append=len(parents))
    arcs = np.column_stack(
        [
            layer.owner << 32 | layer.label,
            layer.weight,
            layer.first << 32 | layer.degree,
        ]
    )
    class_ids = (
        to_binary_array(arcs, degrees * 3 * arcs.itemsize)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_new = np.diff(np.maximum.accumulate(class_ids), prepend=-1) > 0
    parent_layer.first[parents[starts]], parent_layer.degree[parents[starts]] = (
        start_offsets(degrees[is_new])[class_ids],
        degrees,
    )
    keep_mask = np.repeat(is_new, degrees)
    return _Layer(*(column[keep_mask] for column in layer))


def _flatten_layers(layers: list[_Layer], symbols: pa.Array) -> Automata:
    """Flatten the layers into a single arc array, ordered by owner and then by depth."""
    sizes = np.array([len(layer.owner) for layer in layers])
    owner, label, weight, first, degree = map(np.concatenate, zip(*layers))
    order = np.argsort(owner, kind="stable")
    positions = np.zeros(len(owner) + 1, np.int32)
    positions[order] = np.arange(len(order))
    jump = (positions[first + np.repeat(np.cumsum(sizes), sizes)] - positions[:-1]) * (
        degree > 0
    )
    labels = symbols.take(label[order])
    arcs = np.empty(len(order), ARC_DTYPE)
    arcs["weight"], arcs["jump"], arcs["degree"] = (
        weight[order],
        jump[order],
        degree[order],
    )
    arcs["label_bytes"] = pc.binary_length(labels)
    return Automata(arcs, labels, positions[: sizes[0]].astype(np.int64))
