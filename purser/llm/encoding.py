"""Encode batches of text to token ids with the `tokenizers` library, caching the ids of each distinct word.

Byte-level and word-level BPE tokenizers pre-tokenize with a fixed pattern before merging, so some positions are token
boundaries regardless of context. Text is split into pieces at those positions, the library encodes only uncached
pieces, and the ids are reassembled. The output is identical to the library's. Other tokenizer types encode whole texts.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from purser.llm.batches import ranges, start_offsets

FOLDER_VARIABLE = "TOKENIZER_DIR"

# The tokenizer definition is broadcast, so its size is limited.
MAX_DEFINITION_BYTES = 64 * 2**20

# An encoder clears its piece cache when it exceeds this size.
MAX_MEMO_BYTES = 64 * 2**20

PIECES_PER_CALL = 256

# Normalizers and pre-tokenizer of a word-level BPE tokenizer, which drops whitespace and makes each digit a token.
WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
SEPARATING_DIGIT = "0"

# A piece that is a single word of Latin-1 letters only needs lowercasing, so it can go straight to the BPE merges.
PLAIN_WORD = r"^[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and vocabulary size, plus metadata for finding piece boundaries in encoded ids.

    For byte-level BPE, the metadata is each token's length in bytes. For word-level BPE, it is a flag for each token
    with an end-of-word suffix, and the id of `SEPARATING_DIGIT`.
    """

    definition: str
    size: int
    token_bytes: np.ndarray | None
    separator: int | None = None
    ends_word: np.ndarray | None = None

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file on the driver. `folder` defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ[FOLDER_VARIABLE], name)
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        token_to_id = tokenizer.get_vocab()
        token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        config = json.loads(definition)
        if _is_word_level_bpe(config):
            (separator,) = tokenizer.encode(
                SEPARATING_DIGIT, add_special_tokens=False
            ).ids
            ends_word = np.zeros(len(token_bytes), bool)
            ends_word[list(token_to_id.values())] = [
                token.endswith(tokenizer.model.end_of_word_suffix)
                for token in token_to_id
            ]
            return cls(definition, len(token_bytes), None, separator, ends_word)
        return cls(
            definition,
            len(token_bytes),
            token_bytes if _is_byte_level_bpe(config) else None,
        )


class Encoder:
    """Encodes batches of texts, caching encoded pieces across batches and tasks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._token_bytes = vocabulary.token_bytes
        self._separator = vocabulary.separator
        self._ends_word = vocabulary.ends_word
        self._merger = (
            None
            if self._ends_word is None
            else _build_merge_only_tokenizer(self._tokenizer)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of non-null texts, with no special tokens added, and each text's token count."""
        # Disable the library's parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if self._token_bytes is None and self._separator is None:
            encoded = [self._call_library([text]) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
                map(len, encoded), np.int64
            )
        pieces, piece_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return self._ids[ranges(starts, lengths)], np.diff(
            np.append(0, np.cumsum(lengths))[piece_offsets]
        )

    def _call_library(self, pieces: list[str]) -> list[int]:
        """Encode each piece independently and return the concatenated ids."""
        return self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _forget(self) -> None:
        self._pieces, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any that are missing."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > MAX_MEMO_BYTES
        ):
            self._forget()
        # The cache is the larger side, so use it as the probe side and build the hash table on the incoming pieces.
        piece_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = np.flatnonzero(
            piece_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        strategies = [(misses, self._encode_pieces)]
        if self._ends_word is not None:
            is_plain = pc.match_substring_regex(
                pieces.take(misses), PLAIN_WORD
            ).to_numpy(zero_copy_only=False)
            strategies = [
                (misses[is_plain], self._encode_words),
                (misses[~is_plain], self._encode_pieces),
            ]
        for indices, encode in strategies:
            new_pieces, cache_indices[indices] = pieces.take(indices), len(
                self._pieces
            ) + np.arange(len(indices))
            ids, ends = encode(new_pieces)
            self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, new_pieces]
            ), np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces that match `PLAIN_WORD`. Equivalent to `_encode_pieces`, but more than twice as fast."""
        texts = (
            " ".join(batch)
            for batch in _batch_pieces(pc.utf8_lower(pc.ascii_ltrim(pieces, " \n")))
        )
        encoded = (
            self._merger.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the pieces and each piece's end offset."""
        batches = _batch_pieces(pieces)
        if self._separator is None:
            ids = np.fromiter(
                chain.from_iterable(map(self._call_library, batches)), np.int32
            )
            return ids, np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                np.cumsum(pc.binary_length(pieces)),
                "right",
            )
        # Normalising one joined string is much faster than normalising each piece separately.
        joined = ([f" {SEPARATING_DIGIT} ".join([*batch, ""])] for batch in batches)
        ids = np.fromiter(
            chain.from_iterable(map(self._call_library, joined)), np.int32
        )
        digit_counts = pc.count_substring(pieces, SEPARATING_DIGIT).to_numpy() + 1
        separator_indices = np.flatnonzero(ids == self._separator)[
            np.cumsum(digit_counts) - 1
        ]
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(separator_indices)
        )


def _batch_pieces(pieces: pa.Array) -> Iterator[list[str]]:
    texts = pieces.to_numpy(zero_copy_only=False).tolist()
    return (
        texts[start : start + PIECES_PER_CALL]
        for start in range(0, len(texts), PIECES_PER_CALL)
    )


def _build_merge_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer with the same BPE merges, for already normalised text with single spaces between words."""
    merge_tokenizer = Tokenizer(tokenizer.model)
    merge_tokenizer.pre_tokenizer = Sequence(
        [CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return merge_tokenizer


def _find_split_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes before which the byte-level pattern is guaranteed to split.

    It splits before a space or line feed that follows visible ASCII or a character in U+00C0 to U+07FF (a range with
    no whitespace), and before a comma or period that follows an ASCII letter.
    """
    prev_byte = np.roll(data, 1)
    second_prev_byte = np.roll(data, 2)
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty pieces of all texts, and offsets: each text's first piece index, then the piece count."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = np.append(
        start_offsets(pc.binary_length(texts).to_numpy()), len(content)
    )
    is_boundary = np.append(
        _find_split_boundaries(np.frombuffer(content, np.uint8)), True
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


def _is_byte_level_bpe(definition: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, where each character of a token represents one byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and _is_byte_complete_bpe(definition)
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
    )


def _is_word_level_bpe(definition: dict) -> bool:
    """Return whether a tokenizer is BPE over `WORD_SPLITTER` words, with no `SEPARATING_DIGIT` in any added token."""
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    splitter, *remaining = (definition["pre_tokenizer"] or {}).get(
        "pretokenizers", [None]
    )
    return (
        normalizers == list(WORD_NORMALIZERS)
        and splitter == WORD_SPLITTER
        and [step["type"] for step in remaining] == ["ByteLevel"]
        and not remaining[0]["add_prefix_space"]
        and _is_byte_complete_bpe(definition)
        and bool(suffix := definition["model"]["end_of_word_suffix"])
        and all(
            byte + suffix in definition["model"]["vocab"]
            for byte in ByteLevel.alphabet()
        )
        and not any(
            SEPARATING_DIGIT in token["content"] for token in definition["added_tokens"]
        )
    )


def _is_byte_complete_bpe(definition: dict) -> bool:
    """Return whether the model is deterministic BPE covering every byte, and no added token would be split."""

    def is_never_split(token: dict) -> bool:
        is_boundary = _find_split_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        )
        is_plain = token["content"].isascii() and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_plain and not is_boundary.any() and token["content"][0] not in " \n,."

    model = definition["model"]
    return (
        model["type"] == "BPE"
        and not model["dropout"]
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(is_never_split, definition["added_tokens"]))
    )
