"""Executor-side near-duplicate detection: MinHash signatures, Bayesian pruning and exact verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012), using b-bit MinHash signatures with one byte per hash
(Li and König, 2010). Candidate pairs are generated within tiles: bounded groups of documents in which each `LEFT` or
`BOTH` row is paired with every later `BOTH` or `RIGHT` row. Candidate pairs exist only as local index arrays and are
never returned to Spark.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from purser.llm.batches import (
    HASH_MULTIPLIER,
    ranges,
    sorted_distinct,
    spans,
    start_offsets,
)

LEFT, BOTH, RIGHT = 0, 1, 2

# Batch sizes are chosen so that the working set fits in the CPU cache.
SHINGLE_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. Candidate pairs match in at least one of `bands` bands of `rows` hashes. Their signatures are
    compared `batch` hashes at a time, and a pair is pruned once its posterior probability of reaching the threshold
    falls below `miss_probability`. With the defaults, the false negative rate is about 3 in a million for pairs
    exactly at the threshold, and negligible at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    batch: int = 36
    miss_probability: float = 1e-7
    least_matches: dict[int, int] = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "least_matches", self._posterior_bounds())

    def _posterior_bounds(self) -> dict[int, int]:
        """Map each number of compared hashes to the minimum number of matches needed to keep a pair.

        Assumes a uniform prior on similarity, and that different min-hashes collide in their byte 1 time in 256.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 256
        n_hashes, min_matches = self.bands * self.rows, {}
        for n_compared in [*range(self.batch, n_hashes, self.batch), n_hashes]:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, 100 * similarity >= self.percent].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches[n_compared] = min(
                int((tail_prob < self.miss_probability).sum()), n_compared
            )
        return min_matches


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
    shingles = word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for shift in range(1, min(shingle_size, len(words))):
        shingles = (
            shingles[:-1] ^ (shingles[:-1] >> 32)
        ) * HASH_MULTIPLIER + word_hashes[shift:]
    return sorted_distinct(shingles)


def sketch(similarity: SimilarityConfig, docs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield (doc_id, shingle count, digest of normalised text, MinHash signature) for each (doc_id, binary text)."""
    permutations = (
        np.random.PCG64(0)
        .random_raw(similarity.bands * similarity.rows)
        .astype(np.uint32)[:, None]
        | 1
    )
    for doc_id, text in docs:
        words = text.lower().split()
        if not words:
            yield doc_id, 0, None, None
            continue
        keys = (shingle_hashes(words, similarity.shingle_words) >> 32).astype(
            np.uint32
        ) | 1
        min_hashes = [
            (permutations * keys[start : start + SHINGLE_BATCH_SIZE]).min(axis=1)
            for start in range(0, len(keys), SHINGLE_BATCH_SIZE)
        ]
        signature = (np.min(min_hashes, axis=0) * HASH_MULTIPLIER >> 56).astype(
            np.uint8
        )
        yield doc_id, len(keys), hashlib.sha256(
            b" ".join(words)
        ).digest(), signature.tobytes()


def generate_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that need exact verification. `tiles` must hold complete, sorted tiles.

    Skips pairs with the same `label` (already connected), pairs ruled out by their shingle counts alone, and pairs
    that match in a band before the tile's `band` (compared in that earlier band instead).
    """
    tile, side, label, band, size = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "label", "band", "n_shingles")
    )
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    band_keys = np.unique(signatures.view(f"V{similarity.rows}"), return_inverse=True)[
        1
    ].astype(np.int32)
    tile_start = np.searchsorted(tile, tile)
    tile_end = np.searchsorted(tile, tile, "right")
    left_cumsum = np.append(0, np.cumsum(side == LEFT))
    right_start = np.maximum(
        tile_start + left_cumsum[tile_end] - left_cumsum[tile_start],
        np.arange(len(tile)) + 1,
    )
    pair_counts = np.where(side == RIGHT, 0, tile_end - right_start)

    for start, end in spans(pair_counts, PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        right = ranges(right_start[start:end], pair_counts[start:end])
        min_size = np.minimum(size[left], size[right])
        max_size = np.maximum(size[left], size[right])
        is_candidate = (100 * min_size >= similarity.percent * max_size) & (
            label[left] != label[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_first_match = (band_keys[left] == band_keys[right]).argmax(axis=1) >= band[
            left
        ]
        yield _prune_by_signature(
            signatures, left[is_first_match], right[is_first_match], similarity
        )


def verify_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Verify candidates by exact Jaccard similarity and yield a spanning forest of the matches as label pairs."""
    shingles, sizes = _build_shingle_sets(tiles["text"], similarity.shingle_words)
    starts = start_offsets(sizes)
    label = tiles["label"].to_numpy()
    component = label.copy()
    in_left = np.zeros(shingles.max() + 1, bool)
    for left_rows, right_rows in generate_candidate_pairs(tiles, similarity):
        unique_left_rows, first_indices = np.unique(left_rows, return_index=True)
        for left, candidates in zip(
            unique_left_rows, np.split(right_rows, first_indices[1:])
        ):
            candidates = candidates[component[candidates] != component[left]]
            if not len(candidates):
                continue
            left_shingles = shingles[starts[left] : starts[left] + sizes[left]]
            in_left[left_shingles] = True
            is_shared = in_left[shingles[ranges(starts[candidates], sizes[candidates])]]
            in_left[left_shingles] = False
            overlap = np.add.reduceat(
                is_shared, start_offsets(sizes[candidates]), dtype=np.int64
            )
            for right in candidates[
                100 * overlap
                >= similarity.percent * (sizes[left] + sizes[candidates] - overlap)
            ]:
                if component[right] != component[left]:
                    component[component == component[right]] = component[left]
                    yield int(label[left]), int(label[right])


def compute_pivot_overlaps(tiles: pa.RecordBatch, shingle_size: int) -> pa.RecordBatch:
    """Return the shingle intersection (`shared`) and union (`all`) sizes of each `RIGHT` row and its tile's pivot.

    The pivot is the first row of the tile. `tiles` must hold complete, sorted tiles.
    """
    shingles, sizes = _build_shingle_sets(tiles["text"], shingle_size)
    tile = tiles["tile"].to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    pivot_rows = np.searchsorted(tile, tile)
    packed_keys = pivot_rows[rows] << 32 | shingles
    is_shared = (
        pd.Index(packed_keys[rows == pivot_rows[rows]]).get_indexer(packed_keys) >= 0
    )
    overlap = np.bincount(rows[is_shared], minlength=len(sizes))
    columns = [
        tiles["doc_id"].take(pivot_rows),
        tiles["doc_id"],
        overlap,
        sizes + sizes[pivot_rows] - overlap,
    ]
    return pa.record_batch(columns, ["pivot", "doc_id", "shared", "all"]).filter(
        pc.equal(tiles["side"], RIGHT)
    )


def _prune_by_signature(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    matches, start = np.zeros(len(left), np.int64), 0
    for end, min_matches in similarity.least_matches.items():
        matches += (signatures[left, start:end] == signatures[right, start:end]).sum(
            axis=1
        )
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = end
    return left, right


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free IDs in one flat array, plus the count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    rows = pc.list_parent_indices(tokens).to_numpy()
    word_ids = (
        tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    shingle_ids = last_word = word_ids
    for shift in range(1, shingle_size):
        last_word = np.zeros_like(word_ids)
        last_word[:-shift] = np.where(
            rows[shift:] == rows[:-shift], word_ids[shift:], 0
        )
        shingle_ids = pd.factorize(shingle_ids << 32 | last_word)[0]
    is_shingle = (last_word > 0) | (np.diff(rows, prepend=-1) > 0)
    packed_keys = sorted_distinct(rows[is_shingle] << 32 | shingle_ids[is_shingle])
    return packed_keys & 0xFFFFFFFF, np.bincount(
        packed_keys >> 32, minlength=len(texts)
    )
