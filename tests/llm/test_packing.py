import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from purser.llm import bin_completion
from purser.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from purser.llm.encoding import Encoder, Vocabulary
from purser.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from tests.llm.corpora import documents, random_text
from tests.support import table

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json")


def min_bin_count(lengths, capacity):
    """Return the optimal bin count, using bitmask DP to minimize (bin count, last bin's load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        transitions = (
            (best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def validated_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


def test_bin_completion_finds_optimum_that_best_fit_misses():
    rng, n_improved = random.Random(0), 0
    for _ in range(600):
        lengths = [
            rng.randint(*rng.choice([(5, 13), (8, 11), (1, 30)]))
            for _ in range(rng.randint(1, 10))
        ]
        bins = pack_lengths(lengths, 30, max_fillings=10**6)
        assert (
            sorted(length for bin_items in bins for length in bin_items)
            == sorted(lengths)
            and max(map(sum, bins)) <= 30
        )
        assert (
            bin_count_lower_bound(lengths, 30)
            <= len(bins)
            == min_bin_count(lengths, 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert n_improved > 5


def test_zero_search_budget_returns_best_incumbent():
    lengths = [5, 4, 4, 3, 2, 2]
    optimal_bins = [(5, 3, 2), (4, 4, 2)]
    assert pack_lengths(lengths, 10, 0) == [[5, 4], [4, 3, 2], [2]]
    assert (
        pack_lengths(lengths, 10, 0, known=optimal_bins)
        == pack_lengths(lengths, 10, 100)
        == optimal_bins
    )


def test_search_yields_only_undominated_completions_within_waste_bound():
    """Placing 50 leaves a residual capacity of 50. Both 30 + 12 and 24 + 18 are dominated, by a swap and by 47."""
    search = bin_completion._BinCompletionSearch(
        [50, 47, 30, 25, 24, 18, 12], 100, max_fillings=1000
    )
    assert list(search.completions(spare=50)) == [(50, 25, 24), (50, 30, 18), (50, 47)]
    assert list(search.completions(spare=1)) == [(50, 25, 24)]


def test_memoized_encoder_matches_reference_tokenizer(vocabulary):
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    fragments = [
        *"0 1a.,'sΣİé\n\t́ \x1c中😀",
        "'ll",
        "<|endoftext|>",
        "</w>",
        " 0 ",
        " Größe",
        "\nÞÿ",
        "×",
    ]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), min_size=1
        )
    )
    def check_token_ids(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert vocabulary.separator is not None
    check_token_ids()


def test_documents_are_packed_whole_or_split_at_capacity(spark, vocabulary):
    rng = random.Random(1)
    config = PackingConfig(capacity=64, group_pieces=100)
    texts = [
        None,
        "",
        " ",
        "1" * 63,
        "1" * 64,
        "2" * 127,
        random_text(rng, 20_000),
        *["tied text"] * 100,
    ]
    texts += [random_text(rng, rng.randint(1, 25)) for _ in range(200)]
    docs = documents(spark, [*texts, (7, texts[7]), (None, "no id")])
    packed_df = pack_pieces(tokenize_and_chunk(docs, vocabulary, 0, config), config)
    rows = packed_df.collect()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(map(len, sequences.values())) == sorted(
        validated_sequence_lengths(rows, 64)
    )

    restored = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    assert restored == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


def test_repacking_across_groups_reclaims_slack_regardless_of_partitioning(spark):
    rng = random.Random(2)
    config = PackingConfig(capacity=200, group_pieces=150)
    pieces = [
        (doc_id, 0, 40 if doc_id % 3 == 0 else rng.randint(1, 120))
        for doc_id in range(6000)
    ]
    first, second = (
        sorted(pack_pieces(table(spark, PIECE_SCHEMA, pieces, n), config).collect())
        for n in (1, 7)
    )
    assert first == second and [row[:3] for row in first] == pieces
    # Packing the 40 groups independently would waste half a sequence per group.
    assert (
        len(validated_sequence_lengths(first, 200))
        <= bin_count_lower_bound([length for *_, length in pieces], 200) + 3
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_chunk(documents(spark, []), vocabulary, 0))
        ).collect()
        == []
    )
