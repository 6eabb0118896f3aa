"""Tests for collocation mining. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import collocations, phrase_counts
from purser.llm.automata import Automata, Paths, build, compose, union
from purser.llm.collocations import mine_collocations
from tests.llm.corpora import documents, words
from tests.support import assert_rows_equal, table

TEXT_SCHEMA = "text string, lang string"


def reference_ngram_counts(rows, max_words=4):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(tokens)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(tokens[n : n + size]))
                    for n in range(len(tokens) - size + 1)
                )
    return counts


def reference_collocations(rows, min_count, top_k):
    counts = reference_ngram_counts(rows)
    scored_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, phrase[i:j])
        for (lang, phrase), parent_count in candidates.items()
        for j in range(len(phrase) + 1)
        for i in range(j)
        if j - i < len(phrase) and 100 * parent_count >= 80 * counts[lang, phrase[i:j]]
    }
    for lang, phrase in candidates.keys() - subsumed:
        count = counts[lang, phrase]
        splits = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        scored_by_lang.setdefault(lang, []).append(
            (
                " ".join(phrase),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
        )
    return [
        (lang, rank, *row)
        for lang, scored_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored_rows, key=lambda row: (-row[5], -row[1], row[0].encode()))[
                :top_k
            ],
            1,
        )
    ]


def stored(counts: dict) -> bytes:
    paths = Paths.of(
        pa.array(map(list, counts), pa.list_(pa.string())),
        np.array(list(counts.values())),
    )
    return next(build(paths, np.zeros(len(counts), np.int64))[1].dump())


@pytest.fixture
def tiny_shards(monkeypatch):
    overrides = {"SHARD_BYTES": 3000, "RANGE_BYTES": 4000, "FAN_OUT": 4, "SAMPLING": 2}
    for name, value in overrides.items():
        monkeypatch.setattr(phrase_counts, name, value)
    monkeypatch.setattr(collocations, "FAN_IN", 3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    fragments = [
        *words(rng, 12),
        "New York",
        "new YORK city hall",
        "of the",
        "of the",
        "É é",
        "Ａ",
        "𝔸",
        "a\0b",
        "en",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r", "\x0b", " ", "?!"]

    def generate_text(size):
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(size)
        )

    random_rows = [
        (
            generate_text(rng.randint(1, 40)),
            rng.choice(["en", "en", "de", None, "und", ""]),
        )
        for _ in range(300)
    ]
    edge_cases = [
        (None, "en"),
        ("", None),
        ("...", "xx"),
        (generate_text(6000), "en"),
        ("ha " * 3000, "de"),
        ("one", "yy"),
    ]
    return [*random_rows, *edge_cases, *random_rows[:1] * 150]


TOKEN_SEQUENCES = st.lists(
    st.sampled_from(["", "a", "b", "é"]), min_size=1, max_size=4
).map(tuple)


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(TOKEN_SEQUENCES, st.sampled_from([1, 2, 2**40]), min_size=1),
        min_size=1,
    ),
    TOKEN_SEQUENCES,
)
def test_union_sums_weights_and_compose_looks_them_up(shards, extra_query):
    expected = sum(map(Counter, shards), Counter())
    sequences, sums = union(Automata.load(map(stored, shards)))
    assert (
        dict(zip(map(tuple, sequences.cast(pa.list_(pa.string())).to_pylist()), sums))
        == expected
    )
    queries = [*expected, extra_query]
    weights = compose(
        Paths.of(pa.array(map(list, queries), pa.list_(pa.string()))),
        Automata.load([stored(expected)]),
    )
    assert weights.tolist() == [expected[sequence] for sequence in queries]


def test_equivalent_states_are_merged():
    counts = {(first, "of", last): 1 for first in "abc" for last in "xy"}
    assert len(Automata.load([stored(counts)]).arcs) == 1 + 3 + 1 + 2
    assert (
        len(Automata.load([stored(counts | {("c", "of", "y"): 2})]).arcs)
        == 1 + 3 + 2 + 4
    )


def test_collocations_match_brute_force(spark, rows):
    expected = reference_collocations(rows, 5, 2000)
    assert len(expected) > 400 and {len(row[2].split(" ")) for row in expected} == {
        2,
        3,
        4,
    }
    assert_rows_equal(
        mine_collocations(documents(spark, rows, TEXT_SCHEMA), min_count=5), expected
    )


def test_results_unchanged_by_split_texts_hot_prefixes_and_multiple_unions(
    spark, rows, tiny_shards
):
    assert_rows_equal(
        mine_collocations(documents(spark, rows, TEXT_SCHEMA), min_count=3, top=150),
        reference_collocations(rows, 3, 150),
    )


def test_skewed_prefix_is_partitioned_evenly_and_counted_exactly(spark, tiny_shards):
    rng = random.Random(6)
    rows = [
        (" ".join(f"of the {word}" for word in words(rng, 30)), "en")
        for _ in range(100)
    ]
    counts = phrase_counts.count_phrases(
        documents(spark, rows, TEXT_SCHEMA), max_words=3, min_count=1
    )
    arc_counts = [
        len(Automata.load([row.transducer]).arcs)
        for row in counts.transducers.collect()
    ]
    assert len(arc_counts) > 8 and max(arc_counts) < 1.3 * np.mean(arc_counts)
    assert {
        (lang, tuple(phrase)): n for lang, phrase, n in counts.phrases().collect()
    } == reference_ngram_counts(rows, 3)
    queries = [(n, "en", ["of", "the"]) for n in range(900)] + [
        (-1, "en", ["the", "of"]),
        (-2, "fr", ["of"]),
    ]
    result_df = counts.look_up(
        table(spark, "id int, lang string, words array<string>", queries)
    )
    assert_rows_equal(
        result_df.select("id", "count"), [(n, 3000 * (n >= 0)) for n in range(-2, 900)]
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    phrase_count = 10**17 + 1
    side_count = 2 * 10**17 + 3
    sides = [
        (1, True, side_count),
        (1, False, side_count + 1),
        (2, True, side_count + 2),
        (2, False, side_count + 3),
    ]
    schema = "lang string, phrase string, a long, cut int, is_first boolean, count long"
    scored_df = collocations._score_weakest_splits(
        table(spark, schema, [("en", "x y z", phrase_count, *side) for side in sides])
    )
    assert_rows_equal(
        scored_df.select("score", "l", "r"), [(499_999, side_count, side_count + 1)]
    )


@pytest.mark.parametrize("few", [[], [(None, None)], [("too rare", "en")]])
def test_returns_no_rows_without_candidates(spark, few):
    assert mine_collocations(documents(spark, few, TEXT_SCHEMA)).collect() == []
