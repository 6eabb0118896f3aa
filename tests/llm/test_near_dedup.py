import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from purser.llm import minhash, near_dedup, prefix_filter
from purser.llm.minhash import SimilarityConfig
from tests.llm.corpora import documents, random_text, substituted, words
from tests.support import assert_rows_equal


def reference_near_dedup(texts: dict, width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and right
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if component[a] != component[b] and 100 * overlap >= 80 * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_reference_when_buckets_span_many_tiles(
    spark, monkeypatch, width
):
    monkeypatch.setattr(near_dedup, "CHUNK_DOCUMENTS", 16)
    rng = random.Random(width)
    base_text = random_text(rng, 100)
    other_base_text = random_text(rng, 100)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [
        substituted(rng, base_text, rng.sample(range(100), rng.randint(0, 16 // width)))
        for _ in range(200)
    ]
    texts += [
        substituted(rng, other_base_text, rng.sample(range(100), 7 // width))
        for _ in range(80)
    ]
    texts += [f"{shared_prefix} {random_text(rng, 12)}" for _ in range(100)] + [
        "a hot copy"
    ] * 250
    stream = words(rng, 300)
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        long_text,
        long_text + " end",
        random_text(rng, 10_000) + " " + long_text,
        None,
        None,
        "",
        " \t",
        "One",
        "one\n",
        "É",
        "é",
    ]
    texts += ["x " * 9, "x " * 20, "a b", "a b"]
    rng.shuffle(texts)
    result_df = near_dedup.find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=width)
    )
    assert_rows_equal(result_df, reference_near_dedup(dict(enumerate(texts)), width))


def test_threshold_is_inclusive_and_duplicate_rows_count_once(spark):
    rng = random.Random(0)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    texts = [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    docs = documents(spark, [*texts, (1, texts[1]), (None, texts[2])])
    expected = [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]
    assert_rows_equal(near_dedup.find_near_duplicates(docs), expected)


@pytest.fixture
def compared(monkeypatch):
    """Reduce the chunk size and record the tiles passed to each `_compare` call."""
    monkeypatch.setattr(near_dedup, "CHUNK_DOCUMENTS", 16)
    original_compare = near_dedup._compare
    recorded_tiles = []

    def compare_spy(tiles, *args):
        recorded_tiles.append(tiles)
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    return recorded_tiles


def test_finds_single_edge_between_similar_clusters_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(5)
    shared_prefix = random_text(rng, 170)
    suffixes = [words(rng, 30) for _ in range(3)]
    texts = [
        substituted(rng, " ".join([shared_prefix, *suffix]), [rng.randrange(200)])
        for suffix in suffixes
        for _ in range(200)
    ]
    # Add one document to each of the first two clusters. They are the only cross-cluster pair to reach 80% similarity.
    shared_suffix = words(rng, 30)
    texts += [
        " ".join([shared_prefix, *suffix[:22], *shared_suffix])
        for suffix in suffixes[:2]
    ]
    expected = reference_near_dedup(dict(enumerate(texts)), 2)
    assert [
        sum(row[3] for row in rows)
        for rows in (reference_near_dedup(dict(enumerate(texts[:-1])), 2), expected)
    ] == [3, 2]
    assert_rows_equal(
        near_dedup.find_near_duplicates(
            documents(spark, texts), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )
    pair_counts_df = (
        compared[-1]
        .groupBy("tile")
        .agg(expr("count_if(side < 2) * count_if(side > 0) AS pairs"))
    )
    assert pair_counts_df.agg(F.sum("pairs")).first()[0] < 40 * len(texts)


def test_templated_pages_are_pruned_without_losing_matches_at_threshold(
    spark, compared
):
    rng = random.Random(3)
    template = random_text(rng, 100)
    # The first two documents share 96 of 120 shingles, and the next two share all but one. No other pair reaches 80%.
    texts = [
        f"{template} {random_text(rng, suffix_length)}"
        for suffix_length in (12, 12, 30)
    ]
    texts += [
        f"{texts[2]} more",
        *(f"{template} {random_text(rng, rng.randint(13, 30))}" for _ in range(400)),
    ]
    expected = reference_near_dedup(dict(enumerate(texts)), 5)
    assert [doc_id for doc_id, _, _, is_kept in expected if not is_kept] == [1, 3]
    assert_rows_equal(
        near_dedup.find_near_duplicates(documents(spark, texts)), expected
    )
    assert {0, 1} <= {row.doc_id for row in compared[-1].collect()} <= {0, 1, 2, 3}


@pytest.mark.parametrize("cell_bits", [1, 20])
def test_prefix_filter_has_no_false_negatives_at_any_count_resolution(
    spark, monkeypatch, cell_bits
):
    monkeypatch.setattr(prefix_filter, "CELL_BITS", cell_bits)
    rng = random.Random(4)
    pools = [words(rng, size) for size in range(1, 60)]
    texts = [
        " ".join(rng.sample(pool, rng.randint(3 * len(pool) // 4, len(pool))))
        for pool in pools * 4
    ]
    matched_ids = {
        doc_id
        for row in reference_near_dedup(dict(enumerate(texts)), 1)
        if not row[3]
        for doc_id in (row[0], row[2])
    }
    docs = documents(spark, [*texts, random_text(rng, 50), None, ""])
    candidate_ids = {
        row.doc_id
        for row in prefix_filter.find_candidate_documents(
            docs, SimilarityConfig(shingle_words=1)
        ).collect()
    }
    assert len(matched_ids) > 100 and matched_ids <= candidate_ids < set(
        range(len(texts))
    )


def test_empty_input_returns_no_components(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "shared, miss_probability, survivors",
    [(80, 1e-7, [300]), (80, 0.2, range(50, 290)), (55, 1e-7, [0])],
)
def test_pruning_respects_miss_probability_for_pairs_at_threshold(
    shared, miss_probability, survivors
):
    rng = random.Random(1)
    config = SimilarityConfig(shingle_words=1, miss_probability=miss_probability)
    texts = [
        f"{prefix} {random_text(rng, 90 - shared)}"
        for prefix in [random_text(rng, shared) for _ in range(300)]
        for _ in "ab"
    ]
    rows = [
        {
            "tile": n // 2,
            "side": minhash.BOTH,
            "label": n,
            "band": 0,
            "n_shingles": size,
            "signature": signature,
        }
        for n, size, _, signature in minhash.sketch(
            config, enumerate(map(str.encode, texts))
        )
    ]
    pairs = minhash.generate_candidate_pairs(pa.RecordBatch.from_pylist(rows), config)
    assert sum(len(left) for left, _ in pairs) in survivors
