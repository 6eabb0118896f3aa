import random
from collections import defaultdict

import pytest

from purser.llm import exact_dedup
from tests.llm.corpora import documents
from tests.support import assert_rows_equal


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("buckets", [exact_dedup.SORT_BUCKETS, 3])
def test_groups_match_brute_force_despite_bucket_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(exact_dedup, "SORT_BUCKETS", buckets)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 7))) for _ in range(600)]
    texts += ["a hot copy"] * 400 + [None, "", " ", "\0", "a\0", "A", "aabb", "bbaa"]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(documents(spark, texts), block_bytes=2),
        reference_exact_dedup(texts),
    )


def test_compares_long_texts_in_full(spark):
    long_text = "x" * (4096 * 8)
    texts = [
        long_text,
        long_text,
        long_text + "x",
        long_text[:-1],
        long_text[:-1] + "y",
        long_text[:4096],
        long_text[: 4096 * 7],
    ]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(documents(spark, texts)),
        reference_exact_dedup(texts),
    )


def test_counts_duplicate_ids_once_and_drops_null_ids(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "a"), (3, "b")]
    )
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(docs_df),
        [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []
