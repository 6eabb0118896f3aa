import random
import re
from itertools import product

import pytest

from purser.llm import decontamination
from purser.llm.decontamination import SeedFamily, find_overlaps, flag_contaminated
from tests.llm.corpora import documents, random_text, substituted
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, text string"


def tokens_of(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def has_overlap(doc_tokens, item_tokens, family):
    """Check by brute force whether any window of the item matches the document at any offset."""
    min_matches = min(len(item_tokens), family.window - family.substitutions)
    if set(item_tokens) & set(doc_tokens):
        for offset in range(-len(item_tokens), len(doc_tokens)):
            matches = [
                0 <= offset + n < len(doc_tokens) and doc_tokens[offset + n] == token
                for n, token in enumerate(item_tokens)
            ]
            if sum(matches) >= min_matches and any(
                sum(matches[n : n + family.window]) >= min_matches
                for n in range(len(item_tokens))
            ):
                return True
    return False


def reference_contaminated_pairs(texts, items, family=SeedFamily()):
    pairs = product(enumerate(map(tokens_of, texts)), enumerate(map(tokens_of, items)))
    return {
        (doc_id, item_id)
        for (doc_id, doc_tokens), (item_id, item_tokens) in pairs
        if has_overlap(doc_tokens, item_tokens, family)
    }


def flags(pairs, texts):
    contaminated_ids = {doc_id for doc_id, _ in pairs}
    return [(doc_id, doc_id in contaminated_ids) for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "family", [SeedFamily(), SeedFamily(("11010111", "11100010011"), 16, 3)]
)
def test_flags_match_brute_force_and_are_unchanged_by_seed_extension(
    spark, monkeypatch, family
):
    rng = random.Random(4)
    items = [
        random_text(rng, length) for length in (5, 8, 10, 13, 14, 20, 30, 30, 1, 11, 12)
    ] + [None, ""]
    texts = [None, "", "!?", random_text(rng, 30_000) + " " + items[6]] + [
        items[5].upper().replace(" ", ",\n")
    ] * 150
    for _ in range(400):
        item = rng.choice(items[:-2])
        edited = substituted(
            rng, item, rng.sample(range(30), rng.randint(0, 12))
        ).split()[rng.choice([0, 0, 4]) :]
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.choice([0, 9])),
                    *edited,
                    random_text(rng, rng.choice([0, 9])),
                ]
            )
        )
    expected = flags(reference_contaminated_pairs(texts, items, family), texts)
    assert 250 < sum(flag for _, flag in expected) < 450
    flagged_rows = flag_contaminated(
        documents(spark, texts), documents(spark, items, ITEM_SCHEMA), family
    ).collect()
    assert_rows_equal([row[:2] for row in flagged_rows], expected)
    monkeypatch.setattr(decontamination, "PASSAGES_PER_SEED", 0)
    edited = documents(spark, list(enumerate(texts))[-150:])
    assert_rows_equal(
        flag_contaminated(edited, documents(spark, items, ITEM_SCHEMA), family),
        sorted(flagged_rows)[-150:],
    )


def test_detects_short_items_and_cjk_text(spark):
    # The benchmark questions and documents are synthetic.
    items = [
        "What is the capital city of Australia?",
        "小明有五个苹果，吃了两个以后还剩几个？",
        "水の沸点は",
    ]
    texts = [
        "Quiz: what is the capital city of Australia? Canberra. What is the capital city of Australia",
        "What is the capital city of Austria?",
        "例题1小明有五个苹果吃了两个以后还剩几个答三个",
        "小红有五个苹果，吃了三个以后还剩几个？",
        "小明有五个朋友，他们都喜欢吃苹果。",
        "問題です水の沸点は何度",
    ]
    expected = [
        (0, True, 2, 7),
        (1, False, 0, 0),
        (2, True, 1, 17),
        (3, True, 1, 11),
        (4, False, 0, 0),
    ]
    expected.append((5, True, 1, 5))
    assert_rows_equal(
        flag_contaminated(
            documents(spark, texts), documents(spark, items, ITEM_SCHEMA)
        ),
        expected,
    )


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_join = decontamination.salted_join

    def counting_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(decontamination, "salted_join", counting_join)
    for size in (50, 100):
        rng = random.Random(size)
        prefix = random_text(rng, 8)
        items = [f"{prefix} {random_text(rng, 9)}" for _ in range(size)]
        texts = [
            f"{random_text(rng, 2)} {prefix} {random_text(rng, 9)}" for _ in range(size)
        ]
        texts += [
            substituted(rng, item, [8, 10, 13, 14, 15, 16]) for item in items[::10]
        ]
        pairs_df = find_overlaps(
            documents(spark, texts), documents(spark, items, ITEM_SCHEMA)
        ).select("doc_id", "item_id")
        assert_rows_equal(pairs_df, reference_contaminated_pairs(texts, items))
    assert 0 < join_row_counts[1] == 2 * join_row_counts[0] < 100


def test_reports_overlap_offsets_for_every_matching_item(spark):
    rng = random.Random(0)
    item = random_text(rng, 20)
    null_id_item = random_text(rng, 15)
    text = "one two three " + item.split(" ", 2)[2]
    docs_df = documents(spark, [(1, text), (1, text), (None, text), (2, null_id_item)])
    overlaps_df = find_overlaps(
        docs_df,
        documents(
            spark, [(7, item), (7, item), (9, item), (None, null_id_item)], ITEM_SCHEMA
        ),
    )
    assert_rows_equal(
        overlaps_df, [(1, 7, 2, 3, 21), (1, 9, 2, 3, 21), (2, None, 0, 0, 15)]
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("111111",))


def test_empty_tables(spark):
    assert_rows_equal(
        flag_contaminated(documents(spark, ["a b"]), documents(spark, [], ITEM_SCHEMA)),
        [(0, False, 0, 0)],
    )
    assert_rows_equal(
        flag_contaminated(
            documents(spark, []), documents(spark, ["a " * 20], ITEM_SCHEMA)
        ),
        [],
    )
