import random
from collections import defaultdict

import pytest

from purser.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps, unpack_bitmap
from tests.llm.corpora import documents, random_text


def reference_line_dedup(texts, min_documents, min_length, keep_first):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences_by_key = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            key = "".join(
                c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r")
            )
            occurrences_by_key[key].append((doc_id, position))
    keep_masks = [[True] * len(lines) for lines in lines_by_doc]
    for key, occurrences in occurrences_by_key.items():
        if (
            len(key) >= min_length
            and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        ):
            for doc_id, position in occurrences[keep_first:]:
                keep_masks[doc_id][position] = False
    return [
        (bits, "\n".join(line for line, bit in zip(lines, bits) if bit))
        for lines, bits in zip(lines_by_doc, keep_masks)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    line_pool = [random_text(rng, 3) for _ in range(150)] + [
        "",
        " ",
        "é",
        "É",
        "éé",
        " x",
        "x",
    ]

    def random_line():
        content = "Home | About" if rng.random() < 0.4 else rng.choice(line_pool)
        return (
            rng.choice(["", " ", "\t"])
            + rng.choice([content, content.upper()])
            + rng.choice(["", "\r", "\v "])
        )

    typical_texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 12))) for _ in range(400)
    ]
    return [*typical_texts, None, "", "\n", "only here\n" * 30_000]


@pytest.mark.parametrize(
    "rule",
    [(10, 1, False), (1, 1, True), (10, 2, True), (350, 0, False), (400, 1, False)],
)
def test_bitmaps_and_texts_match_reference(spark, texts, rule):
    docs = documents(spark, texts)
    rows = sorted(apply_bitmaps(docs, compute_keep_bitmaps(docs, *rule)).collect())
    expected = reference_line_dedup(texts, *rule)
    assert [
        (unpack_bitmap(row.keep_bitmap, row.n_lines).tolist(), row.text) for row in rows
    ] == expected
    assert [row.n_dropped for row in rows] == [
        bits.count(False) for bits, _ in expected
    ]
    assert len(rows[-1].keep_bitmap) < 100


def test_duplicate_rows_count_once_and_null_ids_are_dropped(spark):
    docs = documents(spark, [(1, "a\nb"), (1, "a\nb"), (None, "a"), (2, "b")])
    deduplicated_df = apply_bitmaps(
        docs, compute_keep_bitmaps(docs, min_documents=2, keep_first=False)
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (1, "a"),
        (2, ""),
    ]


def test_empty_input_returns_no_bitmaps(spark):
    assert compute_keep_bitmaps(documents(spark, [])).collect() == []
