import random
from collections import Counter, defaultdict
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import struct, xxhash64

from purser.llm import mixing
from purser.llm.queries import compute_mix_targets
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id long, text string, source string"
BLOCK = 16


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(6)
    sources = ["big"] * 400 + ["Zed"] * 100 + ["ärm"] * 3 + [None] * 60 + ["a"] * 40
    rows = [
        (doc_id, "w\t" * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "a"),
        (1001, "", "silent"),
        (1002, "w x " * 3000, "Zed"),
        rows[1],
        (None, "w", "a"),
    ]
    return mixing.document_sizes(documents(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def targets(sizes):
    return compute_mix_targets(sizes)


@pytest.fixture(scope="module")
def pieces(sizes, targets):
    return sorted(mixing.build_mix_schedule(sizes, targets, BLOCK).collect())


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(targets):
    expected = [
        ("Zed", 1.0),
        ("a", 2.0),
        ("big", 3.0),
        ("silent", 1.0),
        ("ärm", 2.0),
        (None, 3.0),
    ]
    assert_rows_equal(targets.select("source", "weight"), expected)


def test_excess_from_capped_sources_is_redistributed_until_all_are_within_cap(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 90, 1.0),
        ("c", 800, 1.0),
        ("d", 100, 0.5),
        ("e", 0, None),
        ("f", 0, -1.0),
    ]
    sources = table(spark, "source string, source_size long, weight double", rows)
    expected = [
        ("a", 30.0),
        ("b", 270.0),
        ("c", 700 / 1.5),
        ("d", 350 / 1.5),
        ("e", 0.0),
        ("f", 0.0),
    ]
    assert_rows_equal(
        mixing.compute_source_targets(sources).select("source", "target"), expected
    )
    assert_rows_equal(
        mixing.compute_source_targets(sources, share=5).selectExpr("sum(target)"),
        [(3000.0,)],
    )


def test_each_source_meets_its_target_and_samples_documents_evenly(sizes, targets):
    rows = mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets, BLOCK)
    ).collect()
    assert len(rows) == 606 and {row.size for row in rows if row.doc_id == 1002} == {
        3000
    }
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source, row.source_size, row.target].append(row)
    for (_, source_size, target), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == source_size
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = round(target) // max(source_size, 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )


def test_slots_hold_full_single_source_blocks_and_every_prefix_preserves_weights(
    pieces,
):
    slots = [
        list(slot_pieces)
        for _, slot_pieces in groupby(pieces, lambda piece: piece.slot)
    ]
    totals = Counter(slot_pieces[0].source for slot_pieces in slots)
    seen = Counter()
    for prefix_length, slot_pieces in enumerate(slots, 1):
        (source,) = {piece.source for piece in slot_pieces}
        seen[source] += 1
        ends = [
            piece.offset + piece.word_end - piece.word_start for piece in slot_pieces
        ]
        assert [piece.offset for piece in slot_pieces] == [0, *ends[:-1]]
        assert ends[-1] == BLOCK or seen[source] == totals[source]
        assert all(
            abs(seen[name] - prefix_length * total / len(slots)) < 4
            for name, total in totals.items()
        )


def test_schedule_depends_on_seed_but_not_on_partitioning(
    sizes, targets, pieces, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(
            mixing.build_mix_schedule(sizes.repartition(5), targets, BLOCK).collect()
        )
        == pieces
    )
    assert (
        sorted(mixing.build_mix_schedule(sizes, targets, BLOCK, seed=1).collect())
        != pieces
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, None)], [(1, 0, 0, 0.0, 0, None)])]
)
def test_empty_input_or_null_text_samples_no_words(spark, rows, expected):
    sizes = mixing.document_sizes(documents(spark, rows, SCHEMA))
    targets = compute_mix_targets(sizes)
    assert_rows_equal(
        mixing.count_sampled_words(
            sizes, targets, mixing.build_mix_schedule(sizes, targets)
        ),
        expected,
    )


def test_schedule_matches_word_by_word_reference(sizes, targets, pieces):
    hashed_rows = sizes.selectExpr(
        "*", "transform(array(0L, 1L, 2L), epoch -> xxhash64(0, epoch, doc_id)) AS lots"
    ).collect()
    block_sources, blocks = [], {}
    for source, target in (
        targets.orderBy(xxhash64(struct("source"))).select("source", "target").collect()
    ):
        source_rows = [row for row in hashed_rows if row.source == source]
        epochs = (
            sorted((row.lots[n], row.doc_id, n, row.size) for row in source_rows)
            for n in range(3)
        )
        stream = [
            (doc_id, n, word)
            for epoch in epochs
            for _, doc_id, n, size in epoch
            for word in range(size)
        ]
        blocks[source] = list(batched(stream[: int(target + 0.5)], BLOCK))
        block_sources += [source] * len(blocks[source])
    n_bits = (len(block_sources) - 1).bit_length()
    expected = []
    for slot in range(2**n_bits):
        if (bit_reversed_slot := int(f"{slot:0{n_bits}b}"[::-1], 2)) < len(
            block_sources
        ):
            expected += [
                (slot, *word)
                for word in blocks[block_sources[bit_reversed_slot]].pop(0)
            ]
    assert [
        (p.slot, p.doc_id, p.epoch, word)
        for p in pieces
        for word in range(p.word_start, p.word_end)
    ] == expected
