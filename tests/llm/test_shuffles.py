import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from purser.llm import shuffles
from purser.llm.batches import rebatch_by_key
from purser.llm.components import connected_components
from purser.llm.corpus import deduplicate_by_id
from purser.operators.skew import HotKeys
from tests.support import assert_rows_equal, table


def test_deduplicate_by_id_keeps_max_row_per_id(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, None), (3, "c"), (3, "c"), (None, "d")]
    assert_rows_equal(
        deduplicate_by_id(table(spark, "doc_id long, text string", rows)),
        [(1, "b"), (2, None), (3, "c")],
    )


def test_salted_join_splits_hot_key_and_preserves_all_matches(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = table(
        spark, "key long, partner string", [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
    )
    hot_keys = HotKeys.of(skewed_df, ["key"])
    assert (
        hot_keys.salted(skewed_df, ["id"])
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 9000 / 12
    )
    joined_df = hot_keys.join(skewed_df, lookup_df, ["id"], "left")
    assert Counter(row.partner for row in joined_df.collect()) == {
        "a": 3001,
        "b": 3001,
        "c": 1,
        None: 5998,
    }


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 10)
    candidate_ids = {
        row.id
        for row in shuffles.bloom_filter_rows(df, keys_df, "id", words=2).collect()
    }
    assert set(range(0, 1000, 10)) < candidate_ids < set(range(1000))
    assert_rows_equal(
        shuffles.bloom_anti_join(df, keys_df, "id", words=2),
        [(n,) for n in range(1000) if n % 10],
    )


def test_bloom_filter_false_positive_rate_is_under_one_percent_at_four_keys_per_word(
    spark,
):
    candidates_df = shuffles.bloom_filter_rows(
        spark.range(104_096), spark.range(4096), "id", words=1024
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 4096)", "count_if(id >= 4096)"
    ).first()
    assert true_positives == 4096 and false_positives < 1000


def test_exclusive_prefix_sum_matches_window_function(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 3 = 0 AS key", "xxhash64(id % 200) AS lot"
    )
    prefix_sums_df = shuffles.with_exclusive_prefix_sum(
        df, "before", col("id"), ["key"], ["lot", "id"]
    )
    expected = df.selectExpr(
        "id", "sum(id) OVER (PARTITION BY key ORDER BY lot, id) - id"
    )
    assert_rows_equal(prefix_sums_df.select("id", "before"), expected)


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2], [2, 2], [3], [3, 4, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2] * 4,
        [3, 3, 4],
        [5],
    ]


def test_connected_components_of_long_path_and_star_centered_on_max_node(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000, node) for node in range(1000, 1600)),
        (5000, 5000),
        (path[0], path[1]),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1600), 2000]
    ]
    assert_rows_equal(
        connected_components(table(spark, "a long, b long", edges)), expected
    )
