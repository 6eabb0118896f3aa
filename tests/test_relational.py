"""Tests for the column, row, join and ordering operators."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from purser import workspace
from purser.operators import columns, joins, rows
from purser.operators.joins import enrich_by_key, lookup_join
from purser.operators.ordering import head, with_row_numbers, sort_rows
from purser.workspace import create_local_df
from tests.support import assert_rows_equal, get_final_plan, table


@pytest.fixture
def wide(spark):
    schema = "id long, `a.b` string, sex_male int, age_z double, gone double"
    return table(
        spark, schema, [(1, "7", 1, 0.5, None), (2, "x", None, math.nan, math.nan)]
    )


def test_select_and_drop_columns(wide):
    assert columns.select_columns(wide, ["age_z", "a.b"], ["sex_"], ["_z"]).columns == [
        "age_z",
        "a.b",
        "sex_male",
    ]
    assert columns.select_numeric(wide).columns == ["id", "sex_male", "age_z", "gone"]
    assert columns.drop_columns(wide, ["a.b", "absent", "ID"]).columns == [
        "id",
        "sex_male",
        "age_z",
        "gone",
    ]
    assert columns.drop_all_null_columns(wide).columns == [
        "id",
        "a.b",
        "sex_male",
        "age_z",
    ]


def test_rename_and_cast_columns(wide):
    renamed_df = columns.project_as(
        columns.cast_columns(wide, {"a.b": "int"}), {"a.b": "number", "id": "Id"}
    )
    assert renamed_df.dtypes == [("number", "int"), ("Id", "bigint")]
    assert_rows_equal(renamed_df, [(7, 1), (None, 2)])


def test_filters_drop_rows_with_missing_values(wide):
    assert_rows_equal(
        rows.filter_rows(wide, col("sex_male") >= 0, "id < 5").select("id"), [(1,)]
    )
    assert_rows_equal(rows.drop_missing(wide, ["age_z"]).select("id"), [(1,)])
    assert rows.drop_missing(wide).isEmpty()


def test_append_rows_unions_by_name_and_keeps_duplicates(spark):
    first_df = table(spark, "a int, b string", [(1, "x")])
    second_df = table(spark, "b string, a int", [("x", 1)])
    assert_rows_equal(rows.append_rows(first_df, second_df), [(1, "x")] * 2)
    with pytest.raises(ValueError, match="bigint"):
        rows.append_rows(first_df, table(spark, "a long, b string", []))


def test_deduplicate_treats_nulls_and_nans_as_equal(spark):
    df = table(
        spark,
        "x double, s string",
        [(None, ""), (None, ""), (None, None), (math.nan, "a"), (math.nan, "a")],
    )
    assert_rows_equal(
        rows.deduplicate(df, "copies"),
        [(None, "", 2), (None, None, 1), (math.nan, "a", 2)],
    )


def test_latest_version_replaces_entire_row(spark):
    versions = [
        (None, None, 1, "base"),
        (5, 1, 1, "old"),
        (5, 2, 1, None),
        (4, 9, 1, "late"),
        (None, None, 2, "only"),
    ]
    df = table(spark, "at int, seq int, id int, note string", versions)
    assert_rows_equal(
        rows.get_latest_versions(df, "id", ["at", "seq"]),
        [(5, 2, 1, None), (None, None, 2, "only")],
    )


def test_enrich_by_key_preserves_row_count(spark):
    people_df = table(spark, "id int", [(1,), (1,), (2,), (3,), (4,)])
    labels_df = table(
        spark,
        "id int, y int",
        [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, None), (9, 1)],
    )
    assert_rows_equal(
        enrich_by_key(people_df, labels_df, "id", ["y"]),
        [(1, 1), (1, 1), (2, None), (3, None), (4, None)],
    )


def test_enrich_by_key_does_not_shuffle_hot_key_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    size = 6 * joins.HOT_KEY_ROWS
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    people_df = spark.range(size, numPartitions=8).selectExpr(key_expr)
    enriched_df = enrich_by_key(
        people_df, people_df.selectExpr("k", "nvl(k, 0) + 1 AS y"), "k", ["y"]
    )
    assert tuple(
        enriched_df.selectExpr("count(*)", "count_if(y <=> k + 1)").first()
    ) == (size, size)
    partition_counts = (
        enriched_df.select("y", spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(count("*"), F.max("y"))
    )
    assert max(row[1] for row in partition_counts.collect()) < size / 8


@pytest.mark.parametrize(
    "padding, join", [(0, None), (joins.INLINE_ROWS, "BroadcastHashJoin")]
)
def test_inline_and_broadcast_lookups_are_null_safe_and_avoid_shuffle(
    spark, settings, padding, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [
        ("", 0.0, "it's", math.inf),
        (None, None, "${spark.app.name}\\", None),
        ("Ж", math.nan, None, 0.1 + 0.2),
    ]
    padding_rows = [(str(k), None, None, None) for k in range(padding)]
    lookup_df = table(
        spark, "a string, b double, `a text` string, x double", entries + padding_rows
    )
    keys_df = create_local_df(
        spark, [*(entry[:2] for entry in entries), ("", None)], "a string, b double"
    )
    joined_df = lookup_join(keys_df, lookup_df, ["a", "b"])
    assert_rows_equal(joined_df, [*entries, ("", None, None, None)], tolerance=0)
    plan = get_final_plan(joined_df)
    assert "hashpartitioning" not in plan and (
        join in plan if join else "Join" not in plan
    )


def test_lookup_join_shuffles_large_table_and_handles_skew_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "40"})
    size = 6 * workspace.SMALL_TABLE_ROWS
    skewed_df = spark.range(size, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    joined_df = lookup_join(
        skewed_df, spark.range(size).selectExpr("id AS k", "id * 2 AS twice"), ["k"]
    )
    assert joined_df.columns == [
        "k",
        "payload",
        "twice",
    ] and "SortMergeJoin" in get_final_plan(joined_df)
    partition_counts = (
        joined_df.filter("twice = 2 * k")
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    total_rows, max_partition_rows = partition_counts.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows == size and max_partition_rows < size / 10


def test_sort_rows_puts_nulls_last_in_both_directions(spark):
    df = table(spark, "x int, id int", [(None, 1), (5, 3), (5, 2), (1, 4)])
    assert [row.id for row in sort_rows(df, ["x"], tiebreak=["id"]).collect()] == [
        4,
        2,
        3,
        1,
    ]
    assert [row.id for row in sort_rows(df, ["x"], True, ["id"]).collect()] == [
        2,
        3,
        4,
        1,
    ]


@pytest.mark.parametrize("size", [0, 2, 6, 50])
def test_head_returns_first_rows_with_row_numbers(spark, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    head_df = head(table(spark, "x int", [(-k,) for k in range(size)]), ["x"])
    assert_rows_equal(
        head_df, [(index + 1, index - size + 1) for index in range(min(size, 6))]
    )


def test_with_row_numbers_balances_partitions_for_skewed_sort_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 17 END AS x"
    )
    numbered_df = with_row_numbers(df, ["x"], descending=True, tiebreak=["id"])
    expected = sorted(
        df.collect(), key=lambda row: (row.x is None, -(row.x or 0), row.id)
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    assert (
        max(
            row[1]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )
