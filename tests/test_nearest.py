"""Tests for running aggregates, as-of and nearest joins, donor imputation and version history against brute force."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from purser.operators import joins
from purser.operators.donors import impute_from_donors
from purser.operators.nearest import as_of_join, nearest_join
from purser.operators.running import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
    with_running,
)
from purser.plans import history
from purser.queries import intake
from purser.sources.schemas import PASSENGER_SCHEMA, UPDATE_SCHEMA
from purser.sources.store import StoredTable
from tests.made_up import FEED_START, passenger, update
from tests.support import (
    assert_rows_equal,
    run_duckdb,
    get_final_plan,
    statement_of,
    table,
)

KEYS = ["hot"] * 6 + [None] * 3 + ["few", "other"]


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch, settings):
    """Lower the hot-key threshold and disable AQE coalescing so that small range partitions stay separate."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )


def test_running_values_propagate_across_ranges_including_all_null_ranges(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(KEYS), ts, rng.randint(1, 9) if rng.random() < 0.05 else None)
        for ts in range(250)
    ]
    expected = []
    for key, ts, value in rows:
        earlier, later = (
            [v for k, t, v in rows if k == key and v and sign * t > sign * ts]
            for sign in (-1, 1)
        )
        expected.append(
            (
                key,
                ts,
                value,
                sum(earlier),
                next(reversed(earlier), None),
                next(iter(later), None),
            )
        )
    columns = {
        "total": sum_before("v"),
        "last": last_before("v"),
        "next": first_after("v"),
    }
    assert_rows_equal(
        with_running(
            table(spark, "k string, at int, v int", rows), ["k"], ["at"], **columns
        ),
        expected,
    )


def test_hot_key_with_identical_rows_is_split_across_ranges(spark):
    df = spark.range(9000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "0 AS at"
    )
    groups = OrderedGroups.of(df, ["k"], ["at"])
    assert (
        groups.ranged.groupBy("_range").count().agg(F.max("count")).first()[0] <= 1000
    )
    result = groups.with_running(before=sum_before("1")).rows()
    assert sorted(row.before for row in result.filter("k = -1").collect()) == list(
        range(3000)
    )


@pytest.mark.parametrize(
    "key, group_rows", [("double(id div 20)", 20), ("id % 2", 10_000)]
)
def test_rows_sorted_per_task_are_bounded_regardless_of_compression(
    spark, monkeypatch, settings, key, group_rows
):
    monkeypatch.setattr("purser.operators.running.TASK_ROWS", 1000, raising=False)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    df = spark.range(20_000).selectExpr(f"{key} AS k", "id AS at")
    result = with_running(df, ["k"], ["at"], before=sum_before("1"))
    totals, partition_ids = zip(
        *result.select("before", spark_partition_id()).collect()
    )
    assert Counter(totals) == dict.fromkeys(range(group_rows), 20_000 // group_rows)
    assert max(Counter(partition_ids).values()) <= 2000


def test_signed_zeros_nans_and_nulls_each_form_one_group(spark):
    rows = [
        (key, ts) for ts, key in enumerate([0.0, -0.0, math.nan, -math.nan, None, None])
    ]
    result = with_running(
        table(spark, "k double, at int", rows), ["k"], ["at"], before=sum_before("1")
    )
    assert_rows_equal(result.drop("k"), [(ts, ts % 2) for _, ts in rows])


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(1)
    right = [
        (rng.choice(KEYS[1:-1]), rng.choice([None, *range(20, 60)]), rng.randint(0, 99))
        for _ in range(90)
    ]
    left = [
        (rng.choice(KEYS), rng.choice([None, *range(70)]), "mine", -1)
        for _ in range(160)
    ] * 2

    def lookup_as_of(key, ts):
        versions = [
            (valid_from or -1, value) for k, valid_from, value in right if k == key
        ]
        candidates = [
            version for version in versions if ts is not None and version[0] <= ts
        ]
        return max(candidates, default=(None, None))[1]

    df = table(spark, "k string, at int, _row string, found int", left)
    joined = as_of_join(
        df,
        table(spark, "k string, since int, v int", right),
        ["k"],
        "at",
        "since",
        {"v": "found"},
    )
    assert_rows_equal(
        joined, [(key, ts, "mine", lookup_as_of(key, ts)) for key, ts, *_ in left]
    )
    assert "Join" not in get_final_plan(joined)


@pytest.mark.parametrize(
    "kind, offered, asked, expected",
    [
        (
            "double",
            [1.0, 3.0, math.nan, None],
            [0.0, 2.0, 2.5, 9.0, math.nan, None],
            [1.0, 1.0, 3.0, 3.0, None, None],
        ),
        ("long", [-(2**63), 2**63 - 1], [-1, 0], [-(2**63), 2**63 - 1]),
        ("long", [], [5], [None]),
    ],
)
def test_nearest_join_prefers_lower_value_on_ties_and_avoids_overflow(
    spark, kind, offered, asked, expected
):
    left_df, right_df = (
        table(spark, f"k int, x {kind}", [(1, x) for x in values])
        for values in (asked, offered)
    )
    assert_rows_equal(
        nearest_join(left_df, right_df, ["k"], "x", {"x": "near"}).drop("k"),
        zip(asked, expected),
    )


def test_donor_imputation_matches_brute_force_search(spark):
    rng = random.Random(2)
    prices = [
        None,
        1.0,
        2.0,
        3.0,
        3.5,
        4.0,
        *[8.0] * 4,
        *(rng.uniform(0, 9) for _ in range(5)),
    ]
    rows = [
        (3 * n, rng.choice(KEYS), rng.choice(prices), rng.choice([None, -1.0, n + 0.5]))
        for n in range(300)
    ]
    rows += [(1, "hot", 2.5, None), (2, "no donors", 1.0, None)]

    def impute(row_id, key, price, value):
        donors = [
            row for row in rows if row[1] == key and None not in row and row[3] > 0
        ]
        if (value or 0) > 0:
            return value, None
        if not donors or price is None:
            return None, None
        nearest = min(
            donors,
            key=lambda row: (abs(row[2] - price), row[2], abs(row[0] - row_id), row[0]),
        )
        return nearest[3], nearest[0]

    df = table(spark, "id long, k string, price double, v double", rows)
    assert_rows_equal(
        impute_from_donors(df, "v", "v > 0", ["k"], "price", "id"),
        [(*row[:3], *impute(*row)) for row in rows],
    )


def test_version_history_and_as_of_lookup_at_validity_boundaries(spark, tmp_path):
    def to_timestamp(hours):
        return None if hours is None else FEED_START + timedelta(hours=hours)

    def hours_expr(column):
        return f"(unix_seconds({column}) - {FEED_START.timestamp():.0f}) div 3600"

    feed = [
        update(1, 9, 7, age=math.nan, cabin=None),
        update(2, 5, 7, age=1.0),
        update(3, 5, 7, age=math.nan),
        update(4, 1, 7),
        update(5, 7, 7, age=math.nan),
        update(6, 4, 8),
    ]
    records = table(spark, PASSENGER_SCHEMA, [passenger(7), passenger(7), passenger(9)])
    history.store_history(records, table(spark, UPDATE_SCHEMA, []), str(tmp_path))
    history.store_history(records, table(spark, UPDATE_SCHEMA, feed * 2), str(tmp_path))
    stored = StoredTable(spark, str(tmp_path)).read()
    exprs = (
        "passenger_id",
        "version_no",
        "update_id",
        hours_expr("valid_from"),
        hours_expr("valid_to"),
        "changed_columns",
    )
    id_7_versions = [
        (7, 1, None, None, 5, []),
        (7, 2, 3, 5, 9, ["age"]),
        (7, 3, 1, 9, None, ["cabin"]),
    ]
    assert_rows_equal(
        stored.selectExpr(*exprs),
        [*id_7_versions, (8, 1, 6, 4, None, []), (9, 1, None, None, None, [])],
    )

    expected = {
        (7, -99): 1,
        (7, 4.999): 1,
        (7, 5): 2,
        (7, 8): 2,
        (7, 9): 3,
        (7, None): None,
    }
    expected |= {(8, 3): None, (8, 4): 1, (0, 4): None}
    lookups = [
        (key, to_timestamp(hours), version)
        for (key, hours), version in expected.items()
    ]
    df = table(spark, "passenger_id long, seen timestamp, wanted int", lookups)
    assert_rows_equal(
        history.join_passenger_as_of(df, stored, "seen").select("wanted", "version_no"),
        zip(*[expected.values()] * 2),
    )


def test_history_with_hot_keys_matches_sql_and_current_versions_match_merge(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    versions = intake.passenger_version_history(spark, awkward_data)
    assert_rows_equal(
        versions,
        run_duckdb(
            awkward_data, statement_of(intake.passenger_version_history)
        ).fetchall(),
    )
    merged = intake.merge_passenger_updates(spark, awkward_data)
    assert_rows_equal(
        versions.filter("valid_to IS NULL").select(*PASSENGER_SCHEMA.names),
        merged.drop("update_id"),
    )
