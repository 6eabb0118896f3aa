"""Tests for the physical plan properties that determine whether a query scales to very large tables."""

import re

import pytest

from purser.operators import profile
from purser.plans.intake import merge_updates, get_base_and_changelog
from purser.queries import (
    cleaning,
    features,
    inference,
    intake,
    profiling,
    rows,
    survival,
)
from purser.sources.schemas import PASSENGER_SCHEMA, UPDATE_SCHEMA
from tests.made_up import passenger, update
from tests.support import get_final_plan, get_coalesced_partition_counts, table


def get_executed_plan(df) -> str:
    return get_final_plan(df).split("== Initial Plan ==")[0]


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


def test_deduplication_prunes_unused_columns(spark, small_data):
    plan = get_executed_plan(survival.survival_by_sex_age_class(spark, small_data))
    assert get_scanned_columns(plan) == {
        "passenger_id",
        "survived",
        "pclass",
        "sex",
        "age",
    }


def test_null_filters_are_pushed_down_to_scan(spark, small_data):
    plan = get_executed_plan(rows.drop_incomplete_rows(spark, small_data))
    assert (
        "IsNotNull(age)" in plan
        and "Exchange" not in plan
        and "full_name" not in get_scanned_columns(plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_grouped,
        features.prepare_with_discovered_levels,
        features.transform_event_values,
        rows.filter_fare_inliers,
    ],
)
def test_fitted_statistics_are_applied_without_shuffle_join_or_python_udf(
    spark, small_data, query
):
    assert not re.search(
        "Exchange|Join|Cartesian|Python|Arrow|Window",
        get_executed_plan(query(spark, small_data)),
    )


@pytest.mark.parametrize(
    "query",
    [features.prepare_with_discovered_levels, inference.feature_correlation_matrix],
)
def test_wide_projections_stay_under_jit_method_size_limit(
    spark, small_data, settings, capsys, query
):
    settings({"spark.sql.adaptive.enabled": "false"})
    query(spark, small_data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_data):
    plan = get_executed_plan(rows.deduplicate_passengers(spark, small_data))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_high_cardinality_group_shares_reuse_exchange_without_window(spark, small_data):
    plan = get_final_plan(survival.ticket_survival_rates(spark, small_data))
    assert "ReusedExchange" in plan and not re.search("Window|Join|Cartesian", plan)


def test_preview_uses_top_k_instead_of_global_sort(spark, small_data):
    plan = get_executed_plan(rows.preview_passengers(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_distinct_counts_scan_each_column_exactly_once(spark, small_data):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(profiling.distinct_counts(spark, small_data)),
    )
    assert sorted(re.findall(r"(\w+):", ",".join(scans))) == sorted(
        PASSENGER_SCHEMA.names
    )


def test_distinct_id_count_keeps_parallelism_alongside_long_string_column(
    spark, settings
):
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    settings(
        {
            f"{coalesce_prefix}.minPartitionNum": "8",
            f"{coalesce_prefix}.minPartitionSize": "1k",
        }
    )
    settings({"spark.sql.shuffle.partitions": "64"})
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id + 1 AS id", "sha2(string(id), 512) AS text"
    )
    counts = profile.distinct_counts(df)
    assert get_coalesced_partition_counts(counts)["id"] >= 8
    assert counts.collect() == [("id", 20_000), ("text", 20_000)]


def test_raw_csv_line_is_parsed_only_once(spark, small_data):
    assert (
        get_executed_plan(intake.rejected_csv_lines(spark, small_data)).count(
            "regexp_extract_all(concat(line_text"
        )
        == 1
    )


def test_small_upsert_does_not_rewrite_or_shuffle_base_table(spark, tmp_path):
    initial = table(spark, PASSENGER_SCHEMA, list(map(passenger, range(1000))))
    for update_id in range(1, 5):
        merged = merge_updates(
            table(spark, UPDATE_SCHEMA, [update(update_id, 1, 996 + update_id)]),
            str(tmp_path),
            initial,
        )
    assert re.search("BroadcastHashJoin.*LeftAnti", get_executed_plan(merged))
    assert tuple(merged.selectExpr("count(*)", "count(update_id)").first()) == (1001, 4)
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == 1000 + 1 + 2 + 1 + 4
    )
    _, changelog = get_base_and_changelog(spark, str(tmp_path))
    assert changelog.superseded() == [changelog.segments.folder(1)]
