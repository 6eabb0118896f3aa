"""Test imputation, outlier handling, scaling and categorical encoding."""

import math

import pytest

from purser.operators import encoding, impute, outliers
from purser.operators.scaling import column_moments, standardize
from tests.support import assert_rows_equal, create_double_df, table

SKEWED_VALUES = [1, 2, 3, 4, 100, None]


def test_fill_constant_widens_integer_column_and_replaces_nan(spark):
    df = table(
        spark,
        "age int, fare double, port string",
        [(None, math.nan, None), (4, 1.0, "")],
    )
    filled_df = impute.fill_constant(df, {"age": 29.5, "fare": 0.0, "port": "S"})
    assert_rows_equal(filled_df, [(29.5, 0.0, "S"), (4.0, 1.0, "")])


def test_imputes_global_median_and_mode(spark):
    df = create_double_df(spark, [0, 0, 6, 10, None])
    assert_rows_equal(
        impute.impute_median(df, ["x"]), [(0.0,), (0.0,), (6.0,), (10.0,), (3.0,)]
    )
    assert_rows_equal(
        impute.impute_mode(df, "x"), [(0.0,), (0.0,), (6.0,), (10.0,), (0.0,)]
    )


def test_imputes_sentinels_by_group_and_preserves_negatives(spark):
    cases = [
        (1, 10.0, 10.0),
        (1, 20.0, 20.0),
        (1, 0.0, 15.0),
        (1, None, 15.0),
        (1, math.nan, 15.0),
        (1, math.inf, 15.0),
        (1, -5.0, -5.0),
        (2, 0.0, None),
        (None, 7.0, 7.0),
        (None, 0.0, None),
    ]
    df = table(spark, "k int, x double", [(k, value) for k, value, _ in cases])
    assert_rows_equal(
        impute.impute_sentinel_by_group(df, "x", ["k"]),
        [(k, expected) for k, _, expected in cases],
    )


def test_imputes_out_of_range_values_unless_group_key_is_null(spark):
    cases = [
        (1, 20.0, 20.0),
        (1, 100.0, 100.0),
        (1, 0.0, 60.0),
        (1, 100.5, 60.0),
        (1, math.nan, 60.0),
        (2, 999.0, None),
        (None, 999.0, 999.0),
    ]
    df = table(spark, "k int, x double", [(k, value) for k, value, _ in cases])
    assert_rows_equal(
        impute.impute_range_by_group(df, "x", ["k"], 0, 100),
        [(k, expected) for k, _, expected in cases],
    )


def test_iqr_fences_box_stats_outliers_and_winsorization(spark):
    df = create_double_df(spark, SKEWED_VALUES)
    assert_rows_equal(
        outliers.iqr_fences(df, ["x"]), [("x", 5, 2.0, 3.0, 4.0, 2.0, -1.0, 7.0)]
    )
    assert_rows_equal(
        outliers.box_stats(df, ["x"]), [("x", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]
    )
    assert_rows_equal(outliers.box_outliers(df, "x"), [(100.0, "high", 7.0)])
    assert_rows_equal(
        outliers.winsorize(df, ["x"]).select("x_w"),
        [(1.0,), (2.0,), (3.0,), (4.0,), (7.0,), (None,)],
    )


def test_value_on_iqr_fence_is_neither_outlier_nor_inlier(spark):
    df = create_double_df(spark, [1, 2, 3, 4, 7])
    assert outliers.box_outliers(df, "x").isEmpty()
    assert_rows_equal(outliers.filter_iqr(df, "x"), [(1.0,), (2.0,), (3.0,), (4.0,)])
    assert outliers.filter_iqr(df, "x", k=3).count() == 5


def test_standardize_uses_sample_stddev_and_skips_missing_columns(spark):
    scaled_df = standardize(create_double_df(spark, SKEWED_VALUES), ["x", "absent"])
    assert_rows_equal(
        scaled_df,
        [(x and float(x), x and (x - 22) / 43.617657) for x in SKEWED_VALUES],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("values", [[0.1] * 147, [5], [None]])
def test_z_score_is_null_when_variance_is_zero_or_undefined(spark, values):
    assert (
        standardize(create_double_df(spark, values), ["x"])
        .filter("x_z IS NOT NULL")
        .isEmpty()
    )


def test_standardize_accepts_moments_from_another_table(spark):
    moments = column_moments(create_double_df(spark, [0, 2, 4]), ["x"])
    assert_rows_equal(
        standardize(create_double_df(spark, [8]), ["x"], moments), [(8.0, 3.0)]
    )


@pytest.fixture
def categories(spark):
    rows = [(1, 10, "small"), (2, 2, "large"), (3, 2, None), (4, -1, "small")]
    return table(spark, "id int, n int, size string", rows)


def test_levels_are_ordered_numerically_or_as_declared(categories):
    levels = encoding.discover_levels(categories, ["size", "n"])
    assert levels == {"size": ["large", "small", None], "n": ["-1", "2", "10"]}
    codes_df = encoding.distinct_values(
        categories, ["size"], {"size": ["tiny", "small", "large"]}
    )
    assert_rows_equal(
        codes_df,
        [("size", "small", 1, 2), ("size", "large", 2, 1), ("size", None, None, 1)],
    )


def test_one_hot_drops_first_discovered_level_and_adds_null_indicator(categories):
    encoded_df = encoding.one_hot(
        categories, encoding.discover_levels(categories, ["n", "size"])
    )
    assert encoded_df.columns == ["id", "n_2", "n_10", "size_small", "size_na"]
    assert_rows_equal(
        encoded_df,
        [(1, 0, 1, 1, 0), (2, 1, 0, 0, 0), (3, 1, 0, None, 1), (4, 0, 0, 1, 0)],
    )


def test_one_hot_encodes_unknown_category_as_all_zeros(categories):
    encoded_df = encoding.one_hot(
        categories.drop("size"), {"n": ["2", "3"]}, drop_first=False, drop_source=False
    )
    assert_rows_equal(
        encoded_df, [(1, 10, 0, 0), (2, 2, 1, 0), (3, 2, 1, 0), (4, -1, 0, 0)]
    )


def test_one_hot_resolves_column_name_collisions(spark):
    df = table(
        spark, "t string", [(value,) for value in ("A.b", "NA", "a b", "na", None)]
    )
    encoded_df = encoding.one_hot(
        df, encoding.discover_levels(df, ["t"]), drop_first=False
    )
    assert encoded_df.columns == ["t_a_b", "t_na", "t_a_b_2", "t_na_2", "t_na_3"]
    assert tuple(encoded_df.groupBy().sum().first()) == (1, 1, 1, 1, 1)


def test_level_discovery_and_sparse_encoding_handle_high_cardinality(spark):
    df = spark.range(15_000).selectExpr("id", "id AS code")
    assert encoding.discover_levels(df, ["code"]) == {
        "code": [str(k) for k in range(15_000)]
    }
    sparse_df = encoding.one_hot_sparse(
        df, ["code"], encoding.indicator_dictionary(df, ["code"]), ["id"]
    )
    assert_rows_equal(
        sparse_df, [(k, "code", f"code_{k}", k) for k in range(1, 15_000)]
    )
