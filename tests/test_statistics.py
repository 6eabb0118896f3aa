"""Test correlations and hypothesis tests against known values and reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from purser.functions.distributions import chi_square_tail, t_critical, t_tails
from purser.operators.correlation import (
    correlated_pairs,
    correlation,
    correlation_tests,
)
from purser.operators.significance import chi_square, welch_t_test
from purser.plans import rules
from purser.queries import inference
from purser.queries.cleaning_sql import CLEAN_SIMPLE
from purser.queries.features_sql import PREPARE_SIMPLE
from purser.queries.inputs_sql import normalize_sql
from tests.support import assert_rows_equal, run_duckdb, table


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1.0, 1.0, None, "a"),
        (2.0, math.nan, None, "b"),
        (3.0, 2.0, None, "c"),
        (4.0, 7.0, math.inf, "d"),
    ]
    matrix = correlation(
        table(spark, "x double, y double, none double, text string", rows)
    )
    expected = [
        ("x", "x", 4, 1.0),
        ("x", "y", 3, 0.848555),
        ("y", "x", 3, 0.848555),
        ("y", "y", 3, 1.0),
    ]
    assert_rows_equal(matrix, expected, tolerance=1e-6)


def test_correlation_is_null_when_column_is_constant_on_complete_rows(spark):
    df = table(
        spark,
        "x double, y double",
        [(0.1, float(k)) for k in range(50)] + [(1e6 + k, None) for k in range(90)],
    )
    assert_rows_equal(
        correlation_tests(df, ["x", "y"]), [("x", "y", 50, None, None, None)]
    )


def test_correlation_is_stable_across_partitions_and_batches_with_large_ids(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = np.random.default_rng(3)
    ids = np.arange(400.0)
    pdf = pd.DataFrame(
        {"id": ids, "x": ids + rng.normal(0, 99, 400), "late": rng.random(400)}
    )
    pdf.loc[rng.random(400) < 0.3, "x"] = pdf.loc[:250, "late"] = np.nan
    expected = pdf.corr()
    for num_partitions in (1, 7):
        df = table(
            spark,
            "id double, x double, late double",
            pdf.values + [2.0**50, 0, 0],
            num_partitions,
        )
        for row in correlation(df).collect():
            assert row.r == pytest.approx(
                expected.loc[row.column_x, row.column_y], abs=1e-12
            )


def test_perfectly_correlated_pair_is_reported_without_t_statistic(spark):
    df = table(
        spark,
        "a double, b double, c double",
        [(0.1 * k, 3 - 0.7 * k, float(k % 2)) for k in range(9)],
    )
    assert_rows_equal(correlated_pairs(df), [("b", "a", 9, -1.0)])
    assert_rows_equal(
        correlation_tests(df, ["a", "b"]), [("a", "b", 9, -1.0, None, 0.0)], tolerance=0
    )
    assert_rows_equal(
        correlation_tests(df.where("a < 0.15"), ["a", "b"]),
        [("a", "b", 2, -1.0, None, None)],
    )


def test_pair_plot_correlations(spark, data_dir):
    encoded_pdf = run_duckdb(data_dir, PREPARE_SIMPLE).df()
    expected = []
    for x, y in itertools.combinations(rules.KEY_FEATURES, 2):
        pair_pdf = encoded_pdf[[x, y]].dropna().astype(float)
        if pair_pdf.empty:
            expected.append((x, y, 0, None, None, None))
            continue
        n = len(pair_pdf)
        r = float(pair_pdf[x].corr(pair_pdf[y]))
        t = r * math.sqrt((n - 2) / (1 - r * r))
        expected.append((x, y, n, r, t, t_tails(t, n - 2)))
    assert_rows_equal(inference.pair_plot_correlations(spark, data_dir), expected)


def create_df_from_counts(spark, counts):
    rows = [
        (x, y)
        for x, row_counts in enumerate(counts)
        for y, n in enumerate(row_counts)
        for _ in range(n)
    ]
    return table(spark, "x int, y int", [*rows, (None, 1), (9, None)])


def reference_chi_square(counts) -> tuple:
    observed = np.array(counts, dtype=float)
    if min(observed.shape) < 2:
        return int(observed.sum()), None, None, None, False
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    use_yates = observed.shape == (2, 2)
    deviations = np.maximum(np.abs(observed - expected) - 0.5 * use_yates, 0)
    statistic = float((deviations**2 / expected).sum())
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    return (
        int(observed.sum()),
        statistic,
        dof,
        chi_square_tail(statistic, dof),
        use_yates,
    )


def test_chi_square_with_yates_correction_matches_known_values(spark):
    result = chi_square(create_df_from_counts(spark, [[30, 10], [15, 25]]), ["x"], "y")
    assert_rows_equal(result, [("x", 80, 9.955556, 1, 0.001604, True)], tolerance=1e-6)


@pytest.mark.parametrize(
    "counts",
    [[[5, 0], [0, 7]], [[5, 5], [5, 6]], [[4, 0, 1], [0, 9, 2], [3, 3, 0]], [[3, 4]]],
)
def test_chi_square_handles_empty_cells_small_deviations_and_single_levels(
    spark, counts
):
    assert_rows_equal(
        chi_square(create_df_from_counts(spark, counts), ["x"], "y"),
        [("x", *reference_chi_square(counts))],
    )


def test_passenger_chi_square_tests_match_reference(spark, data_dir):
    cleaned_pdf = run_duckdb(data_dir, CLEAN_SIMPLE).df()
    expected = [
        (
            name,
            *reference_chi_square(pd.crosstab(cleaned_pdf[name], cleaned_pdf.survived)),
        )
        for name in ("sex", "pclass")
    ]
    assert_rows_equal(inference.chi_square_tests(spark, data_dir), expected)


def create_two_sample_df(spark, sample_a, sample_b):
    return table(
        spark,
        "g string, x int",
        [("a", x) for x in sample_a] + [("b", x) for x in sample_b] + [(None, 99)],
    )


def reference_welch_test(sample_a: pd.Series, sample_b: pd.Series) -> tuple:
    a, b = (sample.dropna().to_numpy(float) for sample in (sample_a, sample_b))
    if not len(a) + len(b):
        return 0, 0, *[None] * 7
    va = a.var(ddof=1) / len(a)
    vb = b.var(ddof=1) / len(b)
    mean_diff = a.mean() - b.mean()
    std_error = math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    margin = t_critical(0.95, dof) * std_error
    test_stats = (
        mean_diff / std_error,
        dof,
        t_tails(mean_diff / std_error, dof),
        mean_diff - margin,
        mean_diff + margin,
    )
    return len(a), len(b), a.mean(), b.mean(), *test_stats


def test_welch_t_test_matches_known_values(spark):
    result = welch_t_test(
        create_two_sample_df(spark, [1, 2, 3, 4], [2, 4, 6, 8, 10]), ["x"], "g"
    ).drop("ci_low", "ci_high")
    assert_rows_equal(
        result, [("x", 4, 5, 2.5, 6.0, -2.251436, 5.520788, 0.069134)], tolerance=1e-6
    )


@pytest.mark.parametrize("first, second", [([1], [2, 3]), ([1, 1], [2, 2])])
def test_welch_t_test_is_null_when_variance_is_zero_or_undefined(spark, first, second):
    assert (
        tuple(
            welch_t_test(create_two_sample_df(spark, first, second), ["x"], "g").first()
        )[5:]
        == (None,) * 5
    )


def test_welch_t_test_requires_exactly_two_groups(spark):
    with pytest.raises(ValueError, match="exactly two"):
        welch_t_test(create_two_sample_df(spark, [1, 2], []), ["x"], "g")


def test_passenger_welch_t_tests_match_reference(spark, data_dir):
    cleaned_pdf = run_duckdb(data_dir, CLEAN_SIMPLE).df()
    died_pdf, survived_pdf = (
        cleaned_pdf[cleaned_pdf.survived == outcome] for outcome in (0, 1)
    )
    expected = [
        (name, *reference_welch_test(died_pdf[name], survived_pdf[name]))
        for name in ("age", "fare")
    ]
    assert_rows_equal(inference.welch_t_tests(spark, data_dir), expected)


def test_train_holdout_comparison_matches_reference(spark, data_dir):
    train_pdf, holdout_pdf = (
        run_duckdb(data_dir, normalize_sql(name)).df()
        for name in ("train_passengers", "holdout_passengers")
    )
    expected = [
        (name, *reference_welch_test(train_pdf[name], holdout_pdf[name])[:-2])
        for name in rules.MEASURES
    ]
    assert_rows_equal(inference.train_holdout_comparison(spark, data_dir), expected)
