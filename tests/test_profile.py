"""Tests for column profiling, frequency tables and their sketch-based approximations."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from purser.operators import frequencies, profile, sketches
from purser.queries import cleaning, profiling
from tests.support import assert_rows_equal, run_duckdb, create_double_df, table


@pytest.fixture
def mixed(spark):
    rows = [
        (1, 0.0, "", date(2024, 3, 1)),
        (2, -0.0, " ", None),
        (3, math.nan, None, None),
        (10, None, "NA", None),
    ]
    return table(spark, "n int, `the value` double, text string, day date", rows)


def test_describe_schema_and_null_counts(mixed):
    expected = [
        ("n", 1, "integer", 4, 0),
        ("the value", 2, "double", 4, 2),
        ("text", 3, "text", 4, 1),
    ]
    expected.append(("day", 4, "date", 4, 3))
    assert_rows_equal(profile.null_counts(mixed), expected)
    assert_rows_equal(profile.describe_schema(mixed), [row[:-1] for row in expected])


def test_summary_statistics(mixed):
    summary = {
        row.column_name: tuple(row)[4:] for row in profile.summarize(mixed).collect()
    }
    assert summary["n"] == pytest.approx(
        (4, 0, 1, 1.75, 2.5, 4, 4.75, 10, math.sqrt(50 / 3))
    )
    assert summary["the value"] == (2, 2, *[0] * 7)
    assert summary["text"] == (3, 1, *[None] * 7)
    assert tuple(profile.summarize(mixed.select("text")).first())[4:] == summary["text"]


def test_missing_report_ranks_columns_and_counts_blanks(mixed):
    expected = [("day", 3, 0, 3, 1), ("the value", 2, 0, 2, 2), ("text", 1, 1, 2, 3)]
    assert_rows_equal(profile.missing_report(mixed, only_missing=True), expected)
    assert_rows_equal(profile.missing_report(mixed), [*expected, ("n", 0, 0, 0, 4)])


def test_distinct_counts_distinguish_null_from_nan_but_not_signed_zeros(mixed):
    expected = [("n", 4), ("the value", 3), ("text", 4), ("day", 2)]
    assert_rows_equal(profile.distinct_counts(mixed), expected)
    assert_rows_equal(
        sketches.approx_distinct_counts(mixed).drop("row_count"), expected
    )


def test_rule_violations_count_only_finite_values(spark):
    df = create_double_df(spark, [100, 101, math.nan, math.inf, None])
    assert_rows_equal(
        profile.rule_violations(df, {"x": profile.ValidationRule(">100", "x > 100")}),
        [("x", ">100", 1)],
    )


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_double_df(spark, [24, 21, 24, 21, 3, *[None] * 3, *[math.nan] * 3])
    assert profile.mode(df, "x") == 21
    assert profile.mode(create_double_df(spark, [None]), "x") is None
    assert_rows_equal(
        profile.central_tendency(df, ["x"]), [("x", 5, 18.6, 21.0, 21.0, 2)]
    )


@pytest.fixture
def outcomes(spark):
    return table(
        spark,
        "g string, y int",
        [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("c", None), (None, 1)],
    )


def test_frequency_excludes_nulls(outcomes):
    assert_rows_equal(
        frequencies.frequency(outcomes, ["g"]),
        [("g", "a", 3, 0.6), ("g", "b", 1, 0.2), ("g", "c", 1, 0.2)],
    )


def test_share_within_includes_nulls(outcomes):
    expected = [
        ("a", 0, 2, 2 / 3),
        ("a", 1, 1, 1 / 3),
        ("b", 0, 1, 1.0),
        ("c", None, 1, 1.0),
        (None, 1, 1, 1.0),
    ]
    assert_rows_equal(
        frequencies.share_within(outcomes, ["g"], "y").drop("column_name"), expected
    )


def test_crosstab_includes_zero_count_cells(outcomes):
    cells = [("a", 0, 2, 50.0), ("a", 1, 1, 25.0), ("b", 0, 1, 25.0)]
    cells += [("b", 1, 0, 0.0), ("c", 0, 0, 0.0), ("c", 1, 0, 0.0)]
    assert_rows_equal(
        frequencies.crosstab(outcomes, ["g"], "y").drop("column_name"), cells
    )
    matrix = frequencies.crosstab_percent(outcomes, ["g"], "y", {0: "no", 1: "yes"})
    assert_rows_equal(
        matrix, [("g", "a", 50.0, 25.0), ("g", "b", 25.0, 0.0), ("g", "c", 0.0, 0.0)]
    )


def test_group_rate_skips_or_propagates_null_labels(spark):
    df = table(spark, "g int, y int", [(1, 1), (1, 0), (1, None), (None, 1), (2, None)])
    other_groups = [(None, 1, 1, 1, 1.0, "100%"), (2, 1, 0, 0, None, None)]
    assert_rows_equal(
        frequencies.group_rate(df, ["g"], "y"),
        [(1, 3, 2, 1, 0.5, "50%"), *other_groups],
    )
    assert_rows_equal(
        frequencies.group_rate(df, ["g"], "y", skip_nulls=False),
        [(1, 3, 2, 1, None, None), *other_groups],
    )


def assert_rank_is_close(estimate: float, probability: float, values: np.ndarray):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_merged_quartile_sketches_stay_within_rank_error(spark):
    df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "id % 2 AS half", "pow(id, 3) AS x"
    )
    for row in sketches.approx_quartiles(df, ["x"], ["half"]).collect():
        values = np.arange(row.half, 1_000_000, 2, dtype=float) ** 3
        assert (row.n, row.min_value, row.max_value) == pytest.approx(
            (500_000, values[0], values[-1])
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_rank_is_close(estimate, probability, values)


def test_approx_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 6000 THEN 'early' WHEN id % 250 = 1 THEN 'rare' END"
    df = spark.range(400_000, numPartitions=7).selectExpr(
        f"nvl({value_expr}, string(id)) AS text"
    )
    estimates = {
        row.value: row.n_estimate
        for row in sketches.approx_frequent_values(df, ["text"]).collect()
    }
    assert estimates == pytest.approx({"hot": 133_334, "early": 4000}, abs=2000)


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_passenger_approx_quartiles_are_within_rank_error(spark, data_dir):
    actual = {
        (row.column_name, row.pclass): row
        for row in profiling.approx_column_quartiles(spark, data_dir).collect()
    }
    for name in ("age", "fare", "sibsp", "parch"):
        sql = f"SELECT pclass, list({name}) FROM passenger_records WHERE isfinite({name}) GROUP BY pclass"
        for pclass, values in run_duckdb(data_dir, sql).fetchall():
            row = actual.pop((name, pclass))
            assert (row.n, row.min_value, row.max_value) == (
                len(values),
                min(values),
                max(values),
            )
            for estimate, probability in (
                (row.q1, 0.25),
                (row.median, 0.5),
                (row.q3, 0.75),
            ):
                assert_rank_is_close(estimate, probability, np.array(values))
    assert not actual


def test_passenger_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = dict(profiling.distinct_counts(spark, data_dir).collect())
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert {
        row.column_name: row.distinct_estimate for row in estimates
    } == pytest.approx(exact, rel=0.05)
    assert {row.row_count for row in estimates} == {
        len(run_duckdb(data_dir, "FROM passenger_records").fetchall())
    }


def test_passenger_approx_frequent_values_are_within_tolerance(spark, data_dir):
    estimates = profiling.approx_frequent_values(spark, data_dir).collect()
    for name in ("full_name", "sex", "ticket", "cabin", "embarked"):
        values = run_duckdb(
            data_dir, f"SELECT {name} FROM passenger_records WHERE {name} IS NOT NULL"
        ).fetchall()
        counts, total = Counter(value for (value,) in values), len(values)
        rows_by_value = {row.value: row for row in estimates if row.column_name == name}
        assert {value for value, n in counts.items() if n >= 0.01 * total} <= set(
            rows_by_value
        )
        for value, row in rows_by_value.items():
            assert row.total == total and counts[value] >= 0.005 * total
            assert abs(row.n_estimate - counts[value]) <= 0.005 * total


def test_approx_winsorize_clamps_fares_to_iqr_bounds(spark, data_dir):
    rows = cleaning.approx_winsorize(spark, data_dir).collect()
    expected = run_duckdb(
        data_dir,
        "SELECT DISTINCT passenger_id, if(isfinite(fare), fare, NULL) FROM passenger_records",
    )
    assert_rows_equal([row[:2] for row in rows], expected.fetchall())
    fares = np.array([row.fare for row in rows if row.fare is not None])
    for q1, q3 in {(row.q1, row.q3) for row in rows}:
        assert_rank_is_close(q1, 0.25, fares)
        assert_rank_is_close(q3, 0.75, fares)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert all(
            row.fare_w == (None if row.fare is None else min(max(row.fare, low), high))
            for row in rows
        )
