"""Tests for histograms and density curves. Densities are checked against an exact kernel density estimate (KDE)."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from purser.operators import histograms
from purser.operators.density import density
from purser.plans import rules
from purser.queries import charts
from purser.queries.cleaning_sql import CLEAN_GROUPED
from purser.queries.features_sql import PREPARE_SIMPLE
from tests.support import assert_rows_equal, run_duckdb, create_double_df, table


@pytest.mark.parametrize(
    "values, bins",
    [
        ([2.5, 7.5, 17.5], [(2.5, 7.5, 2), (7.5, 12.5, 0), (12.5, 17.5, 1)]),
        ([2.5, 2.5], [(2.5, 7.5, 2)]),
        ([-3, 2.5], [(-7.5, -2.5, 1), (-2.5, 2.5, 1)]),
        (
            [math.nextafter(7.5, 0), math.nextafter(7.5, 8)],
            [(2.5, 7.5, 1), (7.5, 12.5, 1)],
        ),
        ([None, math.nan, math.inf], []),
    ],
)
def test_histogram_with_fixed_bin_width(spark, values, bins):
    expected = [(bin_index, *row) for bin_index, row in enumerate(bins)]
    assert_rows_equal(
        histograms.histogram_by_width(create_double_df(spark, values), "x", 5), expected
    )


def test_histogram_with_fixed_bin_count(spark):
    expected = [(0, -1.0, 1.0, 2), (1, 1.0, 3.0, 0), (2, 3.0, 5.0, 1)]
    assert_rows_equal(
        histograms.histogram_by_count(create_double_df(spark, [0, 1, 4]), "x", 3),
        expected,
    )
    assert_rows_equal(
        histograms.histogram_by_count(create_double_df(spark, [3, 3]), "x", 20),
        [(0, 3.0, 3.0, 2)],
    )


@pytest.mark.parametrize(
    "low, high, breaks, edges",
    [
        (0.0, 1.0, 9, [k / 10 for k in range(11)]),
        (1.0, 3.0, 9, [k / 10 for k in range(10, 31, 2)]),
        (0.17, 80.0, 8, list(range(0, 81, 10))),
        (0.0, 63.0, 9, list(range(0, 66, 5))),
        (-9.0, 999.0, 9, list(range(-100, 1001, 100))),
        (0.3, 0.7, 4, [0.3, 0.4, 0.5, 0.6, 0.7]),
    ],
)
def test_pretty_bin_edges(low, high, breaks, edges):
    assert histograms.pretty_bin_edges(low, high, breaks) == edges


@given(st.floats(-1e9, 1e9), st.floats(1e-3, 1e9), st.integers(1, 30))
def test_pretty_bin_edges_cover_range_without_extra_bins(low, span, breaks):
    edges = histograms.pretty_bin_edges(low, low + span, breaks)
    assert edges[0] <= low < edges[1] and edges[-2] < low + span <= edges[-1]


def test_pretty_histograms_handle_varying_constant_and_null_columns(spark):
    df = table(
        spark,
        "x double, same int, none double",
        [(x, 4, None) for x in (0.0, 0.1, 0.3, None)],
    )
    assert_rows_equal(
        histograms.pretty_histograms(df, [("x", 3), ("same", 9), ("none", 9)]),
        [
            ("x", 3, 0, 0.0, 0.1, 2),
            ("x", 3, 1, 0.1, 0.2, 0),
            ("x", 3, 2, 0.2, 0.3, 1),
            ("same", 9, 0, 4.0, 4.0, 4),
        ],
    )


def test_pairwise_bin_counts_use_pairwise_complete_rows(spark):
    df = table(spark, "a int, b int, c int", [(0, 5, 1), (4, None, 1), (4, 7, 1)])
    expected = [
        ("a", "b", 0, 0, 1),
        ("a", "b", 2, 2, 1),
        ("a", "c", 0, 0, 1),
        ("a", "c", 2, 0, 2),
    ]
    assert_rows_equal(
        histograms.pairwise_bin_counts(df, ["a", "b", "c"], 3),
        [*expected, ("b", "c", 0, 0, 1), ("b", "c", 2, 0, 1)],
    )


def assert_density_curves_match(result_df, samples: dict[tuple, list[float]]):
    """Assert that each curve matches the exact KDE of its sample at every grid point, including the far tails."""
    curves = defaultdict(list)
    for row in result_df.collect():
        curves[tuple(row)[:-5]].append(tuple(row)[-5:])
    assert set(curves) == {key for key, values in samples.items() if len(values) > 1}
    for key, rows in curves.items():
        values = np.array(samples[key], dtype=float)
        column_values = np.concatenate(
            [sample for other_key, sample in samples.items() if other_key[0] == key[0]]
        )
        stddev = values.std(ddof=1) if np.ptp(values) else 0
        scale = (
            min(stddev, np.ptp(np.quantile(values, [0.25, 0.75])) / 1.34)
            or stddev
            or abs(values[0])
            or 1
        )
        bandwidth = 0.9 * scale * len(values) ** -0.2
        grid = np.linspace(column_values.min(), column_values.max(), 512)
        unique_values, weights = np.unique(values, return_counts=True)
        kernels = np.exp(-0.5 * ((grid[:, None] - unique_values) / bandwidth) ** 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )

        point, n, x, actual_bandwidth, actual_density = np.array(sorted(rows)).T
        assert list(point) == list(range(512)) and set(n) == {len(values)}
        np.testing.assert_allclose(x, grid, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(actual_bandwidth, bandwidth, rtol=1e-9)
        np.testing.assert_allclose(
            actual_density, kernels @ weights / len(values), rtol=0.003, atol=1e-300
        )


def test_bandwidth_and_density_match_known_values(spark):
    row = (
        density(create_double_df(spark, [1, 2, 3, 4, 100, None]), ["x"], points=100)
        .filter("point = 2")
        .first()
    )
    assert (row.x, row.bandwidth, row.density) == pytest.approx(
        (3, 0.973585, 0.188607), abs=1e-6
    )


def test_density_handles_edge_case_samples(spark):
    rng = np.random.default_rng(2)
    samples = {
        "wide": [-1000.0, 0.0, 1000.0],
        "between grid points": list(rng.normal(0, 0.3, 3000)),
        "no interquartile range": [5.0] * 20 + [9.0],
        "constant": [-3.0] * 3,
        None: [0.0, 0.0],
        "single": [2000.0],
    }
    df = table(
        spark,
        "g string, x double",
        [(name, x) for name, values in samples.items() for x in values],
    )
    assert_density_curves_match(
        density(df, ["x"], ["g"]),
        {("x", name): values for name, values in samples.items()},
    )
    assert_density_curves_match(
        density(create_double_df(spark, [2, 2]), ["x"]), {("x",): [2.0, 2.0]}
    )


@pytest.mark.parametrize("data", ["typical_data", "awkward_data", "empty_data"])
def test_outcome_densities(spark, request, data):
    data_dir = request.getfixturevalue(data)
    samples = {}
    for name in ("age", "fare"):
        sql = f"SELECT survived, list({name}) FROM ({CLEAN_GROUPED}) WHERE {name} IS NOT NULL GROUP BY survived"
        samples |= {
            (name, outcome): values
            for outcome, values in run_duckdb(data_dir, sql).fetchall()
        }
    assert_density_curves_match(charts.outcome_densities(spark, data_dir), samples)


@pytest.mark.parametrize("data", ["typical_data", "awkward_data"])
def test_pair_plot_densities(spark, request, data):
    data_dir = request.getfixturevalue(data)
    encoded = run_duckdb(data_dir, PREPARE_SIMPLE).df()
    samples = {(name,): list(encoded[name].dropna()) for name in rules.KEY_FEATURES}
    assert_density_curves_match(charts.pair_plot_densities(spark, data_dir), samples)
