"""Check tail probabilities against closed forms, published values and the Commons Math library bundled with Spark."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from purser.functions.distributions import (
    chi_square_tail,
    normal_two_sided_p_value,
    t_critical,
    t_p_value,
    t_tails,
)
from tests.support import evaluate_expression


def close(expected, rel=1e-9):
    return pytest.approx(expected, rel=rel, abs=0)


@given(st.floats(0, 1300))
def test_chi_square_tail_matches_closed_forms(statistic):
    assert chi_square_tail(statistic, 1) == close(math.erfc(math.sqrt(statistic / 2)))
    assert chi_square_tail(statistic, 2) == close(math.exp(-statistic / 2))
    assert chi_square_tail(statistic, 4) == close(
        math.exp(-statistic / 2) * (1 + statistic / 2)
    )


@given(st.floats(-1e6, 1e6))
def test_t_with_one_degree_of_freedom_is_cauchy(t):
    assert t_tails(t, 1) == close(2 * math.atan2(1, abs(t)) / math.pi)


@pytest.mark.parametrize("df", [2, 5.520788, 30, 1234.5, 99_999, 100_001, 2_000_000])
def test_t_tails_match_commons_math(spark, df):
    distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(df)
    )
    for t in (0.01, 1.0, 1.8, 4.0, 12.0, 35.0):
        assert t_tails(t, df) == close(
            2 * distribution.cumulativeProbability(-t), rel=1e-7
        )


@pytest.mark.parametrize("df", [3, 17, 5000])
def test_chi_square_tail_matches_commons_math(spark, df):
    upper_gamma = spark._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ
    for statistic in (0.5 * df, 1.0 * df, 1.1 * df, df + 600.0):
        assert chi_square_tail(statistic, df) == close(
            upper_gamma(df / 2, statistic / 2)
        )


def test_t_converges_to_normal_for_large_degrees_of_freedom():
    assert t_tails(3, 1e13) == close(normal_two_sided_p_value(3))


@pytest.mark.parametrize(
    "df, critical", [(1, 12.706205), (5, 2.570582), (30, 2.042272), (1e12, 1.959964)]
)
def test_t_critical_matches_published_values(df, critical):
    assert t_critical(0.95, df) == close(critical, rel=1e-6)


def test_tiny_probabilities_are_flushed_to_zero():
    assert (
        normal_two_sided_p_value(37.3),
        chi_square_tail(1390, 2),
        t_tails(1e200, 3),
        t_tails(60, 1e6),
    ) == (0, 0, 0, 0)


def test_t_p_value_is_null_for_missing_or_invalid_inputs(spark):
    rows = [(0.0, 3.0), (None, 3.0), (1.0, None), (math.nan, 3.0), (1.0, 0.0)]
    assert evaluate_expression(
        spark, t_p_value(col("t"), col("df")), "t double, df double", rows
    ) == [1, *[None] * 4]
