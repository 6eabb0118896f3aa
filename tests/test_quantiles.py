import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from purser import workspace
from purser.operators import joins
from purser.operators import quantiles as module
from purser.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    group_median,
    with_group_median,
)
from purser.parallel import run_concurrently
from tests.support import assert_rows_equal, create_double_df, table

PROBABILITIES = {
    "least": 0.0,
    "low": 0.013,
    "q1": 0.25,
    "median": 0.5,
    "high": 0.9,
    "most": 1.0,
}


def sample_distributions() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "normal": rng.normal(size=999),
        "hot value": np.concatenate([np.full(400, 7.25), rng.uniform(7, 8, 800)]),
        "narrow and far from zero": 2.0**40 + np.arange(1000),
        "neighbouring doubles": 1 + np.arange(300) * 2.0**-52,
        "all magnitudes": rng.choice([-1, 1], 500) * 10 ** rng.uniform(-320, 308, 500),
        "zeros": np.array([0.0, -0.0, 0.0, 1e-323, -5e-324, 0.0]),
        "constant": np.full(10, 0.1),
        None: np.array([4.0]),
    }


def assert_quantiles_match_numpy(spark):
    df = table(
        spark,
        "shape string, x double",
        [(name, x) for name, values in sample_distributions().items() for x in values],
    )
    actual = {
        row.shape: tuple(row)[2:]
        for row in column_quantiles(df, ["x"], PROBABILITIES, ["shape"]).collect()
    }
    for name, values in sample_distributions().items():
        expected = (len(values), *np.quantile(values, list(PROBABILITIES.values())))
        assert actual[name] == pytest.approx(
            expected, rel=1e-15 if name == "neighbouring doubles" else 1e-13, abs=0
        )


def test_known_quartiles(spark):
    df = create_double_df(spark, [1, 2, 3, 10, None, math.nan, math.inf])
    assert_rows_equal(
        column_quantiles(df, ["x"], QUARTILES), [("x", 4, 1.75, 2.5, 4.75)]
    )


def test_quantiles_match_numpy(spark):
    assert_quantiles_match_numpy(spark)


def test_quantiles_match_numpy_when_low_fan_out_forces_many_passes(spark, monkeypatch):
    monkeypatch.setattr(module, "FAN_OUT", 5)
    assert_quantiles_match_numpy(spark)


def test_quantiles_match_numpy_when_groups_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", 2)
    assert_quantiles_match_numpy(spark)


def test_all_missing_values_return_empty_result(spark):
    assert column_quantiles(
        create_double_df(spark, [None, math.nan]), ["x"], QUARTILES
    ).isEmpty()


def test_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(create_double_df(spark, [1]), ["x"], {"q": 25})


def test_group_median_skips_invalid_values_and_null_keys(spark):
    df = table(
        spark, "k int, x double", [(1, 2.0), (1, 5.0), (1, 0.0), (2, -1.0), (None, 9.0)]
    )
    assert_rows_equal(group_median(df, "x", ["k"], col("x") > 0), [(1, 2, 3.5)])


@pytest.mark.parametrize("hot_above, small_up_to", [(4, 100), (4, 0), (100, 100)])
def test_with_group_median_handles_large_and_small_groups(
    spark, monkeypatch, hot_above, small_up_to
):
    monkeypatch.setattr(workspace, "SMALL_TABLE_ROWS", small_up_to)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_above)
    groups = {
        "large": ([1.0, 2.0, 4.0, 9.0, 0.0, math.nan, None], 3.0),
        "large without donors": ([0.0] * 6, None),
        "small": ([1.0, 2.0, math.inf, -1.0], 1.5),
        "small without donors": ([None], None),
        None: ([5.0] * 9, None),
    }
    df = table(
        spark,
        "k string, x double",
        [(key, x) for key, (values, _) in groups.items() for x in values],
    )
    expected = [
        (key, x, median) for key, (values, median) in groups.items() for x in values
    ]
    assert_rows_equal(
        with_group_median(df, "x", ["k"], col("x") > 0, "median"), expected
    )


def test_quantiles_are_correct_under_concurrent_reads(spark):
    df = spark.range(4000, numPartitions=2).selectExpr("id div 2 AS pair", "id AS x")
    medians_df = column_quantiles(df, ["x"], {"median": 0.5}, ["pair"])

    def collect_mismatches():
        return medians_df.filter("NOT median <=> 2 * pair + 0.5").collect()

    assert not any(run_concurrently(spark, *[collect_mismatches] * 24))
