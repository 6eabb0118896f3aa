import math

import pytest
from pyspark.sql.functions import col, expr

from purser.functions import numeric, text
from purser.functions.sql import double_sql, finite_sql
from purser.plans import rules, traits
from purser.sources.schemas import PASSENGER_SCHEMA
from tests.made_up import passenger
from tests.support import evaluate_expression, table


def test_non_finite_values_become_null(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    for expression in (numeric.finite(col("x")), expr(finite_sql("x"))):
        assert evaluate_expression(spark, expression, "x double", values) == [
            1.5,
            None,
            None,
            None,
            None,
        ]


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
)
def test_double_literals_round_trip_exactly(spark, value):
    assert evaluate_expression(spark, expr(double_sql(value)), "x int", [0]) == [value]


def test_clamp_preserves_null(spark):
    assert evaluate_expression(
        spark, numeric.clamp(col("x"), -1, 7), "x int", [-5, 3, 100, None]
    ) == [-1, 3, 7, None]


def test_age_band_upper_bounds_are_inclusive(spark):
    ages = [-1.0, 12.0, 12.5, 18.0, 35.0, 60.0, 60.5, None, math.nan, math.inf]
    bands = [
        "Child",
        "Child",
        "Teen",
        "Teen",
        "YoungAdult",
        "Adult",
        "Senior",
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, traits.age_band(), "age double", ages) == bands


@pytest.mark.parametrize(
    "breaks, labels", [([2, 1], "abc"), ([1, 1], "abc"), ([1], "abc"), ([], "a")]
)
def test_cut_rejects_invalid_breaks_and_labels(spark, breaks, labels):
    with pytest.raises(ValueError, match="rising breaks"):
        numeric.cut(col("x"), breaks, labels)


def compute_traits(spark, columns: str, rows) -> list:
    """Compute derived columns for default passengers with `columns` overridden by each row, in input order."""
    passengers = [
        passenger(k, **dict(zip(columns.split(), row))) for k, row in enumerate(rows)
    ]
    return sorted(
        traits.with_derived_columns(
            table(spark, PASSENGER_SCHEMA, passengers)
        ).collect()
    )


def test_derived_family_columns(spark):
    rows = [
        (0, 0, 9.0),
        (1, 1, 9.0),
        (-3, 0, 9.0),
        (-1, 1, math.nan),
        (None, 0, 9.0),
        (2**31 - 1, 0, 2.0**31),
    ]
    actual = compute_traits(spark, "sibsp parch fare", rows)
    assert [row.family_size for row in actual] == [1, 3, -2, 1, None, None]
    assert [row.is_alone for row in actual] == [1, 0, 0, 1, None, 0]
    assert [row.fare_per_person for row in actual] == [9, 3, 9, None, None, 1]


def test_whitespace_only_cabin_counts_as_available(spark):
    assert [
        row.cabin_available
        for row in compute_traits(spark, "cabin", zip([None, "", " ", "B5"]))
    ] == [0, 0, 1, 1]


def test_format_percent_rounds_half_to_even(spark):
    label = numeric.format_percent(col("part"), col("whole"))
    rows = [(1, 8), (3, 8), (23, 40), (109, 200), (2, 3), (0, 0), (None, 4)]
    assert evaluate_expression(spark, label, "part long, whole long", rows) == [
        "12%",
        "38%",
        "58%",
        "54%",
        "67%",
        None,
        None,
    ]


def test_percentage_rounds_half_to_even(spark):
    percent = numeric.percentage(col("part"), col("whole"))
    assert evaluate_expression(
        spark, percent, "part long, whole long", [(1, 32), (3, 32), (107, 4000)]
    ) == [3.12, 9.38, 2.68]


def test_titles_are_extracted_and_grouped(spark):
    # All names are fictional.
    titles = {
        "Vale, the Countess. of Ash": "Noblewoman",
        "Vale, Mlle. Zora": "Miss",
        "Vale,  Dr \t. Orlo": "Officer",
        "Vale, dr. Orlo": "dr",
        "Vale, Jr, Col. Orlo": "Jr, Col",
        "Vale,  . Orlo": "",
        "Vale,Mr. Orlo": None,
        "none": None,
        None: None,
    }
    assert [
        row.title for row in compute_traits(spark, "full_name", zip(titles))
    ] == list(titles.values())


def test_replace_pattern_leaves_unmatched_names_unchanged(spark):
    title = text.replace_pattern(col("name"), rules.WHOLE_NAME_PATTERN, "$1")
    names = ["Vale, Jr, Col. A. B", "Va\nle, Mr. A\nB", "Vale, Mr. A, b", "none", None]
    assert evaluate_expression(spark, title, "name string", names) == [
        "Col",
        "Mr",
        "Mr",
        "none",
        None,
    ]


def test_domain_validation_and_sentinel_replacement(spark):
    code = text.normalize_case(col("x"), "upper")
    codes = ["c", " C", "na", "", None]
    assert evaluate_expression(
        spark, text.null_outside_domain(code, ["C", "S"]), "x string", codes
    ) == ["C", *[None] * 4]
    replaced = text.replace_sentinels(code, ["", "NA"], "S")
    assert evaluate_expression(spark, replaced, "x string", codes) == [
        "C",
        " C",
        "S",
        "S",
        None,
    ]


def test_translate_returns_null_for_unmapped_values(spark):
    label = text.translate(col("x"), {1: "1st", 2: "2nd"})
    assert evaluate_expression(spark, label, "x int", [2, 3, None]) == [
        "2nd",
        None,
        None,
    ]
    assert evaluate_expression(spark, text.translate(col("x"), {}), "x int", [1]) == [
        None
    ]
