"""Test the pipeline from raw rows to reports on a small dataset with hand-calculated expected values."""

import math
import statistics
from collections import Counter

import pytest

from purser.queries import (
    charts,
    cleaning,
    features,
    inference,
    intake,
    studies,
    survival,
)
from purser.sources.store import StoredTable
from tests.made_up import passenger, write_tables
from tests.support import assert_rows_equal

COLUMNS = (
    "survived",
    "pclass",
    "full_name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "cabin",
    "embarked",
)

# Synthetic passengers with IDs 1 to 13. The `data` fixture writes passenger 4 three times.
PASSENGERS = [
    (1, 1, "Vale, Mrs. A", "female", 40.0, 1, 0, 80.0, "B1", "C"),
    (1, 1, "Vale, Mlle. B", "FEMALE", 20.0, 0, 0, 60.0, "B2", "c"),
    (1, 1, "Vale, Lady. C", "female", None, 0, 0, 0.0, None, "S"),
    (0, 1, "Vale, Col. D", "male", 70.0, 1, 0, 500.0, "C3", "S"),
    (1, 2, "Vale, Miss. E", "female", 18.0, 0, 1, 20.0, "", "S"),
    (0, 2, "Vale, Mr. F", "male", 36.0, 0, 1, 30.0, "", "S"),
    (0, 2, "Vale, Sir. G", "male", None, 0, 0, None, "", None),
    (1, 3, "Vale, Master. H", "male", 12.0, 1, 2, 8.0, "", "Q"),
    (0, 3, "Vale, Mr. I", "male", 22.0, 0, 0, 10.0, "", "C"),
    (0, 3, "Vale, Mr. J", "male", 26.0, 0, 0, 6.0, "", "C"),
    (0, 3, "Vale, Mr. K", "Male", 999.0, 0, 0, 0.0, "", "X"),
    (0, 3, "Vale, Mrs. L", "female", 32.0, 1, 2, 12.0, "", "C"),
    (1, 3, "Vale M", "female", math.nan, 0, 0, 14.0, "", ""),
]

SURVIVED = [row[0] for row in PASSENGERS]
FAMILY_SIZES = [2, 1, 1, 2, 2, 2, 1, 4, 1, 1, 1, 4, 1]
FARES_PER_PERSON = [40, 60, 0, 250, 10, 15, None, 2, 10, 6, 0, 3, 14]

# The median fares by class are 80, 25 and 10; the global median is 13.
AGES = {
    "grouped": [40, 20, 30, 70, 18, 36, 36, 12, 22, 26, 22, 32, 32],
    "simple": [40, 20, 29.5, 70, 18, 36, 29.5, 12, 22, 26, 999, 32, 29.5],
}
FARES = {
    "grouped": [80, 60, 80, 500, 20, 30, 25, 8, 10, 6, 10, 12, 14],
    "simple": [80, 60, 0, 500, 20, 30, 13, 8, 10, 6, 0, 12, 14],
}

# Q1/Q3 are 22/36 for age (both strategies), and 10/60 (grouped) or 8/30 (simple) for fare. There are no low outliers.
UPPER_AGE_FENCE = 57
UPPER_FARE_FENCES = {"grouped": 135, "simple": 63}

# Passenger IDs for which each indicator column is 1. Passenger 13 has no title.
EXPECTED_INDICATOR_IDS = {
    "is_alone": {2, 3, 7, 9, 10, 11, 13},
    "sex_male": {4, 6, 7, 8, 9, 10, 11},
    "embarked_q": {8},
    "pclass_2": {5, 6, 7},
    "pclass_3": {8, 9, 10, 11, 12, 13},
    "title_miss": {2, 5},
    "title_mr": {6, 9, 10, 11},
    "title_mrs": {1, 12},
    "title_nobleman": {7},
    "title_noblewoman": {3},
    "title_officer": {4},
    "age_group_teen": {5},
}
EXPECTED_INDICATOR_IDS_BY_STRATEGY = {
    "grouped": {
        "embarked_s": {3, 4, 5, 6},
        "age_group_youngadult": {2, 3, 9, 10, 11, 12, 13},
        "age_group_adult": {1, 6, 7},
        "age_group_senior": {4},
    },
    "simple": {
        "cabin_available": {1, 2, 4},
        "embarked_s": {3, 4, 5, 6, 7, 11, 13},
        "age_group_youngadult": {2, 3, 7, 9, 10, 12, 13},
        "age_group_adult": {1, 6},
        "age_group_senior": {4, 11},
    },
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [
        passenger(passenger_id, **dict(zip(COLUMNS, row)))
        for passenger_id, row in enumerate(PASSENGERS, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {"passenger_records": [*rows, rows[3], rows[3]]},
    )


def z_scores(values: list) -> list:
    non_null = [value for value in values if value is not None]
    return [
        (
            None
            if value is None
            else (value - statistics.mean(non_null)) / statistics.stdev(non_null)
        )
        for value in values
    ]


def test_survival_by_age_and_class(spark, data):
    common_rows = [
        ("YoungAdult", 1, 2, 2, 1.0, "100%"),
        ("Adult", 1, 1, 1, 1.0, "100%"),
        ("Senior", 1, 1, 0, 0.0, "0%"),
        ("Teen", 2, 1, 1, 1.0, "100%"),
        ("Child", 3, 1, 1, 1.0, "100%"),
    ]
    grouped_rows = [("Adult", 2, 2, 0, 0.0, "0%"), ("YoungAdult", 3, 5, 1, 0.2, "20%")]
    simple_rows = [
        (*group, 1, 0, 0.0, "0%")
        for group in (("YoungAdult", 2), ("Adult", 2), ("Senior", 3))
    ]
    simple_rows.append(("YoungAdult", 3, 4, 1, 0.25, "25%"))
    assert_rows_equal(
        survival.survival_by_age_class(spark, data), common_rows + grouped_rows
    )
    assert_rows_equal(
        survival.simple_survival_by_age_class(spark, data), common_rows + simple_rows
    )


def test_imputation_strategy_changes_age_group_of_two_male_passengers(spark, data):
    male_df = survival.survival_by_filling_strategy(spark, data).filter(
        "sex = 'male' AND pclass > 1 AND survival_rate = 0"
    )
    expected = [
        ("grouped", "Adult", 2, 2),
        ("grouped", "YoungAdult", 3, 3),
        ("simple", "YoungAdult", 2, 1),
    ]
    expected += [
        ("simple", "Adult", 2, 1),
        ("simple", "YoungAdult", 3, 2),
        ("simple", "Senior", 3, 1),
    ]
    assert_rows_equal(male_df.select("strategy", "age_group", "pclass", "n"), expected)


@pytest.mark.parametrize(
    "way, query",
    [("grouped", features.prepare_grouped), ("simple", features.prepare_simple)],
)
def test_all_prepared_feature_columns_match_expected_values(spark, data, way, query):
    ids = range(1, 14)
    numeric_features = {
        "age": AGES[way],
        "fare": FARES[way],
        "age_w": [min(age, UPPER_AGE_FENCE) for age in AGES[way]],
        "fare_w": [min(fare, UPPER_FARE_FENCES[way]) for fare in FARES[way]],
        "family_size": FAMILY_SIZES,
        "fare_per_person": FARES_PER_PERSON,
    }
    expected = {
        "passenger_id": list(ids),
        **{
            name: [row[COLUMNS.index(name)] for row in PASSENGERS]
            for name in ("survived", "sibsp", "parch")
        },
        **numeric_features,
        **{f"{name}_z": z_scores(values) for name, values in numeric_features.items()},
        "age_scaled": z_scores(AGES[way]),
        "fare_log": list(map(math.log1p, FARES[way])),
    }
    for name, flagged_ids in (
        EXPECTED_INDICATOR_IDS | EXPECTED_INDICATOR_IDS_BY_STRATEGY[way]
    ).items():
        expected[name] = [
            None if k == 13 and name.startswith("title") else int(k in flagged_ids)
            for k in ids
        ]
    prepared_df = query(spark, data)
    actual = dict(
        zip(prepared_df.columns, map(list, zip(*sorted(prepared_df.collect()))))
    )
    assert actual == {name: pytest.approx(values) for name, values in expected.items()}


def test_category_levels_scaled_preview_and_encoded_profile(spark, data):
    levels = [
        ("pclass", "1", 1, 4),
        ("pclass", "2", 2, 3),
        ("pclass", "3", 3, 6),
        ("sex", "female", 1, 6),
    ]
    levels += [
        ("sex", "male", 2, 7),
        ("embarked", "C", 1, 8),
        ("embarked", "Q", 2, 1),
        ("embarked", "S", 3, 4),
    ]
    assert_rows_equal(cleaning.cleaned_category_levels(spark, data), levels)

    preview_df = features.preview_scaled_features(spark, data).select(
        "passenger_id", "age_z", "fare_z"
    )
    assert_rows_equal(
        preview_df,
        list(zip(range(1, 7), z_scores(AGES["grouped"]), z_scores(FARES["grouped"]))),
    )

    columns_with_nulls = [
        "fare_per_person",
        "fare_per_person_z",
        *(name for name in EXPECTED_INDICATOR_IDS if name.startswith("title")),
    ]
    profile_df = features.profile_encoded_features(spark, data).filter("null_count > 0")
    assert_rows_equal(
        profile_df.select("column_name", "row_count", "null_count"),
        [(name, 13, 1) for name in columns_with_nulls],
    )


def test_box_plot_stats_and_outliers_after_simple_cleaning(spark, data):
    expected_stats = [
        ("fare", 13, 8.0, 13.0, 30.0, 0.0, 60.0, 2),
        ("fare_w", 13, 8.0, 13.0, 30.0, 0.0, 63.0, 0),
    ]
    expected_stats += [
        ("age", 13, 22.0, 29.5, 36.0, 12.0, 40.0, 2),
        ("age_w", 13, 22.0, 29.5, 36.0, 12.0, 57.0, 0),
    ]
    assert_rows_equal(
        charts.simple_winsorized_box_comparison(spark, data), expected_stats
    )
    # For non-survivors, Q1/Q3 are 27.75/53 for age and 8/21.5 for fare.
    expected_outliers = [
        ("age", 11, 0, 999.0, "high", 90.875),
        ("fare", 4, 0, 500.0, "high", 41.75),
    ]
    assert_rows_equal(charts.outcome_box_outliers(spark, data), expected_outliers)


def test_correlations(spark, data):
    matrix = inference.simple_feature_correlation_matrix(spark, data)
    # Two of the 3 passengers with a cabin survived, and four of the 10 without.
    cabin_corr_df = matrix.filter(
        "column_x = 'survived' AND column_y = 'cabin_available'"
    ).select("n", "r")
    assert_rows_equal(
        cabin_corr_df, [(13, (2 * 6 - 1 * 4) / math.sqrt(3 * 10 * 6 * 7))]
    )
    age_fare_corr_df = inference.grouped_pair_plot_correlations(spark, data).filter(
        "column_x = 'age' AND column_y = 'fare'"
    )
    assert_rows_equal(
        age_fare_corr_df.select("r"),
        [(statistics.correlation(AGES["grouped"], FARES["grouped"]),)],
    )


def test_densities_and_bins_reflect_cleaning_strategy(spark, data):
    density_df = charts.grouped_pair_plot_densities(spark, data).filter(
        "column_name = 'age' AND point = 0"
    )
    assert_rows_equal(
        density_df.select("x", "bandwidth"), [(12.0, 0.9 * 14 / 1.34 * 13**-0.2)]
    )
    density_df = charts.simple_outcome_densities(spark, data).filter(
        "column_name = 'age' AND survived = 0 AND point = 511"
    )
    assert_rows_equal(
        density_df.select("x", "bandwidth"), [(999.0, 0.9 * 25.25 / 1.34 * 7**-0.2)]
    )
    # `survived` values fall in the first and last bins. Fare bins have width 26 and are centred on 6, 32, 58, ...
    bin_counts = Counter(
        zip(
            [19 * outcome for outcome in SURVIVED],
            [3, 2, 3, 19, 1, 1, 1, 0, 0, 0, 0, 0, 0],
        )
    )
    bins_df = charts.grouped_pair_plot_bins(spark, data).filter(
        "column_x = 'survived' AND column_y = 'fare'"
    )
    assert_rows_equal(
        bins_df.select("x_bin", "y_bin", "n"),
        [(*cell, n) for cell, n in bin_counts.items()],
    )


def test_rank_sums(spark, data, empty_data, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def expected_row(
        name: str, w: float, corrected_diff: float, tie_term: int
    ) -> tuple:
        z = corrected_diff / math.sqrt(42 / 12 * (14 - tie_term / (13 * 12)))
        return name, 7, 6, w, w / 42, z, math.erfc(abs(z) / math.sqrt(2))

    # Three ages are tied at 29.5, and two fares at 0.
    assert_rows_equal(
        inference.rank_sum_tests(spark, data),
        [expected_row("age", 32.0, 10.5, 24), expected_row("fare", 17.5, -3, 6)],
    )
    expected_empty = [(name, 0, 0, 0.0, None, None, None) for name in ("age", "fare")]
    assert_rows_equal(inference.rank_sum_tests(spark, empty_data), expected_empty)


def test_rank_sum_z_and_p_value_are_null_when_all_values_are_tied(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"passenger_records": [passenger(k, survived=k % 3) for k in range(5)]},
    )
    expected = [(name, 2, 2, 2.0, 0.5, None, None) for name in ("age", "fare")]
    assert_rows_equal(inference.rank_sum_tests(spark, data_dir), expected)


def test_cleaning_strategy_comparison(spark, data, empty_data, tmp_path):
    assert (
        studies.run_cleaning_comparison(spark, empty_data, str(tmp_path)).count() == 28
    )
    rows = {
        row[:3]: row[3:]
        for row in studies.run_cleaning_comparison(spark, data, str(tmp_path)).collect()
    }
    age_fare_correlations = map(statistics.correlation, AGES.values(), FARES.values())
    expected = {
        ("survival_by_age_class", "YoungAdult", "3"): (5, 4, 0.2, 0.25),
        ("survival_by_age_class", "Senior", "3"): (0, 1, None, 0.0),
        ("pair_plot_correlations", "age", "fare"): (13, 13, *age_fare_correlations),
        ("pair_plot_bins", "survived", "fare"): (13, 13, 7, 7),
        ("pair_plot_densities", "fare", None): (
            13,
            13,
            *(0.9 * iqr / 1.34 * 13**-0.2 for iqr in (50, 22)),
        ),
        ("outcome_densities", "age", "0"): (
            7,
            7,
            *(0.9 * iqr / 1.34 * 7**-0.2 for iqr in (12, 25.25)),
        ),
    }
    assert {key: rows[key] for key in expected} == {
        key: pytest.approx(row) for key, row in expected.items()
    }
    assert len(rows) == 28 + 28 + 8 + 4 + 9
    assert (
        StoredTable(spark, f"{tmp_path}/simple/outcome_densities").read().count()
        == 4 * 512
    )


def test_extreme_fare_does_not_overflow_stddev_or_correlation(spark, tmp_path):
    """The other fares are negligible next to 1e160, so `fare` is effectively 1e160 times `survived` (1, 0, 0, 0)."""
    rows = [
        passenger(k, fare=fare, survived=int(k == 0))
        for k, fare in enumerate([1e160, 5.0, 6.0, 7.0])
    ]
    data_dir = write_tables(tmp_path, {"passenger_records": rows})
    fare_stats_df = features.scaled_feature_check(spark, data_dir).filter(
        "scaled_column = 'fare_z'"
    )
    assert_rows_equal(
        fare_stats_df.select("source_sd", "z_min", "z_max", "z_sd"),
        [(5e159, -0.5, 1.5, 1.0)],
    )
    matrix = inference.raw_correlation_matrix(spark, data_dir).filter(
        "column_x = 'fare' AND r IS NOT NULL"
    )
    assert_rows_equal(
        matrix.select("column_y", "r"),
        [("fare", 1.0), ("survived", 1.0), ("passenger_id", -math.sqrt(0.6))],
    )


def test_features(spark, data):
    ages, fares = AGES["grouped"], FARES["grouped"]
    expected = {
        "passenger_id": range(1, 14),
        "embarked": "CCSSSSCQCCCCC",
        "title": [
            *"Mrs Miss Noblewoman Officer Miss Mr Nobleman Master Mr Mr Mr Mrs".split(),
            None,
        ],
        "age_group": "Adult YoungAdult YoungAdult Senior Teen Adult Adult Child".split()
        + ["YoungAdult"] * 5,
        "family_size": FAMILY_SIZES,
        "fare_per_person": [
            None if fare is None else float(fare) for fare in FARES_PER_PERSON
        ],
        "fare_w": [float(min(fare, UPPER_FARE_FENCES["grouped"])) for fare in fares],
        "age_w": [float(min(age, UPPER_AGE_FENCE)) for age in ages],
        "fare_log": map(math.log1p, fares),
        "age_scaled": z_scores(ages),
    }
    assert_rows_equal(
        features.features_grouped(spark, data).select(*expected),
        zip(*expected.values()),
    )


def test_imputation_strategy_comparison(spark, data):
    raw_values = {
        "age": [40, 20, 70, 18, 36, 12, 22, 26, 999, 32],
        "fare": [80, 60, 0, 500, 20, 30, 8, 10, 6, 0, 12, 14],
    }
    cases = [("none", name, values, 0) for name, values in raw_values.items()]
    cases += [
        ("simple", "age", AGES["simple"], 3),
        ("simple", "fare", FARES["simple"], 1),
    ]
    cases += [
        ("grouped", "age", AGES["grouped"], 4),
        ("grouped", "fare", FARES["grouped"], 3),
    ]
    stat_funcs = statistics.mean, statistics.median, statistics.stdev
    expected = [
        (*key, len(values), num_imputed, *(float(f(values)) for f in stat_funcs))
        for *key, values, num_imputed in cases
    ]
    assert_rows_equal(cleaning.imputation_comparison(spark, data), expected)


def test_imputes_fare_from_shared_ticket(spark, data):
    fares = enumerate([80, 60, 17, 500, 20, 30, 17, 8, 10, 6, 17, 12, 14], 1)
    assert_rows_equal(
        cleaning.impute_fare_by_ticket(spark, data),
        [(n, "T1", 17.0, float(f), f == 17) for n, f in fares],
    )


def test_imputes_age_from_nearest_donor(spark, data):
    imputed_df = cleaning.impute_age_from_nearest_donor(spark, data).select(
        "passenger_id", "donor_id", "age"
    )
    assert_rows_equal(
        imputed_df.dropna(), [(3, 1, 40.0), (7, 6, 36.0), (11, 9, 22.0), (13, 12, 32.0)]
    )


@pytest.fixture(scope="module")
def two_lists(tmp_path_factory):
    """Write PASSENGERS as the training set, plus four synthetic holdout passengers and the holdout labels."""
    train_rows = [
        passenger(passenger_id, **dict(zip(COLUMNS, row)))
        for passenger_id, row in enumerate(PASSENGERS, 1)
    ]
    holdout_rows = [
        passenger(13, age=None, fare=0.0),
        passenger(20, pclass=1, age=80.0, fare=200.0),
        passenger(21, pclass=None, age=None, fare=None),
        *[passenger(22)] * 2,
    ]
    outcomes = [(13, 1), (13, 1), (20, 0), (20, 1), (21, None), (99, 1)]
    labels = [
        {"passenger_id": passenger_id, "survived": outcome}
        for passenger_id, outcome in outcomes
    ]
    tables = {
        "train_passengers": train_rows,
        "holdout_passengers": holdout_rows,
        "holdout_labels": labels,
    }
    return write_tables(tmp_path_factory.mktemp("two-lists"), tables)


def test_label_coverage(spark, two_lists):
    single_counts = dict.fromkeys(
        ["labelled", "conflicting", "also_in_training", "label_without_passenger"], 1
    )
    assert_rows_equal(
        intake.label_coverage_audit(spark, two_lists),
        {**single_counts, "unlabelled": 2, "label_repeated": 2}.items(),
    )


def test_holdout_preparation_uses_only_training_statistics(spark, two_lists):
    def expected_row(passenger_id, age, fare, *winsorized):
        scaling_inputs = zip((age, fare), (AGES["grouped"], FARES["grouped"]))
        return (
            passenger_id,
            age,
            fare,
            *winsorized,
            *(
                (x - statistics.mean(train)) / statistics.stdev(train)
                for x, train in scaling_inputs
            ),
        )

    rows = [
        (13, 22.0, 10.0, 22.0, 10.0),
        (20, 80.0, 200.0, 57.0, 135.0),
        (22, 30.0, 8.0, 30.0, 8.0),
    ]
    expected = [*(expected_row(*row) for row in rows), (21, *[None] * 6)]
    assert_rows_equal(
        features.prepare_holdout_from_training(spark, two_lists), expected
    )
