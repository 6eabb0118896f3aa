"""Tests for logistic regression against closed-form solutions and an in-memory reference implementation."""

import csv
import itertools
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from purser.operators import elimination, logistic, odds
from purser.operators.encoding import discover_levels
from purser.operators.logistic import fit_logistic_regression
from purser.operators.odds import odds_ratios
from purser.queries import inference
from purser.queries.inputs_sql import TITLE, normalize_sql
from purser.workspace import FETCHED_ROWS_SETTING, create_local_df
from tests.support import assert_rows_equal, run_duckdb, table

CHI_SQUARE_CRITICAL_95 = 3.841459


def cells(spark, counts: dict, schema: str = "x int, y int"):
    return table(spark, schema, [row for row, n in counts.items() for _ in range(n)])


def predict_probabilities(spark, model, schema: str, values: list) -> list:
    scored = model.with_probability(
        create_local_df(spark, [(value,) for value in values], schema)
    )
    return [row.probability for row in scored.collect()]


@pytest.fixture(scope="module")
def two_by_two(spark):
    counts = {
        (0, 0): 30,
        (0, 1): 10,
        (1, 0): 15,
        (1, 1): 25,
        (None, 1): 3,
        (1, None): 3,
        (1, 2): 3,
    }
    return fit_logistic_regression(cells(spark, counts), "y", ["x"])


def test_single_binary_predictor_matches_closed_form(two_by_two):
    terms = {
        "intercept": (-math.log(3), 1 / 30 + 1 / 10),
        "x": (math.log(5), 1 / 30 + 1 / 10 + 1 / 15 + 1 / 25),
    }
    expected = [
        (name, coef, var**0.5, coef / var**0.5, 80, 97.911871, True)
        for name, (coef, var) in terms.items()
    ]
    assert_rows_equal(two_by_two.summary(), expected, tolerance=1e-7)


def test_confidence_intervals_match_known_values(two_by_two):
    slope = (
        odds_ratios(two_by_two)
        .where("term = 'x'")
        .drop("term", "std_error", "z", "p_value")
    )
    assert_rows_equal(
        slope, [(5.0, 1.964829, 13.553762, 1.914115, 13.060864)], tolerance=1e-6
    )


@pytest.mark.parametrize("tolerated_error", [elimination.TOLERATED_ERROR, 0])
def test_profile_bounds_match_when_computed_by_level_or_in_batches(
    two_by_two, monkeypatch, tolerated_error
):
    expected = odds_ratios(two_by_two).collect()
    monkeypatch.setattr(elimination, "TOLERATED_ERROR", tolerated_error)
    monkeypatch.setattr(odds, "NUMBERS_PER_PASS", 12)
    assert_rows_equal(odds_ratios(two_by_two), expected)


def test_unconverged_profile_bounds_are_null_and_logged(
    two_by_two, monkeypatch, caplog
):
    monkeypatch.setattr(odds, "MAX_PASSES", 1)
    for row in odds_ratios(two_by_two).collect():
        assert (row.ci_low, row.ci_high) == (
            None,
            None,
        ) and row.wald_low < row.odds_ratio
    assert "profile bounds not found: intercept (lower)" in caplog.text


def test_collinear_terms_are_dropped_and_logged(spark, two_by_two, caplog):
    df = cells(spark, {(0, 0): 30, (0, 1): 10, (1, 0): 15, (1, 1): 25})
    df = df.selectExpr(
        "*", "0.1 AS constant", "7 - 0.3 * x AS copy", "if(x = 1, 'b', 'a') AS g"
    )
    model = fit_logistic_regression(
        df, "y", ["constant", "x", "copy", "g"], {"g": None}
    )
    estimates = {row.term: row.estimate for row in model.summary().collect()}
    assert list(estimates) == ["intercept", "constant", "x", "copy", "g=b"]
    assert_rows_equal(model.summary().dropna(), two_by_two.summary())
    assert "earlier terms determine them: constant, copy, g=b" in caplog.text
    assert (
        tuple(odds_ratios(model, profile=False).where("term = 'copy'").first())[1:]
        == (None,) * 8
    )


def test_last_level_is_collinear_when_baseline_is_absent(spark):
    df = cells(
        spark, {("b", 0): 2, ("b", 1): 1, ("c", 0): 1, ("c", 1): 1}, "g string, y int"
    )
    model = fit_logistic_regression(df, "y", ["g"], {"g": "a"})
    assert_rows_equal(
        model.summary().select("term", "estimate"),
        [("intercept", 0.0), ("g=b", -math.log(2)), ("g=c", None)],
    )
    actual = predict_probabilities(
        spark, model, "g string", ["b", "c", "a", "unseen", None]
    )
    assert actual == pytest.approx([1 / 3, 1 / 2, None, None, None])


@pytest.mark.parametrize(
    "counts",
    [
        {(1, 0): 5, (2, 0): 5, (3, 1): 5, (4, 1): 5},
        {(0, 0): 50, (0, 1): 50, (1, 1): 1},
        {(0, 1): 3, (1, 0): 500, (1, 1): 400},
        {(1, 1): 4, (2, 1): 4},
    ],
)
def test_separation_is_reported_as_not_converged(spark, counts, caplog):
    model = fit_logistic_regression(cells(spark, counts), "y", ["x"])
    assert not model.converged and "no finite maximum" in caplog.text
    assert all(
        0 <= prob <= 1
        for prob in predict_probabilities(spark, model, "x int", [-999, 0, 1, 999])
    )
    assert (
        odds_ratios(model).where("ci_low IS NOT NULL OR ci_high IS NOT NULL").isEmpty()
    )


@pytest.mark.parametrize("size", [2 * 10**8, 2 * 10**10, 2 * 10**12])
@pytest.mark.parametrize("baseline_outcomes", [(1,), (0, 1)])
def test_convergence_status_is_correct_for_rare_baseline_in_large_dataset(
    spark, size, baseline_outcomes
):
    common_cells = itertools.product("bcd", "mn", (0, 1, 2), (0, 1))
    rows = [
        (*cell, size * (1 + index % 5) // 106)
        for index, cell in enumerate(common_cells)
    ]
    rows += [
        (g, h, 1, y, 1) for g, h in (("a", "m"), ("b", "l")) for y in baseline_outcomes
    ]
    df = table(spark, "g string, h string, x int, y int, n long", rows)
    model = fit_logistic_regression(
        df, "y", ["h", "x", "g"], {"g": "a", "h": "l"}, weight="n"
    )
    assert model.converged == (len(baseline_outcomes) == 2)
    assert list(model.estimates()) == list(
        model.terms
    ) and model.design.n == pytest.approx(size)
    if model.converged:
        std_errors = {
            term.name: std_error for term, (_, std_error) in model.estimates().items()
        }
        assert [std_errors["g=c"], std_errors["h=n"]] == pytest.approx(
            [math.sqrt(2)] * 2
        )


def test_reaching_max_passes_is_not_reported_as_separation(spark, monkeypatch, caplog):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    model = fit_logistic_regression(
        cells(spark, {(0, 0): 30, (0, 1): 10, (1, 0): 15, (1, 1): 25}), "y", ["x"]
    )
    assert model.ending is logistic.ConvergenceStatus.OUT_OF_PASSES
    assert "ran out of passes" in caplog.text and "no finite maximum" not in caplog.text


def test_fits_and_scores_high_cardinality_factor(spark):
    rows = [
        (f"t{k:04d}", x, y, (1 + k % 7) * 2**x if y else 3)
        for k in range(4500)
        for x in (0, 1)
        for y in (0, 1)
    ]
    df = table(spark, "g string, x int, y int, n long", rows)
    model = fit_logistic_regression(df, "y", ["x", "g"], {"g": None}, weight="n")
    levels = [(f"g=t{k:04d}", math.log(1 + k % 7), True) for k in range(1, 4500)]
    expected = [("intercept", -math.log(3), True), ("x", math.log(2), True), *levels]
    assert_rows_equal(
        model.summary().select("term", "estimate", "converged"),
        expected,
        tolerance=1e-7,
    )
    scored = model.with_probability(df.where("y = 1")).selectExpr(
        "max(abs(probability - n / (n + 3)))"
    )
    assert scored.first()[0] < 1e-7


def test_levels_over_collect_limit_raise_instead_of_truncating(spark, settings):
    df = table(spark, "g int, y int", [(k, k % 2) for k in range(6)])
    settings({FETCHED_ROWS_SETTING: "6"})
    assert discover_levels(df, ["g"]) == {"g": list("012345")}
    settings({FETCHED_ROWS_SETTING: "5"})
    with pytest.raises(ValueError, match="levels of g take over 5 rows"):
        discover_levels(df, ["g"])
    with pytest.raises(ValueError, match="levels of the model take over 5 rows"):
        fit_logistic_regression(df, "y", ["g"], {"g": None})


def fit_reference_model(
    matrix: np.ndarray, outcomes: np.ndarray, offset: np.ndarray | float = 0.0
) -> tuple:
    """Fit in memory with damped Newton steps and return the coefficients, standard errors and deviance."""

    def deviance(beta: np.ndarray) -> float:
        return 2 * np.logaddexp(0, (1 - 2 * outcomes) * (matrix @ beta + offset)).sum()

    coefficients = np.zeros(matrix.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -(matrix @ coefficients + offset)))
        covariance = np.linalg.inv(matrix.T * (probs * (1 - probs)) @ matrix)
        step = covariance @ (matrix.T @ (outcomes - probs))
        if np.abs(matrix @ step).max() < 1e-7:
            break
        step /= max(1, np.abs(step).max())
        while deviance(coefficients + step) > deviance(coefficients) + 1e-9:
            step /= 2
        coefficients += step
    return coefficients, np.sqrt(np.diag(covariance)), deviance(coefficients)


def assert_profile_bounds(ratios, matrix: np.ndarray, outcomes: np.ndarray):
    min_deviance = fit_reference_model(matrix, outcomes)[2]
    for index, row in enumerate(ratios):
        assert row.ci_low < row.odds_ratio < row.ci_high
        for bound in (row.ci_low, row.ci_high):
            refit = fit_reference_model(
                np.delete(matrix, index, axis=1),
                outcomes,
                math.log(bound) * matrix[:, index],
            )
            assert refit[2] - min_deviance == pytest.approx(
                CHI_SQUARE_CRITICAL_95, abs=1e-5
            )


@pytest.mark.parametrize(
    "counts",
    [
        {(1, 0): 9, (2, 0): 9, (3, 1): 1, (4, 0): 1, (5, 1): 9, (6, 1): 9},
        {(0, 0): 999, (0, 1): 1, (1, 0): 1, (1, 1): 999},
        {(0, 0): 30, (0, 1): 10, (1, 0): 15, (1, 1): 25, (1_000_000, 1): 1},
        {(0, 0): 30, (0, 1): 20, (1, 0): 25, (1, 1): 25, (1_000_000, 1): 1},
        {(0, 0): 30, (0, 1): 20, (1, 0): 25, (1, 1): 25, (1_000_000, 0): 1},
    ],
)
def test_converges_with_near_separation_and_outliers(spark, counts):
    df = cells(spark, counts)
    x, y = np.array(df.collect(), dtype=float).T
    model = fit_logistic_regression(df, "y", ["x"])
    assert model.converged
    assert_profile_bounds(
        odds_ratios(model).collect(), np.column_stack([np.ones(len(x)), x]), y
    )


def test_last_of_collinear_terms_is_dropped(spark):
    counts = {
        (g, y): 3 + k * (y + 1) % 4 for k, g in enumerate("abcde") for y in (0, 1)
    }
    df = cells(spark, counts, "g string, y int")
    df = df.selectExpr(
        "*", "if(g IN ('b', 'd'), 'q', 'p') AS h", "5 * int(g = 'c') AS x"
    )
    model = fit_logistic_regression(df, "y", ["h", "x", "g"], {"g": "a", "h": "p"})
    rows = df.toPandas()
    matrix = np.column_stack(
        [np.ones(len(rows)), rows.h == "q", rows.x, rows.g == "b", rows.g == "e"]
    )
    expected = zip(
        ["intercept", "h=q", "x", "g=b", "g=e"],
        *fit_reference_model(matrix, rows.y.to_numpy())[:2],
    )
    assert_rows_equal(
        model.summary().select("term", "estimate", "std_error").dropna(),
        expected,
        tolerance=1e-6,
    )
    assert_profile_bounds(
        odds_ratios(model).dropna().collect(), matrix, rows.y.to_numpy()
    )


def test_profile_bound_pass_count_does_not_scale_with_cardinality(spark, monkeypatch):
    passes = []
    original = elimination.ByLevel.likelihoods
    monkeypatch.setattr(
        elimination.ByLevel,
        "likelihoods",
        lambda *args: passes.append(n_levels) or original(*args),
    )
    monkeypatch.setattr(elimination, "PART_ROWS", 400)
    monkeypatch.setattr(odds, "NUMBERS_PER_PASS", 100)
    monkeypatch.setattr(odds, "sum_blocks", None)
    for n_levels in (10, 300):
        rng = np.random.default_rng(n_levels)
        rows = pd.DataFrame(
            {
                "g": np.append(np.arange(6000) % n_levels, [5] * 3000),
                "x": rng.normal(size=9000),
            }
        )
        rows["h"] = rng.choice(["p", "q"], 9000)
        rows["y"] = (
            rng.logistic(size=9000) < rows.x + rows.g % 3 / 2 - (rows.h == "q")
        ).astype(int)
        df = table(
            spark, "g int, x double, h string, y int", rows.itertuples(index=False)
        )
        ratios = odds_ratios(
            fit_logistic_regression(df, "y", ["x", "h", "g"], {"g": "0", "h": "p"})
        ).collect()
        assert all(row.ci_low < row.odds_ratio < row.ci_high for row in ratios)
        indicators = [rows.g == int(row.term[2:]) for row in ratios[3:]]
        matrix = np.column_stack([np.ones(9000), rows.x, rows.h == "q", *indicators])
        assert_profile_bounds(
            ratios if n_levels == 10 else ratios[:4], matrix, rows.y.to_numpy()
        )
    assert passes.count(300) <= passes.count(10) + 3 < 9


@pytest.mark.parametrize("width", [0, 3])
def test_rows_are_evaluated_exactly_only_for_large_coefficient_shifts(
    monkeypatch, width
):
    rng = np.random.default_rng(width)
    row_terms = elimination.row_terms
    eval_counts = []
    rows = np.column_stack(
        [
            rng.choice([-1, 1], 500),
            rng.integers(1, 4, 500),
            rng.lognormal(size=(500, width)),
        ]
    )
    shifts = rng.normal(size=(600, 1 + width)) * np.logspace(-8, 0, 600)[:, None]
    best_slopes = rng.normal(size=width) / 4
    fixed = np.zeros((600, 1), int)
    variance = row_terms(rows[:, 0], rows[:, 1], 1 + rows[:, 2:] @ best_slopes)[2].sum()
    shifted = 1 + shifts[:, :1], best_slopes + shifts[:, 1:]
    trials = elimination._TrialBatch(
        fixed, *shifted, np.ones(1), np.zeros((1, width)), best_slopes, variance
    )
    monkeypatch.setattr(
        elimination,
        "row_terms",
        lambda *args: eval_counts.append(args[2].size) or row_terms(*args),
    )
    approximate = elimination._part_sums(trials, 0, True, rows)
    tolerance = elimination.EXPANSION_ERROR
    assert sum(eval_counts) < len(rows) * len(shifts) / 2
    monkeypatch.setattr(elimination, "EXPANSION_ERROR", 0)
    exact = elimination._part_sums(trials, 0, True, rows)
    assert np.abs(approximate - exact)[:, 0].max() < tolerance
    assert approximate == pytest.approx(exact, rel=1e-4, abs=1e-4)


def predictors(data_dir: str, table_name: str, fares_from: str) -> pd.DataFrame:
    sql = f"""
        SELECT * REPLACE (coalesce(age, 29.5) AS age,
                          coalesce(fare, (SELECT median(fare) FROM ({normalize_sql(fares_from)}))) AS fare),
               (sibsp::BIGINT + parch = 0)::INT AS is_alone, {TITLE} AS title
        FROM ({normalize_sql(table_name)})
    """
    return (
        run_duckdb(data_dir, sql)
        .df()
        .dropna(subset=["sex", "pclass", "age", "fare", "is_alone", "title"])
    )


def design(rows: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    def indicators(name: str, baseline: str) -> dict:
        return {
            f"{name}={level}": rows[name] == level
            for level in sorted(set(training[name]) - {baseline})
        }

    numeric = {name: rows[name] for name in ("pclass", "age", "fare", "is_alone")}
    return pd.DataFrame(
        {
            "intercept": 1,
            **indicators("sex", "female"),
            **numeric,
            **indicators("title", "Master"),
        }
    )


def load_training_data(data_dir: str, table_name: str) -> tuple:
    rows = predictors(data_dir, table_name, table_name).query("survived in (0, 1)")
    return rows, design(rows, rows).to_numpy(float), rows.survived.to_numpy(float)


def test_survival_model(spark, typical_data):
    rows, matrix, outcomes = load_training_data(typical_data, "passenger_records")
    estimates, std_errors, deviance = fit_reference_model(matrix, outcomes)
    terms = zip(design(rows, rows), estimates, std_errors, estimates / std_errors)
    expected = [(*term, len(rows), deviance, True) for term in terms]
    actual = inference.fit_survival_model(spark, typical_data).collect()
    assert [row.term for row in actual] == [term[0] for term in expected]
    assert_rows_equal(actual, expected, tolerance=1e-6)


def test_survival_odds_ratios(spark, small_data):
    _, matrix, outcomes = load_training_data(small_data, "passenger_records")
    ratios = inference.survival_odds_ratios(spark, small_data).collect()
    assert_profile_bounds(ratios, matrix, outcomes)
    for row, estimate, std_error in zip(
        ratios, *fit_reference_model(matrix, outcomes)[:2], strict=True
    ):
        wald = [math.exp(estimate + sign * 1.959964 * std_error) for sign in (0, -1, 1)]
        assert [row.odds_ratio, row.wald_low, row.wald_high] == pytest.approx(wald)
        assert row.p_value == pytest.approx(math.erfc(abs(row.z) / math.sqrt(2)))


def test_holdout_scoring_csv_export_and_evaluation(spark, typical_data, tmp_path):
    training, matrix, outcomes = load_training_data(typical_data, "train_passengers")
    holdout = predictors(
        typical_data, "holdout_passengers", fares_from="train_passengers"
    )
    holdout = holdout[
        holdout.sex.isin(training.sex) & holdout.title.isin(training.title)
    ].set_index("passenger_id")
    probs = 1 / (
        1
        + np.exp(
            -design(holdout, training).astype(float)
            @ fit_reference_model(matrix, outcomes)[0]
        )
    )

    ids = run_duckdb(
        typical_data, "SELECT DISTINCT passenger_id FROM holdout_passengers"
    ).fetchall()
    expected = [
        (k, probs[k], int(probs[k] >= 0.5)) if k in probs else (k, None, None)
        for (k,) in ids
    ]
    assert_rows_equal(
        inference.score_holdout_passengers(spark, typical_data, str(tmp_path)),
        expected,
        tolerance=1e-6,
    )
    csv_rows = [
        row
        for path in Path(tmp_path).rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    csv_predictions = [(int(row["PassengerId"]), row["Survived"]) for row in csv_rows]
    assert_rows_equal(
        csv_predictions,
        [(k, "NA" if label is None else str(label)) for k, _, label in expected],
    )

    labels_sql = "SELECT passenger_id, min(survived) AS y FROM holdout_labels GROUP BY 1 HAVING count(DISTINCT survived) = 1"
    labelled = holdout.assign(chance=probs).join(
        run_duckdb(typical_data, labels_sql).df().set_index("passenger_id"), how="inner"
    )
    y_true, expected_metrics = labelled.y == 1, []
    for name, y_pred in {
        "model": labelled.chance >= 0.5,
        "sex_rule": labelled.sex == "female",
    }.items():
        metrics = (
            (y_pred == y_true).mean(),
            y_true[y_pred].mean(),
            y_pred[y_true].mean(),
        )
        expected_metrics.append((name, len(y_true), int(y_true.sum()), *metrics))
    assert_rows_equal(
        inference.evaluate_holdout_model(spark, typical_data), expected_metrics
    )
    assert expected_metrics[0][3] > max(y_true.mean(), 1 - y_true.mean())


def test_rows_with_unseen_levels_or_null_predictors_are_not_scored(spark, awkward_data):
    training = load_training_data(awkward_data, "train_passengers")[0]
    holdout = predictors(
        awkward_data, "holdout_passengers", fares_from="train_passengers"
    )
    scorable = holdout[
        holdout.sex.isin(training.sex) & holdout.title.isin(training.title)
    ]
    scored = inference.score_holdout_passengers(spark, awkward_data).where(
        "probability BETWEEN 0 AND 1"
    )
    assert {row.passenger_id for row in scored.collect()} == set(scorable.passenger_id)


def test_model_queries_handle_empty_input(spark, empty_data):
    terms = ("intercept", "pclass", "age", "fare", "is_alone")
    assert_rows_equal(
        inference.fit_survival_model(spark, empty_data),
        [(name, *[None] * 3, 0, 0.0, False) for name in terms],
    )
    assert_rows_equal(
        inference.survival_odds_ratios(spark, empty_data),
        [(name, *[None] * 8) for name in terms],
    )
    empty_metrics = [(name, 0, 0, None, None, None) for name in ("model", "sex_rule")]
    assert_rows_equal(
        inference.evaluate_holdout_model(spark, empty_data), empty_metrics
    )
