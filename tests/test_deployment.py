"""Tests for saved models, feature vectors and cross-validation, checked against an in-memory reference fit."""

import math
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector

from purser.operators import logistic
from purser.operators.design import FoldSpec
from purser.operators.scorecard import RESULT_COLUMNS, Scorecard, feature_vector
from purser.operators.validation import (
    roc_auc,
    calibration,
    calibration_scores,
    cross_fit,
    roc_curves,
)
from purser.plans import deployment
from purser.queries import inference
from purser.sources.schemas import UPDATE_SCHEMA, SchemaError
from purser.sources.store import StoredTable
from purser.streaming.feeds import append_to_table, read_file_stream
from tests.support import assert_rows_equal, run_duckdb, table
from tests.test_model import (
    cells,
    design,
    load_training_data,
    predictors,
    fit_reference_model,
)

NEW_SESSION_SCRIPT = """
import sys
from purser.plans.deployment import score_with_saved_fit
from purser.session import build_session

records, fit, output = sys.argv[1:]
spark = build_session(settings={"spark.master": "local[2]"})
score_with_saved_fit(spark.read.parquet(records), fit).select("passenger_id", "probability").write.parquet(output)
"""


def reference_probabilities(rows: pd.DataFrame, training: pd.DataFrame) -> pd.Series:
    scorable = rows[rows.sex.isin(training.sex) & rows.title.isin(training.title)]
    coefficients = fit_reference_model(
        design(training, training).to_numpy(float), training.survived.to_numpy(float)
    )[0]
    # A row-wise sum gives identical rows identical probabilities, which a matrix product does not guarantee.
    return 1 / (
        1
        + np.exp(-(design(scorable, training).astype(float) * coefficients).sum(axis=1))
    )


@pytest.fixture(scope="module")
def small_model(spark):
    counts = {
        (g, x, y): 1 + y * (k + 1) * 2**x - y
        for k, g in enumerate("abc")
        for x in (0, 1)
        for y in (0, 1)
    }
    df = cells(spark, counts, "g string, x int, y int").selectExpr(
        "*", "2 * x AS twice"
    )
    return logistic.fit_logistic_regression(df, "y", ["g", "x", "twice"], {"g": "b"})


def test_saved_model_encoding_and_scores_match_hand_computed_values(
    spark, small_model, tmp_path
):
    small_model.scorecard({"x": 1.0}).save(str(tmp_path))
    rows = [("a", 0.0, 0), ("b", 2.0, 7), ("c", math.nan, 0), ("b", -0.0, 0)]
    rows += [("new", 1.0, 0), ("new", 1.0, None), (None, 1.0, 0)]
    df = table(
        spark, "g string, x double, twice int, status int", [(*row, 0) for row in rows]
    )
    scored = Scorecard.load(spark, str(tmp_path)).score(df)
    assert scored.columns == ["g", "x", "twice", *RESULT_COLUMNS]
    expected_results = [
        ("scored", 4, [0], [1.0], 1 / 2),
        ("scored", 4, [2, 3], [2.0, 7.0], 8 / 9),
        ("scored", 4, [1, 2], [1.0, 1.0], 6 / 7),
        ("scored", 4, [], [], 2 / 3),
        *(
            (status, 4, None, None, None)
            for status in ("unseen", "incomplete", "incomplete")
        ),
    ]
    assert_rows_equal(
        scored, [row + result for row, result in zip(rows, expected_results)]
    )
    vectors = dict(scored.select("g", feature_vector()).collect())
    assert (vectors["c"], vectors["new"]) == (SparseVector(4, {1: 1.0, 2: 1.0}), None)


def test_load_defaults_to_latest_model_and_rejects_invalid_or_missing_tables(
    spark, small_model, tmp_path
):
    small_model.scorecard().save(f"{tmp_path}/fit")
    logistic.fit_logistic_regression(
        cells(spark, {(0, 0): 2, (1, 1): 2}), "y", ["x"]
    ).scorecard().save(f"{tmp_path}/fit")
    assert [
        Scorecard.load(spark, f"{tmp_path}/fit", version).converged
        for version in (None, 1)
    ] == [False, True]
    StoredTable(spark, f"{tmp_path}/other").write(spark.range(1))
    with pytest.raises(SchemaError, match="role is missing"):
        Scorecard.load(spark, f"{tmp_path}/other")
    with pytest.raises(FileNotFoundError):
        Scorecard.load(spark, f"{tmp_path}/nothing")


def test_scoring_falls_back_to_join_when_levels_are_too_many_to_broadcast(
    spark, small_model
):
    level_exprs = (
        "'level'",
        "1",
        "'g'",
        "string(id)",
        "int(id + 4)",
        "id / 1e4",
        "NULL",
        "9L",
        "true",
    )
    extra_levels = spark.range(20_000).selectExpr(*level_exprs)
    scorecard = Scorecard(small_model.scorecard().table.union(extra_levels))
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS g", "0 AS x", "0 AS twice"
    )
    errors = scorecard.score(df).selectExpr(
        "count(probability)", "max(abs(probability - 1 / (1 + exp(-g / 1e4) / 2)))"
    )
    assert_rows_equal(errors, [(3000, 0.0)])


@pytest.mark.parametrize("data", ["typical_data", "awkward_data"])
def test_feed_vectors_and_probabilities_match_reference_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training = load_training_data(data_dir, "train_passengers")[0]
    complete = predictors(
        data_dir, "passenger_updates", fares_from="train_passengers"
    ).set_index("update_id")
    scorable = complete[
        complete.sex.isin(training.sex) & complete.title.isin(training.title)
    ]
    design_matrix = design(scorable, training).astype(float)
    actual = inference.deploy_survival_model(spark, data_dir).collect()
    messages = run_duckdb(
        data_dir, "SELECT DISTINCT update_id, passenger_id FROM passenger_updates"
    )
    assert_rows_equal([row[:2] for row in actual], messages.fetchall())
    for update_id, _, status, feature_count, indices, values, probability in actual:
        assert feature_count == design_matrix.shape[1] - 1
        if update_id in design_matrix.index:
            dense = design_matrix.loc[update_id].to_numpy()[1:]
            assert (status, indices, values) == (
                "scored",
                np.flatnonzero(dense).tolist(),
                dense[dense != 0].tolist(),
            )
            assert 0 <= probability <= 1
        else:
            assert status == ("unseen" if update_id in complete.index else "incomplete")
            assert indices is values is probability is None
    if data == "typical_data":
        scored = [
            (row.update_id, row.probability) for row in actual if row.status == "scored"
        ]
        assert_rows_equal(
            scored, reference_probabilities(complete, training).items(), tolerance=1e-6
        )


def test_new_session_and_stream_reproduce_scores_without_training_data(
    spark, small_data, tmp_path
):
    deployed = inference.deploy_survival_model(spark, small_data, f"{tmp_path}/first")
    model_path = str(shutil.copytree(tmp_path / "first" / "fit", tmp_path / "shipped"))
    records_path = shutil.copy(f"{small_data}/holdout_passengers.parquet", tmp_path)
    command = [
        sys.executable,
        "-c",
        NEW_SESSION_SCRIPT,
        records_path,
        model_path,
        f"{tmp_path}/later",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    expected = inference.score_holdout_passengers(spark, small_data).drop("predicted")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/later").distinct(), expected)

    stream = deployment.score_with_saved_fit(
        read_file_stream(
            spark, f"{small_data}/passenger_updates.parquet", UPDATE_SCHEMA
        ),
        model_path,
    )
    assert_rows_equal(
        append_to_table(stream.select(*deployed.columns), f"{tmp_path}/stream")
        .result()
        .distinct(),
        deployed,
    )


def test_roc_and_calibration_match_hand_computed_values(spark):
    predictions = [
        (1.0, 1),
        (0.9, 0),
        (0.5, 1),
        (0.5, 1),
        (0.5, 0),
        (0.0, 0),
        (None, 1),
        (0.5, None),
        (0.5, 2),
    ]
    df = table(
        spark,
        "k int, probability double, y int",
        [*((0, *row) for row in predictions), (1, 0.25, 1)],
    )
    curves = roc_curves(df, "y", ["k"])
    points = [
        (0, 1.0, 1 / 3, 0.0),
        (0, 0.9, 1 / 3, 1 / 3),
        (0, 0.5, 1.0, 2 / 3),
        (0, 0.0, 1.0, 1.0),
    ]
    points.append((1, 0.25, 1.0, None))
    assert_rows_equal(
        curves.select("k", "threshold", "true_positive_rate", "false_positive_rate"),
        points,
    )
    assert_rows_equal(roc_auc(curves, ["k"]), [(0, 6 / 9), (1, None)])
    bins = calibration(df, "y", ["k"]).where("k = 0")
    expected = [(0, 1, 0.0, 0.0), (5, 3, 0.5, 2 / 3), (9, 2, 0.95, 0.5)]
    assert_rows_equal(bins.select("bin", "n", "mean_probability", "rate"), expected)
    assert_rows_equal(
        calibration_scores(bins, ["k"]), [(0, 6, 3, (0.81 + 0.75) / 6, (0.5 + 0.9) / 6)]
    )


def test_each_fold_matches_reference_model_fit_on_remaining_folds(
    spark, typical_data, tmp_path
):
    report = inference.cross_validate_survival_model(spark, typical_data, str(tmp_path))
    table_names = "predictions", "roc", "calibration"
    outputs = {
        name: StoredTable(spark, f"{tmp_path}/{name}").read().toPandas()
        for name in table_names
    }
    expected = []
    for fold in range(5):
        in_fold = f"(passenger_id % 5 + 5) % 5 = {fold}"
        test_sql, train_sql = (
            f"(FROM passenger_records WHERE {predicate})"
            for predicate in (in_fold, f"NOT {in_fold}")
        )
        rows = predictors(typical_data, test_sql, fares_from=train_sql).set_index(
            "passenger_id"
        )
        rows["chance"] = reference_probabilities(
            rows, load_training_data(typical_data, train_sql)[0]
        )
        predictions, curve, bins = (pdf[pdf.fold == fold] for pdf in outputs.values())
        predicted = predictions.set_index("passenger_id").probability
        assert_rows_equal(
            predicted.dropna().items(), rows.chance.dropna().items(), tolerance=1e-6
        )

        labeled = (
            rows.dropna(subset="chance")
            .query("survived in (0, 1)")
            .astype({"survived": float})
        )
        positives, negatives = (
            labeled.chance[labeled.survived == outcome].to_numpy() for outcome in (1, 0)
        )
        errors = labeled.chance - labeled.survived
        auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        bin_errors = errors.groupby((labeled.chance * 10).astype(int)).sum().abs()
        fold_size = len(
            run_duckdb(typical_data, f"SELECT DISTINCT passenger_id FROM {test_sql}")
        )
        metrics = map(float, (auc, (errors**2).mean(), bin_errors.sum() / len(labeled)))
        expected.append(
            (
                fold,
                len(labeled),
                fold_size - len(labeled),
                len(positives),
                *metrics,
                True,
            )
        )
        assert (len(curve), len(bins), len(predictions)) == (
            labeled.chance.nunique(),
            len(bin_errors),
            fold_size,
        )
    assert_rows_equal(report, expected, tolerance=1e-6)


def test_levels_imputation_and_scaling_use_only_training_folds(spark):
    rows = [
        (fold, "a", x, y)
        for fold in (0, 1)
        for x, y in [(0.0, 0), (0.0, 1), (0.0, 0), (1.0, 1), (1.0, 0)]
    ]
    rows += [
        (2, "a", None, 1),
        (2, "a", 1e160, 1),
        (2, "only here", 1.0, 1),
        *[(2, None, 1.0, None)] * 9,
    ]
    df = table(spark, "part int, g string, x double, y int", rows)
    models, scored = cross_fit(
        df, "y", ["g", "x"], {"g": "a"}, FoldSpec("part", 4), ["x"]
    )
    assert [(model.design.n, model.converged) for model in models] == [
        (8, False),
        (8, False),
        (10, True),
        (13, False),
    ]
    held_out = scored.where("part = 2 AND g IS NOT NULL").select(
        "x", "status", "probability"
    )
    assert_rows_equal(
        held_out,
        [(None, "scored", 1 / 3), (1e160, "scored", 1.0), (1.0, "unseen", None)],
    )


def test_data_passes_do_not_scale_with_fold_count(spark, monkeypatch):
    passes = []
    original_sum_blocks = logistic.sum_blocks
    monkeypatch.setattr(
        logistic,
        "sum_blocks",
        lambda *args: passes.append(num_folds) or original_sum_blocks(*args),
    )
    df = spark.range(3000).selectExpr(
        "id", "id % 7 AS x", "int(pmod(hash(id), 10) < id % 7 + 1) AS y"
    )
    for num_folds in (2, 12):
        result = cross_fit(
            df.selectExpr("*", f"id % {num_folds} AS fold"),
            "y",
            ["x"],
            {},
            FoldSpec("fold", num_folds),
        )
        assert all(model.converged for model in result.models)
    assert passes.count(12) <= passes.count(2) + 1 < 9


def test_cross_validation_and_deployment_handle_edge_case_and_empty_data(
    spark, awkward_data, empty_data, tmp_path
):
    report = inference.cross_validate_survival_model(
        spark, awkward_data, str(tmp_path)
    ).collect()
    assert [row.n + row.skipped for row in report] == [80] * 5 and all(
        0 <= row.auc <= 1 for row in report
    )
    report = inference.cross_validate_survival_model(spark, empty_data, str(tmp_path))
    assert_rows_equal(
        report, [(fold, 0, 0, 0, None, None, None, False) for fold in range(5)]
    )
    assert StoredTable(spark, f"{tmp_path}/predictions").read().isEmpty()
    assert inference.deploy_survival_model(spark, empty_data, str(tmp_path)).isEmpty()
    updates = spark.read.parquet(f"{awkward_data}/passenger_updates.parquet")
    scored = deployment.score_with_saved_fit(updates, f"{tmp_path}/fit")
    has_null_predictor = "pclass + is_alone IS NULL OR sex || title IS NULL"
    statuses = scored.selectExpr(
        has_null_predictor, "status", "feature_count"
    ).distinct()
    assert_rows_equal(statuses, [(True, "incomplete", 4), (False, "unseen", 4)])
