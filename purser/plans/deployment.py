"""Cross-validate, train and save the survival model, and use it for batch or streaming inference."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from purser.operators.design import FoldSpec
from purser.operators.impute import fill_constant
from purser.operators.joins import lookup_join
from purser.operators.scorecard import RESULT_COLUMNS, Scorecard
from purser.operators.validation import (
    roc_auc,
    calibration,
    calibration_scores,
    cross_fit,
    roc_curves,
)
from purser.parallel import run_concurrently
from purser.plans import rules
from purser.plans.cleaning import SimpleCleaner, normalize
from purser.plans.inference import survival_model
from purser.plans.traits import with_derived_columns
from purser.sources.store import StoredTable
from purser.workspace import create_local_df

log = logging.getLogger(__name__)


def train_and_save(train_df: DataFrame, model_path: str) -> None:
    """Fit the survival model on deduplicated passengers and save it with its fill values, overwriting `model_path`."""
    cleaner = SimpleCleaner.learn(train_df)
    survival_model(cleaner.apply(train_df)).scorecard(cleaner.constants).save(
        model_path
    )


def score_with_saved_fit(records: DataFrame, model_path: str) -> DataFrame:
    """Add derived columns, feature vectors and probabilities to raw batch or streaming records using only the saved model."""
    scorecard = Scorecard.load(records.sparkSession, model_path)
    if not scorecard.converged:
        log.warning(
            "the fit at %s has no finite maximum, so its probabilities are not to be trusted",
            model_path,
        )
    return scorecard.score(normalize(with_derived_columns(records)))


def score_updates(updates: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score every update, including superseded passenger versions, and write the deduplicated results to `output`."""
    scored_df = score_with_saved_fit(updates, model_path).select(
        "update_id", "passenger_id", *RESULT_COLUMNS
    )
    return StoredTable(updates.sparkSession, output).write(scored_df.distinct())


def cross_validate(passengers: DataFrame, output: str, n_folds: int = 5) -> DataFrame:
    """Evaluate the survival model with k-fold cross-validation, assigning folds by passenger ID.

    Each fold is imputed and scored using only the other folds. Overwrites the `predictions`, `roc` and `calibration`
    tables under `output`. Returns one row per fold, where `skipped` counts the passengers with no probability or no
    label. `passengers` must be deduplicated and cheap to read.
    """
    spark = passengers.sparkSession
    group_cols = ["fold"]
    column_renames = {"rate": "survival_rate"}
    age_imputed_df = fill_constant(normalize(passengers), {"age": rules.DEFAULT_AGE})
    folds_df = age_imputed_df.withColumn(
        "fold", expr(f"int(pmod(passenger_id, {n_folds}))")
    )
    models, scored_df = cross_fit(
        folds_df,
        "survived",
        rules.PREDICTORS,
        rules.BASELINES,
        FoldSpec("fold", n_folds),
        ["fare"],
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").write(df)

    predictions_df = write_table(
        "predictions",
        scored_df.select("passenger_id", "fold", "survived", "status", "probability"),
    )
    roc_df, calibration_df = run_concurrently(
        spark,
        lambda: write_table("roc", roc_curves(predictions_df, "survived", group_cols)),
        lambda: write_table(
            "calibration",
            calibration(predictions_df, "survived", group_cols).withColumnsRenamed(
                column_renames
            ),
        ),
    )
    report_df = create_local_df(
        spark,
        enumerate(model.converged for model in models),
        "fold int, converged boolean",
    )
    for metrics_df in (
        predictions_df.groupBy(*group_cols).count(),
        calibration_scores(calibration_df, group_cols),
        roc_auc(roc_df, group_cols),
    ):
        report_df = lookup_join(report_df, metrics_df, group_cols)
    count_exprs = "n", "count - n AS skipped", "ones AS survivors"
    metric_cols = "auc", "brier", "calibration_error"
    return report_df.fillna(0, ["count", "n", "ones"]).selectExpr(
        *group_cols, *count_exprs, *metric_cols, "converged"
    )
