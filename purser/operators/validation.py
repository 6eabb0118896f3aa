"""Evaluation of predicted probabilities: out-of-fold predictions, ROC curves, calibration and summary metrics.

The metrics take a DataFrame with a `probability` column and a target column, grouped by the `by` keys. They use only
rows with a non-null probability and a target of 0 or 1.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from purser.functions.sql import quoted
from purser.operators.design import FoldSpec
from purser.operators.joins import lookup_join
from purser.operators.logistic import LogisticModel, fit_fold_models
from purser.operators.quantiles import MEDIAN, column_quantiles
from purser.operators.running import sum_before, with_running
from purser.operators.scorecard import Scorecard
from purser.workspace import materialize, stage


class CrossFitResult(NamedTuple):
    """One fitted model per held-out fold, and the out-of-fold predictions for all rows."""

    models: list[LogisticModel]
    predictions: DataFrame


def cross_fit(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    baselines: Mapping[str, str | None],
    folds: FoldSpec,
    impute_columns: Sequence[str] = (),
) -> CrossFitResult:
    """Hold out each fold in turn, fit a logistic model on the rest and score the fold with `Scorecard.score`.

    Each model's levels, and the medians used to impute the numeric `impute_columns`, come only from its training folds.
    All models share each pass, so the number of scans does not depend on the fold count. `df` should be persisted.
    """
    fill_values = [dict.fromkeys(impute_columns) for _ in range(folds.count)]
    if impute_columns:
        for row in column_quantiles(
            folds.training_rows(df, "_model"), impute_columns, MEDIAN, ["_model"]
        ).collect():
            fill_values[row["_model"]][row.column_name] = row.median
    models = fit_fold_models(folds, df, target, predictors, baselines, fill_values)
    scorecards = (
        model.scorecard(fold_fills).table
        for model, fold_fills in zip(models, fill_values)
    )
    combined_df = reduce(
        DataFrame.union,
        (
            scorecard.withColumn(folds.column, lit(fold))
            for fold, scorecard in enumerate(scorecards)
        ),
    )
    return CrossFitResult(
        models, Scorecard(materialize(combined_df), [folds.column]).score(df)
    )


def roc_curves(predictions: DataFrame, target: str, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct probability, predicting 1 at or above that `threshold`.

    `ones` and `zeros` count the rows at the threshold; `true_positives` and `false_positives` count those at or above
    it. Each rate is null if the group has no rows of that class. The curve starts at the origin, which is omitted.
    """
    counts = expr("count_if(_outcome = 1) AS ones"), expr(
        "count_if(_outcome = 0) AS zeros"
    )
    points = stage(
        _select_labelled_scores(predictions, target, by)
        .groupBy(*by, expr("-probability AS _falling"))
        .agg(*counts)
    )
    totals = materialize(
        points.groupBy(*by).agg(
            F.sum("ones").alias("_all_ones"), F.sum("zeros").alias("_all_zeros")
        )
    )
    cumulative_df = with_running(
        points, by, ["_falling"], _ones=sum_before("ones"), _zeros=sum_before("zeros")
    )
    return lookup_join(cumulative_df, totals, by).selectExpr(
        *by,
        "abs(_falling) AS threshold",
        "ones",
        "zeros",
        "_ones + ones AS true_positives",
        "_zeros + zeros AS false_positives",
        "try_divide(_ones + ones, _all_ones) AS true_positive_rate",
        "try_divide(_zeros + zeros, _all_zeros) AS false_positive_rate",
    )


def roc_auc(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `(*by, auc)`, the probability that a positive scores above a negative, with ties counting half.

    The AUC is null unless the group contains both classes.
    """
    auc = "try_divide(sum(zeros * (true_positives - ones / 2)), double(sum(ones)) * sum(zeros))"
    return curves.groupBy(*by).agg(expr(f"{auc} AS auc"))


def calibration(
    predictions: DataFrame, target: str, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return the bin edges, `n`, `ones`, mean probability and positive rate per group and non-empty probability bin.

    Bins include their lower edge, and the last bin also includes 1. `brier` is the mean squared error within the bin.
    """
    binned = _select_labelled_scores(predictions, target, by).withColumn(
        "bin", expr(f"int(least(probability * {bins}, {bins - 1}))")
    )
    metrics = (
        f"bin / {bins} AS bin_low",
        f"(bin + 1) / {bins} AS bin_high",
        "count(*) AS n",
        "sum(_outcome) AS ones",
        "avg(probability) AS mean_probability",
        "avg(_outcome) AS rate",
        "avg(pow(probability - _outcome, 2)) AS brier",
    )
    return binned.groupBy(*by, "bin").agg(*map(expr, metrics))


def calibration_scores(calibration_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of `calibration` to `(*by, n, ones, brier, calibration_error)`.

    `calibration_error` is the expected calibration error (ECE): the absolute difference between each bin's mean
    probability and positive rate, averaged over bins and weighted by row count.
    """
    metrics = (
        "sum(n) AS n",
        "sum(ones) AS ones",
        "sum(n * brier) / sum(n) AS brier",
        "sum(abs(n * mean_probability - ones)) / sum(n) AS calibration_error",
    )
    return calibration_df.groupBy(*by).agg(*map(expr, metrics))


def _select_labelled_scores(
    predictions: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    labelled_df = predictions.filter(
        f"probability IS NOT NULL AND {quoted(target)} IN (0, 1)"
    )
    return labelled_df.selectExpr(
        *by, "probability", f"int({quoted(target)}) AS _outcome"
    )
