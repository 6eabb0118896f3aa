"""Statistical inference: correlations, hypothesis tests and the survival model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from purser.functions.numeric import flag
from purser.operators.correlation import (
    correlated_pairs,
    correlation,
    correlation_tests,
)
from purser.operators.joins import consensus_values
from purser.operators.logistic import LogisticModel, fit_logistic_regression
from purser.operators.reshape import aggregate_per_column
from purser.operators.significance import chi_square, rank_sum_test, welch_t_test
from purser.plans import rules
from purser.plans.cleaning import SimpleCleaner
from purser.sources.exports import PassengerCsv
from purser.sources.schemas import LABEL_SCHEMA
from purser.sources.store import StoredTable

DECISION_THRESHOLD = 0.5

# Classifiers compared by `evaluate`, each given as the SQL condition under which it predicts survival.
PREDICTION_RULES = {"model": "predicted = 1", "sex_rule": "sex = 'female'"}


def feature_correlations(encoded: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all encoded features."""
    return correlation(encoded.drop("passenger_id"))


def redundant_features(encoded: DataFrame) -> DataFrame:
    """Return the feature pairs that are so highly correlated that one of the two is redundant."""
    return correlated_pairs(encoded.drop("passenger_id"))


def key_feature_correlations(encoded: DataFrame) -> DataFrame:
    """Compute correlations and significance tests for the pair plot features."""
    return correlation_tests(encoded, rules.KEY_FEATURES)


def independence_tests(cleaned: DataFrame) -> DataFrame:
    """Run chi-square tests of independence between survival and each of sex and class."""
    return chi_square(cleaned, ["sex", "pclass"], "survived")


def _rename_group_columns(
    results_df: DataFrame, first_label: str, second_label: str
) -> DataFrame:
    group_labels = {"first": first_label, "second": second_label}
    column_renames = {
        f"{stat}_{old}": f"{stat}_{new}"
        for stat in ("n", "mean")
        for old, new in group_labels.items()
    }
    return results_df.withColumnsRenamed(column_renames)


def outcome_mean_tests(cleaned: DataFrame) -> DataFrame:
    """Compare mean age and fare between non-survivors and survivors with Welch's t-test."""
    return _rename_group_columns(
        welch_t_test(cleaned, ["age", "fare"], "survived", sides=(0, 1)),
        "died",
        "survived",
    )


def outcome_rank_tests(cleaned: DataFrame) -> DataFrame:
    """Compare the age and fare distributions of non-survivors and survivors with a rank-sum test."""
    return _rename_group_columns(
        rank_sum_test(cleaned, ["age", "fare"], "survived", sides=(0, 1)),
        "died",
        "survived",
    )


def compare_train_holdout(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compare the means of `rules.MEASURES` between the training and holdout sets with Welch's t-test."""
    combined_df = train_df.withColumn("list", lit("train")).unionByName(
        holdout_df.withColumn("list", lit("holdout"))
    )
    results_df = welch_t_test(
        combined_df, rules.MEASURES, "list", sides=("train", "holdout")
    )
    return _rename_group_columns(results_df, "train", "holdout").drop(
        "ci_low", "ci_high"
    )


def survival_model(cleaned: DataFrame) -> LogisticModel:
    """Fit a logistic regression model of survival."""
    return fit_logistic_regression(
        cleaned, "survived", rules.PREDICTORS, rules.BASELINES
    )


def score(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `probability` and `predicted` to the holdout set. The cleaner and model are fitted on `train_df` only."""
    cleaner = SimpleCleaner.learn(train_df)
    model = survival_model(cleaner.apply(train_df))
    scored_df = model.with_probability(cleaner.apply(holdout_df))
    return scored_df.withColumn(
        "predicted", flag(col("probability") >= DECISION_THRESHOLD)
    )


def publish_predictions(scored_df: DataFrame, output: str) -> DataFrame:
    """Store the scores in `output`/scores, and in `output`/predictions as CSV in the form of a label file."""
    spark = scored_df.sparkSession
    scores_df = StoredTable(spark, f"{output}/scores").write(
        scored_df.select("passenger_id", "probability", "predicted")
    )
    predictions_df = scores_df.selectExpr("passenger_id", "predicted AS survived")
    PassengerCsv(spark, f"{output}/predictions", LABEL_SCHEMA).write(predictions_df)
    return scores_df


def evaluate(scored_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute accuracy, precision and recall of the `PREDICTION_RULES` on scored passengers with an unambiguous label."""
    labeled_df = scored_df.join(
        consensus_values(labels_df, "passenger_id", ["survived"]), "passenger_id"
    )
    metrics = {
        name: {
            "n": "count(*)",
            "survivors": "count_if(survived = 1)",
            "accuracy": f"avg(int(int({condition}) = survived))",
            "precision_score": f"avg(if({condition}, survived, NULL))",
            "recall_score": f"avg(if(survived = 1, int({condition}), NULL))",
        }
        for name, condition in PREDICTION_RULES.items()
    }
    report_df = aggregate_per_column(
        labeled_df.filter("predicted IS NOT NULL AND survived IN (0, 1)"), metrics
    )
    return report_df.withColumnRenamed("column_name", "predictor").drop("ordinal")
