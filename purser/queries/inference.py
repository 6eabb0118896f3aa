"""Queries for correlations, hypothesis tests and the survival model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.operators import concordance
from purser.operators.correlation import correlation
from purser.operators.logistic import LogisticModel
from purser.operators.odds import odds_ratios
from purser.plans import deployment, inference, rules, uncertainty
from purser.plans.cleaning import clean_grouped, clean_simple, normalize
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE, FeatureRecipe
from purser.queries.inputs import (
    encoded,
    key_features,
    passengers,
    records,
    staged_passengers,
)
from purser.sources.tables import read_table
from purser.workspace import new_output_location


def raw_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the raw numeric columns using pairwise-complete observations."""
    return correlation(records(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all encoded features after grouped cleaning, for the heatmap."""
    return inference.feature_correlations(encoded(spark, data_dir, GROUPED_RECIPE))


def simple_feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all encoded features after simple cleaning, which adds the cabin flag."""
    return inference.feature_correlations(encoded(spark, data_dir, SIMPLE_RECIPE))


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of encoded features, where one of the two is redundant."""
    return inference.redundant_features(encoded(spark, data_dir, SIMPLE_RECIPE))


def pair_plot_correlations(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe = SIMPLE_RECIPE
) -> DataFrame:
    """Compute correlations between the eight key features and test whether each differs from zero."""
    return inference.key_feature_correlations(key_features(spark, data_dir, recipe))


def grouped_pair_plot_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key feature correlations and significance tests after grouped cleaning."""
    return pair_plot_correlations(spark, data_dir, GROUPED_RECIPE)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations for the skewed, heavily tied features. Pair counts that overflow a long are null."""
    cleaned_df = clean_grouped(
        staged_passengers(spark, data_dir, "pclass", "sex", *rules.RANKED_FEATURES)
    )
    correlations_df = concordance.rank_correlations(cleaned_df, rules.RANKED_FEATURES)
    return correlations_df.withColumns(
        {name: col(name).try_cast("long") for name in concordance.PAIR_COUNT_COLUMNS}
    )


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the survival rates and imputation medians."""
    passengers_df = staged_passengers(
        spark, data_dir, "survived", "pclass", "sex", "age", "fare"
    )
    return uncertainty.bootstrap_intervals(
        passengers_df, output or new_output_location(spark)
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence for survival against sex and against class."""
    return inference.independence_tests(
        normalize(passengers(spark, data_dir, "survived", "sex", "pclass"))
    )


def welch_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests comparing mean age and mean fare between survivors and non-survivors."""
    return inference.outcome_mean_tests(
        clean_simple(staged_passengers(spark, data_dir, "survived", "age", "fare"))
    )


def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age and fare between survival outcomes with rank-sum tests, which suit skewed columns such as fare."""
    return inference.outcome_rank_tests(
        clean_simple(staged_passengers(spark, data_dir, "survived", "age", "fare"))
    )


def train_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether numeric columns differ between the training and holdout sets before they are combined."""
    train_df = passengers(spark, data_dir, *rules.MEASURES, table="train_passengers")
    return inference.compare_train_holdout(
        train_df,
        passengers(spark, data_dir, *rules.MEASURES, table="holdout_passengers"),
    )


def _fit_survival_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    return inference.survival_model(
        clean_simple(staged_passengers(spark, data_dir, "survived", *rules.PREDICTORS))
    )


def fit_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of survival on sex, class, age, fare, traveling alone and title."""
    return _fit_survival_model(spark, data_dir).summary()


def survival_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival model's odds ratios with both profile-likelihood and Wald confidence intervals."""
    return odds_ratios(_fit_survival_model(spark, data_dir))


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = staged_passengers(
        spark, data_dir, "survived", *rules.PREDICTORS, table="train_passengers"
    )
    holdout_df = passengers(
        spark, data_dir, "passenger_id", *rules.PREDICTORS, table="holdout_passengers"
    )
    return inference.score(holdout_df, train_df)


def score_holdout_passengers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the holdout set with a model fitted on the training set, and write the predictions as a label file."""
    return inference.publish_predictions(
        _score_holdout(spark, data_dir), output or new_output_location(spark)
    )


def evaluate_holdout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the holdout labels against a baseline that predicts survival only for women."""
    return inference.evaluate(
        _score_holdout(spark, data_dir), read_table(spark, data_dir, "holdout_labels")
    )


def cross_validate_survival_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation of the model, with out-of-fold predictions, ROC curves and calibration."""
    passengers_df = staged_passengers(
        spark, data_dir, "passenger_id", "survived", *rules.PREDICTORS
    )
    return deployment.cross_validate(
        passengers_df, output or new_output_location(spark)
    )


def deploy_survival_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the survival model once, then encode and score passenger updates using only the saved model."""
    output = output or new_output_location(spark)
    updates_df = read_table(spark, data_dir, "passenger_updates")
    train_df = staged_passengers(
        spark, data_dir, "survived", *rules.PREDICTORS, table="train_passengers"
    )
    deployment.train_and_save(train_df, f"{output}/fit")
    return deployment.score_updates(updates_df, f"{output}/fit", f"{output}/scores")
