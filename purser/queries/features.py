"""Queries that build, encode and validate feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from purser.functions.numeric import finite
from purser.operators.columns import select_columns
from purser.operators.outliers import winsorize
from purser.operators.profile import null_counts
from purser.operators.scaling import standardize
from purser.plans import features, preparation, profiling
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE
from purser.plans.traits import age_band
from purser.queries import inputs
from purser.sources.tables import read_table
from purser.workspace import new_output_location


def features_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive winsorized, log-transformed, scaled, family, title and age group features after grouped cleaning."""
    return inputs.features(spark, data_dir, GROUPED_RECIPE)


def prepare_grouped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model-ready numeric table using grouped imputation, one-hot encoding and z-scores."""
    return features.prepare_features(
        inputs.records(spark, data_dir),
        GROUPED_RECIPE,
        output or new_output_location(spark),
    )


def prepare_simple(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model-ready numeric table using simple imputation, a cabin flag, one-hot encoding and z-scores."""
    return features.prepare_features(
        inputs.records(spark, data_dir),
        SIMPLE_RECIPE,
        output or new_output_location(spark),
    )


def prepare_with_discovered_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready table with indicator columns for the observed category levels and for missing values."""
    return features.encode_discovered(inputs.features(spark, data_dir, GROUPED_RECIPE))


def one_hot_discovered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode categories in a sparse format that supports any cardinality: one row per nonzero indicator."""
    columns = ("passenger_id", "sex", "embarked", "pclass", "title", "age")
    categories_df = GROUPED_RECIPE.clean(
        inputs.staged_passengers(spark, data_dir, *columns)
    ).withColumn("age_group", age_band())
    return features.encode_sparse(categories_df, output or new_output_location(spark))


def store_ordered_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the features with their ordered category levels, then sort, index and encode using the saved levels."""
    output = output or new_output_location(spark)
    features.store_with_levels(inputs.features(spark, data_dir, GROUPED_RECIPE), output)
    return features.encode_stored_categories(spark, output)


def prepare_holdout_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, winsorize and standardize holdout ages and fares using only training set statistics."""
    columns = ("pclass", "sex", "age", "fare")
    train_df = inputs.staged_passengers(
        spark, data_dir, *columns, table="train_passengers"
    )
    holdout_df = inputs.passengers(
        spark, data_dir, "passenger_id", *columns, table="holdout_passengers"
    )
    return features.prepare_from_training(holdout_df, train_df).drop("pclass", "sex")


def vectorize_holdout_passengers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit preprocessing on the training set, save it, and use the saved state to vectorize the holdout set."""
    output = output or new_output_location(spark)
    holdout_df = read_table(spark, data_dir, "holdout_passengers")
    preparation.Preparation.learn(read_table(spark, data_dir, "train_passengers")).save(
        f"{output}/preparation"
    )
    return preparation.store_vectors(
        holdout_df, f"{output}/preparation", f"{output}/vectors"
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature table with row, null and distinct counts for each column."""
    return profiling.feature_summary(inputs.features(spark, data_dir, GROUPED_RECIPE))


def scaled_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scaling by comparing the mean and standard deviation of each z-score column and its source column."""
    return features.check_scaling(inputs.encoded(spark, data_dir, GROUPED_RECIPE))


def preview_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed age and all z-scores for the first six passengers, to spot-check the scaling."""
    scaled_df = select_columns(
        inputs.encoded(spark, data_dir, GROUPED_RECIPE),
        ["passenger_id", "age"],
        suffixes=["_z"],
    )
    return profiling.preview(scaled_df)


def profile_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types of the model-ready table, with counts of the nulls a model would need to handle."""
    return null_counts(inputs.encoded(spark, data_dir, GROUPED_RECIPE))


def transform_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize, log-transform and standardize the skewed event values with the same operators used for fares."""
    events_df = read_table(spark, data_dir, "events").select(
        "event_id", finite(col("value")).alias("value")
    )
    return standardize(
        winsorize(events_df, ["value"]).withColumn("value_log", log1p("value")),
        ["value", "value_w"],
    )
