"""Input DataFrames shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators.encoding import one_hot
from purser.plans import rules
from purser.plans.features import FeatureRecipe, encode
from purser.plans.traits import distinct_passengers
from purser.sources.tables import read_table
from purser.workspace import stage


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw passenger records, including duplicates."""
    return read_table(spark, data_dir, "passenger_records")


def passengers(
    spark: SparkSession, data_dir: str, *columns: str, table: str = "passenger_records"
) -> DataFrame:
    """Return the requested source and derived columns of a deduplicated passenger table, for single-pass queries."""
    return distinct_passengers(read_table(spark, data_dir, table), columns)


def staged_passengers(
    spark: SparkSession, data_dir: str, *columns: str, table: str = "passenger_records"
) -> DataFrame:
    """Stage the result of `passengers` so that multi-pass queries do not repeat the deduplication shuffle."""
    return stage(passengers(spark, data_dir, *columns, table=table))


def features(spark: SparkSession, data_dir: str, recipe: FeatureRecipe) -> DataFrame:
    """Build the feature table from the raw passenger records."""
    return recipe.features_from_records(records(spark, data_dir))


def encoded(spark: SparkSession, data_dir: str, recipe: FeatureRecipe) -> DataFrame:
    """Build the encoded, model-ready table from the raw passenger records."""
    return encode(features(spark, data_dir, recipe))


def key_features(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe
) -> DataFrame:
    """Return the cleaned columns for the pair plot, skipping the winsorization and scaling it does not need."""
    columns = (
        "survived",
        "pclass",
        "age",
        "fare",
        "family_size",
        "fare_per_person",
        "sex",
        "embarked",
    )
    cleaned_df = recipe.clean(staged_passengers(spark, data_dir, *columns))
    return one_hot(
        cleaned_df, {name: rules.CATEGORY_LEVELS[name] for name in ("sex", "embarked")}
    )
