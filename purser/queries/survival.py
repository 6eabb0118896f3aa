"""Queries for survival rates, category shares and crosstabs."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators.frequencies import grouped_counts
from purser.plans import survival
from purser.plans.cleaning import clean_counts, clean_simple
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE, FeatureRecipe
from purser.queries.inputs import passengers, records, staged_passengers
from purser.sources.tables import read_table
from purser.workspace import materialize


def _category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate counts by the four categorical columns so that their reports scan the input only once."""
    group_columns = ["survived", *survival.DEMOGRAPHIC_COLUMNS]
    return clean_counts(
        materialize(
            grouped_counts(passengers(spark, data_dir, *group_columns), group_columns)
        )
    )


def survival_by_age_class(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe = GROUPED_RECIPE
) -> DataFrame:
    """Compute the survival rate by age group and class. By default, missing ages are imputed by class and sex."""
    passengers_df = staged_passengers(
        spark, data_dir, "survived", "pclass", "sex", "age"
    )
    return survival.by_age_and_class(recipe.clean(passengers_df))


def simple_survival_by_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by age group and class, imputing missing ages with the default value."""
    return survival_by_age_class(spark, data_dir, SIMPLE_RECIPE)


def survival_by_sex_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by sex, age group and class, imputing missing ages with the default value."""
    passengers_df = passengers(spark, data_dir, "survived", "pclass", "sex", "age")
    return survival.by_sex_age_and_class(clean_simple(passengers_df))


def survival_by_filling_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival rates by sex, age group and class under both age imputation strategies."""
    return survival.survival_by_imputation_strategy(
        staged_passengers(spark, data_dir, "survived", "pclass", "sex", "age")
    )


def raw_survival_by_port_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by valid port and sex on the raw records, so that cleaning cannot affect it."""
    return survival.raw_by_port_and_sex(records(spark, data_dir))


def raw_survival_by_class_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by class and age group on the raw records, with missing ages as a separate group."""
    return survival.raw_by_class_and_age(records(spark, data_dir))


def raw_outcome_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records by outcome and unnormalized sex, which also exposes inconsistent spellings."""
    return survival.raw_outcome_by_sex(records(spark, data_dir))


def ticket_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger count, share and survival rate for each ticket."""
    return survival.survival_by_ticket(
        passengers(spark, data_dir, "ticket", "survived")
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and display label of each outcome, class, sex and port in the cleaned data."""
    return survival.category_shares(
        _category_counts(spark, data_dir), read_table(spark, data_dir, "ports"), "n"
    )


def outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class, sex and port against the outcome, as counts and percentages of all passengers."""
    return survival.outcome_crosstabs(_category_counts(spark, data_dir), "n")


def outcome_percent_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the outcome into columns for each class, sex and port, as percentages of all passengers."""
    return survival.outcome_percent_matrix(_category_counts(spark, data_dir), "n")


def outcome_shares_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's share within every level of `parch`, `sibsp`, `is_alone` and `title`."""
    return survival.outcome_shares(
        passengers(spark, data_dir, "survived", *survival.FAMILY_AND_TITLE_COLUMNS)
    )
