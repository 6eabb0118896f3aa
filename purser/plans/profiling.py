"""Column-level profiling reports for passenger datasets and feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from purser.functions.text import recode, replace_pattern
from purser.operators import profile
from purser.operators.frequencies import grouped_counts
from purser.operators.joins import lookup_join
from purser.operators.ordering import head
from purser.operators.rows import deduplicate
from purser.plans import rules
from purser.plans.traits import raw_title

FREE_TEXT_COLUMNS = ("full_name", "ticket", "cabin")


def preview(records: DataFrame) -> DataFrame:
    """Return the six rows with the lowest ids."""
    return head(records, ["passenger_id"])


def column_summary(records: DataFrame) -> DataFrame:
    """Return the schema details, null count and six-number summary of each column."""
    return profile.summarize(records).drop("n", "sd")


def mask_free_text(records: DataFrame) -> DataFrame:
    """Replace non-empty names, tickets and cabins with a placeholder, preserving nulls and empty strings.

    This is enough to count missing values and makes the rows much cheaper to shuffle.
    """
    return records.withColumns(
        {name: expr(f"if({name} != '', 'given', {name})") for name in FREE_TEXT_COLUMNS}
    )


def missing_values(records: DataFrame) -> DataFrame:
    """Count null and empty values per column, with and without duplicate rows, most missing first."""
    return profile.missing_report(
        deduplicate(records, copies="copies"), copies="copies"
    )


def impossible_values(passengers: DataFrame) -> DataFrame:
    """Count the fares, ages and family counts that violate the validation rules."""
    return profile.rule_violations(passengers, rules.IMPOSSIBLE_VALUES)


def typical_age_and_fare(passengers: DataFrame) -> DataFrame:
    """Return the mean, median and mode of age and fare, the two numeric columns that need imputation."""
    return profile.central_tendency(passengers, ["age", "fare"])


def feature_summary(features: DataFrame) -> DataFrame:
    """Return the schema details, null count and distinct count of each feature."""
    features_df = features.drop("passenger_id")
    summary_df = lookup_join(
        profile.distinct_counts(features_df),
        profile.null_counts(features_df),
        ["column_name"],
    )
    return summary_df.select(
        "column_name", "ordinal", "kind", "row_count", "null_count", "distinct_count"
    )


def title_counts(passengers: DataFrame) -> DataFrame:
    """Return `(raw_title, title, n)`: each title extracted from the names, its group and its passenger count."""
    title_group = recode(col("raw_title"), rules.TITLE_GROUPS)
    return grouped_counts(passengers, ["raw_title"]).select(
        "raw_title", title_group.alias("title"), "n"
    )


def compare_title_methods(passengers: DataFrame) -> DataFrame:
    """Compare titles parsed by regex replacement and extraction. They differ on names with extra commas or no title."""
    substituted = replace_pattern(col("full_name"), rules.WHOLE_NAME_PATTERN, "$1")
    titles_df = passengers.select(
        "passenger_id", substituted.alias("substituted"), raw_title().alias("extracted")
    )
    return titles_df.withColumn("agrees", expr("substituted <=> extracted"))
