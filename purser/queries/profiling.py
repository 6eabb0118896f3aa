"""Exact and approximate profiling queries for the raw passenger records and other tables."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators import profile, sketches
from purser.operators.columns import select_numeric
from purser.operators.encoding import distinct_values
from purser.operators.outliers import fence_report
from purser.operators.reshape import reindex_column_report
from purser.plans import profiling, rules
from purser.queries.inputs import passengers, records, staged_passengers
from purser.sources.tables import read_table, resolve_table_location
from purser.workspace import stage


def profile_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count and summary statistics of every raw column."""
    return profiling.column_summary(records(spark, data_dir))


def summarize_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns of `lineitem` with the same operator that profiles passengers."""
    summary_df = profile.summarize(
        select_numeric(read_table(spark, data_dir, "lineitem"))
    )
    return summary_df.filter("n > 0").drop("ordinal", "kind", "row_count")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per column before and after deduplication, ranked by missing count descending."""
    return profiling.missing_values(profiling.mask_free_text(records(spark, data_dir)))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fares, ages and family counts that are outside their valid ranges."""
    return profiling.impossible_values(passengers(spark, data_dir, *rules.MEASURES))


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of age and fare as candidate imputation values."""
    return profiling.typical_age_and_fare(
        staged_passengers(spark, data_dir, "age", "fare")
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every raw column, including names and tickets."""
    # Each column is scanned separately, so stage CSV input as a columnar table to parse it only once.
    raw_df = records(spark, data_dir)
    is_csv = resolve_table_location(spark, data_dir, "passenger_records").endswith(
        ".csv"
    )
    return profile.distinct_counts(stage(raw_df) if is_csv else raw_df)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values of class, sex, port and cabin, with ordinal codes and row counts."""
    return distinct_values(
        records(spark, data_dir), ["pclass", "sex", "embarked", "cabin"]
    )


def iqr_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and IQR fences of each measure, and count the values that clamping would change."""
    report_df = fence_report(
        staged_passengers(spark, data_dir, *rules.MEASURES), rules.MEASURES
    )
    fences_df = report_df.drop("median", "whisker_low", "whisker_high")
    return reindex_column_report(
        fences_df, rules.MEASURES, counts=["n", "n_below", "n_above"]
    )


def title_mapping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title extracted from the names, with its title group and passenger count."""
    return profiling.title_counts(passengers(spark, data_dir, "raw_title"))


def title_by_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive titles by regex replacement and flag the names for which regex extraction gives a different result."""
    return profiling.compare_title_methods(
        passengers(spark, data_dir, "passenger_id", "full_name")
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every raw measure in each class in a single pass."""
    return sketches.approx_quartiles(
        records(spark, data_dir), rules.MEASURES, by=["pclass"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to distinguish categorical columns from identifiers."""
    return sketches.approx_distinct_counts(records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (1% threshold) in each raw string column, such as group bookings and placeholders."""
    raw_df = records(spark, data_dir)
    return sketches.approx_frequent_values(
        raw_df, [name for name, dtype in raw_df.dtypes if dtype == "string"]
    )
