"""Queries that filter, deduplicate and sort the raw passenger records."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators.columns import select_numeric
from purser.operators.impute import impute_median
from purser.operators.ordering import with_row_numbers
from purser.operators.outliers import filter_iqr
from purser.operators.rows import deduplicate, drop_missing
from purser.plans import profiling
from purser.plans.cleaning import normalize
from purser.queries.inputs import passengers, records, staged_passengers


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six raw records, ordered by passenger ID."""
    return profiling.preview(records(spark, data_dir))


def deduplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw records and count the occurrences of each row."""
    return deduplicate(records(spark, data_dir), copies="copies")


def sort_passengers_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger a row number by descending fare, with nulls last."""
    passengers_df = normalize(
        passengers(spark, data_dir, "passenger_id", "pclass", "full_name", "fare")
    )
    return with_row_numbers(
        passengers_df, ["fare"], descending=True, tiebreak=["passenger_id"]
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw numeric columns and drop rows with missing values, for analyses that cannot use imputed data."""
    return drop_missing(select_numeric(records(spark, data_dir)))


def filter_fare_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passengers whose fare is an IQR outlier, as an alternative to clamping."""
    passengers_df = normalize(
        staged_passengers(spark, data_dir, "passenger_id", "survived", "pclass", "fare")
    )
    return filter_iqr(impute_median(passengers_df, ["fare"]), "fare")
