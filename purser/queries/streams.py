"""Streaming queries. Each processes the currently available input and returns a snapshot of its output table."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans.cleaning import GroupedCleaner
from purser.queries.inputs import staged_passengers
from purser.sources.tables import TABLE_SCHEMAS, resolve_table_location
from purser.streaming import jobs
from purser.streaming.feeds import read_file_stream
from purser.workspace import new_output_location


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(
        spark, resolve_table_location(spark, data_dir, name), TABLE_SCHEMAS[name]
    )


def stream_load_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, quarantining malformed lines and recording a load summary for each file."""
    return jobs.load_deliveries(
        _read_table_stream(spark, data_dir, "passenger_files"),
        output or new_output_location(spark),
    ).result()


def stream_deduplicate_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each distinct passenger record once, regardless of how often or how late its duplicates arrive."""
    updates_df = _read_table_stream(spark, data_dir, "passenger_updates")
    return jobs.deduplicate_updates(
        updates_df, output or new_output_location(spark)
    ).result()


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming records using the most frequent port and the group medians of the static passenger table."""
    cleaner = GroupedCleaner.learn(
        staged_passengers(spark, data_dir, "pclass", "sex", "age", "fare", "embarked")
    )
    updates_df = _read_table_stream(spark, data_dir, "passenger_updates")
    return jobs.clean_updates(
        updates_df, cleaner, output or new_output_location(spark)
    ).result()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing and invalid values in the stream per event date, including late-arriving rows."""
    updates_df = _read_table_stream(spark, data_dir, "passenger_updates")
    return jobs.monitor_quality(
        updates_df, output or new_output_location(spark)
    ).result()


def stream_survival_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain survival rates by class and age group as updates move passengers between groups."""
    updates_df = _read_table_stream(spark, data_dir, "passenger_updates")
    return jobs.track_survival_rates(
        updates_df, output or new_output_location(spark)
    ).result()


def stream_label_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stream of holdout passengers with the stream of their labels."""
    holdout_df, labels_df = (
        _read_table_stream(spark, data_dir, name)
        for name in ("holdout_passengers", "holdout_labels")
    )
    return jobs.label_holdout(
        holdout_df, labels_df, output or new_output_location(spark)
    ).result()
