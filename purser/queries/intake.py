"""Queries that ingest, combine, export and update passenger datasets."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans import history, intake
from purser.queries.inputs import records
from purser.sources.deliveries import infer_schemas
from purser.sources.exports import PassengerCsv
from purser.sources.tables import SOURCE_TABLES, read_table
from purser.workspace import new_output_location


def load_passenger_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw CSV files into one typed table and quarantine malformed lines."""
    return intake.ingest_files(
        read_table(spark, data_dir, "passenger_files"),
        output or new_output_location(spark),
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed CSV line with its rejection reason, so that it can be fixed upstream."""
    return intake.rejected_lines(
        intake.parse_raw_files(read_table(spark, data_dir, "passenger_files"))
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each raw file to detect schema drift."""
    return infer_schemas(read_table(spark, data_dir, "passenger_files"))


def load_csv_with_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load files with no declared schema, returning one row per value with its column name and inferred type."""
    return intake.ingest_with_inferred_schema(
        read_table(spark, data_dir, "undeclared_files"),
        output or new_output_location(spark),
    )


def convert_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw strings to numbers and encoded categories, counting failed casts without dropping their rows."""
    return intake.convert_types(
        read_table(spark, data_dir, "passenger_files"),
        output or new_output_location(spark),
    )


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the one-to-one mapping between holdout passengers and their labels, by type."""
    return intake.audit_labels(
        *(read_table(spark, data_dir, name) for name in SOURCE_TABLES)
    )


def assemble_passengers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join labels to the holdout set, union it with the training set, write the result as CSV and read it back."""
    train_df, holdout_df, labels_df = (
        read_table(spark, data_dir, name) for name in SOURCE_TABLES
    )
    return intake.combine_datasets(
        train_df, holdout_df, labels_df, output or new_output_location(spark)
    )


def export_passengers_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw records as CSV for other tools and read them back to show what the round trip preserves."""
    return PassengerCsv(spark, output or new_output_location(spark)).write(
        records(spark, data_dir)
    )


def load_multiline_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw records to a single multiline CSV file, then load it in parallel with record numbers."""
    output = output or new_output_location(spark)
    path = intake.export_single_file(records(spark, data_dir), f"{output}/file")
    return intake.load_single_file(spark, path, f"{output}/records")


def merge_passenger_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest update for each passenger into the passenger records."""
    updates_df = read_table(spark, data_dir, "passenger_updates")
    return intake.merge_updates(
        updates_df,
        output or new_output_location(spark),
        initial=records(spark, data_dir),
    )


def passenger_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each passenger with its validity period (SCD Type 2)."""
    updates_df = read_table(spark, data_dir, "passenger_updates")
    return history.store_history(
        records(spark, data_dir), updates_df, output or new_output_location(spark)
    )


def daily_passenger_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each passenger's outcome and class after a day's updates with the version valid before that day."""
    return history.daily_revisions(passenger_version_history(spark, data_dir, output))
