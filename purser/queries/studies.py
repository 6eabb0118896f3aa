"""End-to-end study pipelines. Each writes a directory of tables and can be resumed."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans import comparison, studies
from purser.sources.tables import SOURCE_TABLES, resolve_table_location
from purser.workspace import new_output_location


def run_exploration_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the exploratory study on the raw records, writing profiles, charts and survival rates."""
    records_path, ports_path = (
        resolve_table_location(spark, data_dir, name)
        for name in ("passenger_records", "ports")
    )
    return studies.run_exploratory_study(
        spark, records_path, ports_path, output or new_output_location(spark)
    )


def run_inference_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the inference study on the three source tables, writing the combined CSV, test results and odds ratios."""
    train_path, holdout_path, labels_path = (
        resolve_table_location(spark, data_dir, name) for name in SOURCE_TABLES
    )
    return studies.infer(
        spark,
        train_path,
        holdout_path,
        labels_path,
        output or new_output_location(spark),
    )


def run_cleaning_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pair plot, densities and survival rates for both cleaning strategies and compare the results."""
    records_path = resolve_table_location(spark, data_dir, "passenger_records")
    return comparison.compare_cleaning_strategies(
        spark, records_path, output or new_output_location(spark)
    )
