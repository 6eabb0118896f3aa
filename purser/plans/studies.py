"""The two end-to-end study pipelines. Each reads its input tables and writes a folder of result tables."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from purser.operators.correlation import correlation
from purser.operators.odds import odds_ratios
from purser.operators.rows import deduplicate
from purser.plans import charts, inference, intake, profiling, survival
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE, check_scaling, encode
from purser.plans.study_run import StudyRun
from purser.plans.traits import distinct_passengers, with_derived_columns
from purser.sources.exports import PassengerCsv
from purser.sources.schemas import (
    HOLDOUT_SCHEMA,
    LABEL_SCHEMA,
    PASSENGER_SCHEMA,
    PORT_SCHEMA,
)
from purser.sources.tables import read_input


def run_exploratory_study(
    spark: SparkSession, records_location: str, ports_location: str, output: str
) -> DataFrame:
    """Profile and chart a raw dataset, apply grouped cleaning, and chart it again. Return the manifest."""
    records = read_input(spark, records_location, PASSENGER_SCHEMA)
    ports = read_input(spark, ports_location, PORT_SCHEMA)

    with StudyRun(spark, [records_location, ports_location], output) as run:
        passengers = run.keep(
            "passengers", lambda: distinct_passengers(records, GROUPED_RECIPE.columns)
        )
        features = run.keep("features", GROUPED_RECIPE.features, passengers)
        encoded = run.report("prepare_grouped", encode, features)

        run.report("preview_passengers", profiling.preview, records)
        run.report("profile_passengers", profiling.column_summary, records)
        run.report(
            "missing_value_report",
            profiling.missing_values,
            profiling.mask_free_text(records),
        )
        run.report("age_histogram", charts.age_histogram, records)
        run.report("fare_histogram", charts.fare_histogram, records)
        run.report("raw_outcome_sex_counts", survival.raw_outcome_by_sex, records)
        run.report("fare_box_by_class", charts.fare_boxes, records)
        run.report("raw_correlation_matrix", correlation, records)
        run.report("raw_survival_by_port_sex", survival.raw_by_port_and_sex, records)
        run.report("raw_survival_by_class_age", survival.raw_by_class_and_age, records)

        run.report("central_tendency", profiling.typical_age_and_fare, passengers)
        run.report("rule_violation_counts", profiling.impossible_values, passengers)

        run.report("outcome_densities", charts.outcome_densities, features)
        run.report("winsorized_box_comparison", charts.clamping_boxes, features)
        run.report("profile_features", profiling.feature_summary, features)
        run.report("round_edge_histograms", charts.profile_histograms, features)
        run.report("category_shares", survival.category_shares, features, ports)
        run.report("outcome_crosstabs", survival.outcome_crosstabs, features)
        run.report("outcome_percent_matrix", survival.outcome_percent_matrix, features)
        run.report("outcome_shares_within", survival.outcome_shares, features)
        run.report("survival_by_age_class", survival.by_age_and_class, features)

        run.report("scaled_feature_check", check_scaling, encoded)
        run.report(
            "feature_correlation_matrix", inference.feature_correlations, encoded
        )
        return run.finish()


def infer(
    spark: SparkSession,
    training_location: str,
    holdout_location: str,
    labels_location: str,
    output: str,
) -> DataFrame:
    """Combine the datasets as CSV, apply simple cleaning, run hypothesis tests and fit the model. Return the manifest."""
    training = read_input(spark, training_location, PASSENGER_SCHEMA)
    holdout = read_input(spark, holdout_location, HOLDOUT_SCHEMA)
    labels = read_input(spark, labels_location, LABEL_SCHEMA)
    fit_model_cached = cache(inference.survival_model)

    with StudyRun(
        spark, [training_location, holdout_location, labels_location], output
    ) as run:
        combined = run.report(
            "assemble_passengers",
            intake.combine,
            training,
            holdout,
            labels,
            kind=PassengerCsv,
        )
        # Several reports read this dataset, so parse the CSV once and store it as Parquet.
        records = run.keep("records", lambda df: df, combined)
        passengers = run.keep("passengers", _deduplicate_full_rows, records)
        features = run.keep("features", SIMPLE_RECIPE.features, passengers)
        model_summary = run.report(
            "fit_survival_model", lambda df: fit_model_cached(df).summary(), features
        )

        run.report("profile_passengers", profiling.column_summary, records)
        run.report("missing_value_report", profiling.missing_values, records)
        run.report("central_tendency", profiling.typical_age_and_fare, passengers)

        encoded = run.report("prepare_simple", encode, features)
        run.report(
            "survival_odds_ratios",
            lambda df, _: odds_ratios(fit_model_cached(df)),
            features,
            model_summary,
        )
        run.report("outcome_box_stats", charts.outcome_boxes, features)
        run.report("chi_square_tests", inference.independence_tests, features)
        run.report("welch_t_tests", inference.outcome_mean_tests, features)
        run.report("survival_by_sex_age_class", survival.by_sex_age_and_class, features)

        run.report("pair_plot_densities", charts.pair_plot_densities, encoded)
        run.report("pair_plot_bins", charts.pair_plot_bins, encoded)
        run.report(
            "pair_plot_correlations", inference.key_feature_correlations, encoded
        )
        run.report("correlated_feature_pairs", inference.redundant_features, encoded)
        return run.finish()


def _deduplicate_full_rows(combined: DataFrame) -> DataFrame:
    """Deduplicate on all columns, since a passenger present in both datasets may have rows that differ."""
    return with_derived_columns(deduplicate(combined)).select(*SIMPLE_RECIPE.columns)
