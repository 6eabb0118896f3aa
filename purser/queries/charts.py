"""Queries that return the data for histograms, box plots, density curves and the pair plot."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans import charts
from purser.plans.cleaning import clean_grouped, clean_simple
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE, FeatureRecipe
from purser.queries.inputs import key_features, records, staged_passengers


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw ages with five-year bins."""
    return charts.age_histogram(records(spark, data_dir))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw fares with 20 equal-width bins."""
    return charts.fare_histogram(records(spark, data_dir))


def round_edge_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profile histograms of class, outcome, imputed age and sibling count, with round-number bin edges."""
    passengers_df = staged_passengers(
        spark, data_dir, "survived", "pclass", "sex", "age", "sibsp"
    )
    return charts.profile_histograms(clean_grouped(passengers_df))


def fare_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for raw fares by passenger class."""
    return charts.fare_boxes(records(spark, data_dir))


def fare_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers whose raw fare is outside the IQR fences for their class."""
    return charts.fare_outliers(records(spark, data_dir))


def winsorized_box_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare box plot statistics for imputed fare and age before and after winsorization."""
    return charts.clamping_boxes(
        clean_grouped(
            staged_passengers(spark, data_dir, "pclass", "sex", "age", "fare")
        )
    )


def simple_winsorized_box_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winsorization after simple cleaning, whose constant age imputation narrows the IQR and clips more."""
    return charts.clamping_boxes(
        clean_simple(staged_passengers(spark, data_dir, "age", "fare"))
    )


def outcome_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for age and fare by survival outcome."""
    return charts.outcome_boxes(
        clean_simple(staged_passengers(spark, data_dir, "survived", "age", "fare"))
    )


def outcome_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers whose age or fare is outside the IQR fences for their survival outcome."""
    passengers_df = staged_passengers(
        spark, data_dir, "passenger_id", "survived", "age", "fare"
    )
    return charts.outcome_outliers(clean_simple(passengers_df))


def outcome_densities(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe = GROUPED_RECIPE
) -> DataFrame:
    """Estimate density curves for cleaned age and fare by survival outcome."""
    passengers_df = staged_passengers(
        spark, data_dir, "survived", "pclass", "sex", "age", "fare"
    )
    return charts.outcome_densities(recipe.clean(passengers_df))


def simple_outcome_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities by outcome after simple cleaning, whose constant age imputation produces a peak."""
    return outcome_densities(spark, data_dir, SIMPLE_RECIPE)


def pair_plot_densities(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe = SIMPLE_RECIPE
) -> DataFrame:
    """Estimate a density curve for each of the eight key features, for the pair plot diagonal."""
    return charts.pair_plot_densities(key_features(spark, data_dir, recipe))


def grouped_pair_plot_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pair plot's density curves after grouped cleaning."""
    return pair_plot_densities(spark, data_dir, GROUPED_RECIPE)


def pair_plot_bins(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe = SIMPLE_RECIPE
) -> DataFrame:
    """Compute a 20x20 histogram for each pair of key features, for the pair plot's scatter panels."""
    return charts.pair_plot_bins(key_features(spark, data_dir, recipe))


def grouped_pair_plot_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair plot's 2D histograms after grouped cleaning."""
    return pair_plot_bins(spark, data_dir, GROUPED_RECIPE)
