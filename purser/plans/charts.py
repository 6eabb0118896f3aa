"""Data for the study's charts, as tables small enough for any plotting tool."""

from pyspark.sql import DataFrame

from purser.operators.density import density
from purser.operators.histograms import (
    histogram_by_count,
    histogram_by_width,
    pairwise_bin_counts,
    pretty_histograms,
)
from purser.operators.outliers import box_outliers, box_stats, winsorize
from purser.operators.reshape import unpivot_numeric
from purser.operators.rows import deduplicate
from purser.plans import rules

AGE_BIN_YEARS = 5
RANGE_BINS = 20

# (column, target bin count) for each histogram in the passenger profile.
PROFILE_HISTOGRAMS = (
    ("pclass", 9),
    ("survived", 9),
    ("age", 9),
    ("sibsp", 9),
    ("age", 8),
)


def age_histogram(records: DataFrame) -> DataFrame:
    """Compute a histogram of raw ages with five-year bins."""
    return histogram_by_width(records, "age", AGE_BIN_YEARS)


def fare_histogram(records: DataFrame) -> DataFrame:
    """Compute a histogram of raw fares with 20 bins across their range."""
    return histogram_by_count(records, "fare", RANGE_BINS)


def profile_histograms(cleaned: DataFrame) -> DataFrame:
    """Compute histograms of class, survival, age and sibling count with rounded bin edges."""
    return pretty_histograms(cleaned, PROFILE_HISTOGRAMS)


def fare_boxes(records: DataFrame) -> DataFrame:
    """Compute box plot statistics of raw fares by class."""
    return box_stats(records, ["fare"], by=["pclass"]).drop("column_name")


def fare_outliers(records: DataFrame) -> DataFrame:
    """Return the deduplicated outliers for `fare_boxes`, with each one's row count in `copies`."""
    return deduplicate(
        box_outliers(
            records.select("passenger_id", "pclass", "fare"), "fare", ["pclass"]
        ),
        "copies",
    )


def clamping_boxes(cleaned: DataFrame) -> DataFrame:
    """Compute box plot statistics of fare and age before and after winsorizing, reusing any existing `_w` columns."""
    cols_to_winsorize = [
        name for name in ("fare", "age") if f"{name}_w" not in cleaned.columns
    ]
    return box_stats(
        winsorize(cleaned, cols_to_winsorize) if cols_to_winsorize else cleaned,
        ["fare", "age", "fare_w", "age_w"],
    )


def outcome_boxes(cleaned: DataFrame) -> DataFrame:
    """Compute box plot statistics of age and fare by survival outcome."""
    return box_stats(cleaned, ["age", "fare"], by=["survived"])


def outcome_outliers(cleaned: DataFrame) -> DataFrame:
    """Return the outliers for `outcome_boxes`."""
    unpivoted_df = unpivot_numeric(
        cleaned, ["age", "fare"], ["passenger_id", "survived"]
    )
    values_df = unpivoted_df.selectExpr(
        "column_name AS measure", "passenger_id", "survived", "value"
    )
    return box_outliers(values_df, "value", ["measure", "survived"]).withColumnRenamed(
        "measure", "column_name"
    )


def outcome_densities(cleaned: DataFrame) -> DataFrame:
    """Estimate density curves of age and fare by survival outcome."""
    return density(cleaned, ["age", "fare"], by=["survived"])


def pair_plot_densities(encoded: DataFrame) -> DataFrame:
    """Estimate density curves for the diagonal of the pair plot."""
    return density(encoded, rules.KEY_FEATURES)


def pair_plot_bins(encoded: DataFrame) -> DataFrame:
    """Compute 2D bin counts for the scatter panels of the pair plot."""
    return pairwise_bin_counts(encoded, rules.KEY_FEATURES, RANGE_BINS)
