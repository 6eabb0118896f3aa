"""Derive features from cleaned passenger data and encode them as a model-ready numeric table."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import log1p

from purser.functions.sql import finite_sql
from purser.operators import factors
from purser.operators.encoding import (
    Levels,
    discover_levels,
    indicator_dictionary,
    one_hot,
    one_hot_sparse,
)
from purser.operators.outliers import winsorize, with_fences
from purser.operators.quantiles import QUARTILES, column_quantiles
from purser.operators.reshape import aggregate_per_column
from purser.operators.scaling import moments_sql, standardize
from purser.plans import rules
from purser.plans.cleaning import (
    CLEANED_COLUMNS,
    GroupedCleaner,
    clean_grouped,
    clean_simple,
)
from purser.plans.traits import (
    DERIVED_COLUMNS,
    age_band,
    distinct_passengers,
    with_family_features,
)
from purser.sources.schemas import PASSENGER_SCHEMA, enforce_schema
from purser.sources.store import StoredTable
from purser.workspace import stage

log = logging.getLogger(__name__)

CATEGORIES = tuple(rules.CATEGORY_LEVELS)
LEVEL_ORDERS = {"age_group": rules.AGE_BANDS}

# Categorical columns whose levels are stored with the feature table, in sort key order.
ORDERED_CATEGORIES = ("age_group", "pclass", "sex", "embarked")


class FeatureRecipe(NamedTuple):
    """A feature pipeline, defined by its cleaning function and required input columns."""

    clean: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]

    def features(self, passengers: DataFrame) -> DataFrame:
        """Clean deduplicated passengers and derive their features."""
        return derive_features(
            self.clean(with_family_features(passengers.selectExpr(*self.columns)))
        )

    def features_from_records(self, records: DataFrame) -> DataFrame:
        """Enforce the schema on raw records, deduplicate them and pass them to `features`."""
        validated_df = enforce_schema(records, PASSENGER_SCHEMA, "the passenger list")
        return self.features(stage(distinct_passengers(validated_df, self.columns)))


# To minimize shuffle size, features of long text columns are derived before deduplication and family features after.
GROUPED_RECIPE = FeatureRecipe(clean_grouped, (*CLEANED_COLUMNS, "title"))
SIMPLE_RECIPE = FeatureRecipe(
    clean_simple, (*CLEANED_COLUMNS, "title", "cabin_available")
)


def fit_fences(cleaned: DataFrame) -> DataFrame:
    """Compute outlier fences and scaling moments in the same passes, returning one row each for fare and age."""
    return with_fences(
        column_quantiles(cleaned, ["fare", "age"], QUARTILES, moments=True)
    )


def _collect_moments(fences_df: DataFrame) -> dict[str, Row]:
    return {row.column_name: row for row in fences_df.collect()}


def with_features(cleaned: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Add winsorized fare and age, log fare, standardized age and age band, using the statistics from `fit_fences`."""
    scaled_df = standardize(
        winsorize(cleaned, ["fare", "age"], fences_df),
        ["age"],
        _collect_moments(fences_df),
        suffix="_scaled",
    )
    return scaled_df.withColumns({"fare_log": log1p("fare"), "age_group": age_band()})


def derive_features(cleaned: DataFrame) -> DataFrame:
    """Build the feature table with fences fitted on `cleaned`, placing any `DERIVED_COLUMNS` after the numeric features."""
    features = with_features(cleaned, fit_fences(cleaned))
    derived_cols = [name for name in DERIVED_COLUMNS if name in cleaned.columns]
    return features.selectExpr(
        *CLEANED_COLUMNS,
        "fare_w",
        "age_w",
        "fare_log",
        "age_scaled",
        *derived_cols,
        "age_group"
    )


def encode(features: DataFrame, levels: Levels = rules.CATEGORY_LEVELS) -> DataFrame:
    """One-hot encode the categorical columns, log the new column names, and add z-scores of the numeric features."""
    one_hot_df = one_hot(features, levels)
    log.info(
        "added indicator columns: %s",
        [name for name in one_hot_df.columns if name not in features.columns],
    )
    return standardize(one_hot_df, rules.SCALED_FEATURES)


def encode_discovered(features: DataFrame) -> DataFrame:
    """Run `encode` with all levels found in the data, including an indicator for each category's missing values."""
    return encode(features, discover_levels(features, CATEGORIES, LEVEL_ORDERS))


def prepare_features(
    records: DataFrame, recipe: FeatureRecipe, output: str
) -> DataFrame:
    """Build the model-ready table from raw records, write it to `output` and return the written rows."""
    return StoredTable(records.sparkSession, output).write(
        encode(recipe.features_from_records(records))
    )


def encode_sparse(features: DataFrame, dictionary_path: str) -> DataFrame:
    """Return a sparse one-hot encoding with only each passenger's active indicators, for any number of levels.

    The names and indices of all indicators are written as a table to `dictionary_path`.
    """
    table = StoredTable(features.sparkSession, dictionary_path)
    dictionary_df = table.write(
        indicator_dictionary(features, CATEGORIES, LEVEL_ORDERS)
    )
    log.info("the added indicators are listed in %s", table.folder())
    return one_hot_sparse(features, CATEGORIES, dictionary_df, keep=["passenger_id"])


def store_with_levels(features: DataFrame, path: str) -> None:
    """Overwrite the feature table at `path`, storing the ordered levels of the `ORDERED_CATEGORIES` with it."""
    factors.write_factors(
        factors.as_factors(features, ORDERED_CATEGORIES, LEVEL_ORDERS), path
    )


def encode_stored_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `store_with_levels` and encode it using only its stored levels.

    Numbers the rows in level order, adds ordinal codes and one-hot encodes `age_group`.
    """
    stored_df = factors.read_factors(spark, path).select(
        "passenger_id", *ORDERED_CATEGORIES
    )
    numbered_df = factors.number_by_levels(
        stored_df, ORDERED_CATEGORIES, tiebreak=["passenger_id"]
    )
    coded_df = factors.with_factor_codes(
        numbered_df.select("passenger_id", "row_no", *ORDERED_CATEGORIES)
    )
    return factors.one_hot_factors(coded_df, ["age_group"], drop_source=False)


def prepare_from_training(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Impute, winsorize and standardize holdout age and fare using only training statistics, to avoid data leakage."""
    numeric_cols = ["age", "fare"]
    cleaner = GroupedCleaner.learn(train_df)
    fences_df = fit_fences(cleaner.apply(train_df))
    return standardize(
        winsorize(cleaner.apply(holdout_df), numeric_cols, fences_df),
        numeric_cols,
        _collect_moments(fences_df),
    )


def check_scaling(encoded: DataFrame) -> DataFrame:
    """Summarize each z-score column and its source. A correctly scaled column has mean 0 and standard deviation 1."""

    def build_metrics(scaled_column: str) -> dict[str, str]:
        source_moments, scaled_moments = (
            moments_sql(finite_sql(name))
            for name in (scaled_column.removesuffix("_z"), scaled_column)
        )
        return {
            "n": source_moments["n"],
            "source_mean": source_moments["mean"],
            "source_sd": source_moments["sd"],
            "z_min": scaled_moments["min_value"],
            "z_max": scaled_moments["max_value"],
            "z_mean": scaled_moments["mean"],
            "z_sd": scaled_moments["sd"],
        }

    report_df = aggregate_per_column(
        encoded,
        {name: build_metrics(name) for name in encoded.columns if name.endswith("_z")},
    )
    name_exprs = (
        "column_name AS scaled_column",
        "regexp_replace(column_name, '_z$', '') AS source_column",
    )
    return report_df.selectExpr(*name_exprs, "* EXCEPT (column_name, ordinal)")
