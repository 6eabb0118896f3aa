"""Queries that clean passenger data and report on the effects of cleaning."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from purser.functions.sql import double_sql
from purser.operators.columns import drop_columns
from purser.operators.encoding import distinct_values
from purser.operators.outliers import winsorize, with_fences
from purser.operators.rows import deduplicate
from purser.operators.sketches import approx_quartiles
from purser.parallel import run_concurrently
from purser.plans import cleaning
from purser.plans.profiling import FREE_TEXT_COLUMNS, mask_free_text
from purser.plans.survival import DEMOGRAPHIC_COLUMNS
from purser.queries.inputs import records, staged_passengers
from purser.workspace import new_output_location, materialize, stage


def _audit_and_clean(
    raw_df: DataFrame, clean_fn: Callable[[DataFrame], DataFrame], output: str | None
) -> DataFrame:
    spark = raw_df.sparkSession
    passengers_df = stage(deduplicate(mask_free_text(raw_df)))
    audit_fn = partial(
        cleaning.audit, passengers_df, output or new_output_location(spark)
    )
    return run_concurrently(
        spark,
        partial(clean_fn, drop_columns(passengers_df, FREE_TEXT_COLUMNS)),
        audit_fn,
    )[0]


def clean_grouped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, write missing and invalid value counts, and impute port, fare and age with the grouped strategy."""
    return _audit_and_clean(records(spark, data_dir), cleaning.clean_grouped, output)


def clean_simple(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, write missing value counts, and impute with defaults, the median fare and the most frequent port."""
    return _audit_and_clean(records(spark, data_dir), cleaning.clean_simple, output)


def cleaned_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct class, sex and port values after cleaning, to reveal any remaining unexpected values."""
    return distinct_values(
        cleaning.clean_grouped(
            staged_passengers(spark, data_dir, *DEMOGRAPHIC_COLUMNS)
        ),
        DEMOGRAPHIC_COLUMNS,
    )


def grouped_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group medians used to impute fare and age, with donor and recipient row counts."""
    return cleaning.grouped_fill_values(
        staged_passengers(spark, data_dir, "pclass", "sex", "age", "fare")
    )


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how simple and grouped imputation affect the mean, median and standard deviation of age and fare."""
    return cleaning.compare_strategies(
        staged_passengers(spark, data_dir, "pclass", "sex", "age", "fare")
    )


def impute_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the median fare of passengers on the same ticket."""
    imputed_df = cleaning.fill_fares_by_ticket(
        staged_passengers(spark, data_dir, "passenger_id", "ticket", "fare")
    )
    return imputed_df.select(
        "passenger_id", "ticket", "ticket_median", "fare", "was_filled"
    )


def impute_age_from_nearest_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid ages from the nearest-neighbor donor to preserve the variance of age."""
    passengers_df = staged_passengers(
        spark, data_dir, "passenger_id", "pclass", "sex", "fare", "age"
    )
    return cleaning.fill_ages_from_donors(passengers_df)


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize fares using approximate quartiles, which need one pass where exact quartiles need several."""
    fares_df = cleaning.normalize(
        staged_passengers(spark, data_dir, "passenger_id", "fare")
    )
    quartiles_df = materialize(approx_quartiles(fares_df, ["fare"]))
    q1, q3 = quartiles_df.select("q1", "q3").first() or (None, None)
    fares_with_quartiles_df = fares_df.selectExpr(
        "*", f"{double_sql(q1)} AS q1", f"{double_sql(q3)} AS q3"
    )
    return winsorize(fares_with_quartiles_df, ["fare"], with_fences(quartiles_df))
