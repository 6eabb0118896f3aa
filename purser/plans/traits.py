"""Row-level derived columns and passenger deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from purser.functions.numeric import cut, finite, flag, party_size, per_unit
from purser.functions.sql import is_finite_sql
from purser.functions.text import extract_token, is_present, recode
from purser.operators.rows import deduplicate
from purser.plans import rules

DERIVED_COLUMNS = (
    "family_size",
    "is_alone",
    "fare_per_person",
    "cabin_available",
    "title",
)


def age_band() -> Column:
    """Bucket `age` into its age band, or null if it is missing or not finite."""
    return when(
        expr(is_finite_sql("age")), cut(col("age"), rules.AGE_BREAKS, rules.AGE_BANDS)
    )


def raw_title() -> Column:
    """Extract the title from `full_name` without recoding it."""
    return extract_token(col("full_name"), rules.TITLE_PATTERN)


def with_family_features(df: DataFrame) -> DataFrame:
    """Add `family_size`, `is_alone` and `fare_per_person`.

    This runs before imputation, so `fare_per_person` is null wherever the raw fare is missing.
    """
    family_size = party_size(col("sibsp"), col("parch"))
    return df.withColumns(
        {
            "family_size": family_size.try_cast("int"),
            "is_alone": flag(family_size == 1),
            "fare_per_person": per_unit(finite(col("fare")), family_size),
        }
    )


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add all `DERIVED_COLUMNS` and `raw_title`, the source of `title`. Spark prunes any that are unused."""
    text_features = {
        "cabin_available": flag(is_present(col("cabin"))),
        "title": recode(col("raw_title"), rules.TITLE_GROUPS),
    }
    return (
        with_family_features(df)
        .withColumn("raw_title", raw_title())
        .withColumns(text_features)
    )


def distinct_passengers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per passenger with the requested raw and derived columns.

    Assumes that rows sharing an id are exact duplicates. Deduplication then needs only the id and the requested
    columns, so names and tickets are neither read nor shuffled unless they are needed.
    """
    source_df = (
        records
        if set(columns) <= set(records.columns)
        else with_derived_columns(records)
    )
    projected_df = source_df.selectExpr(*dict.fromkeys(["passenger_id", *columns]))
    return deduplicate(projected_df).selectExpr(*columns)
