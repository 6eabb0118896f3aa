"""Survival rates, shares and crosstabs. A `weight` column holds the number of passengers each row represents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from purser.functions.text import is_present
from purser.operators.frequencies import (
    crosstab,
    crosstab_percent,
    frequency,
    group_rate,
    grouped_counts,
    share_within,
)
from purser.operators.joins import lookup_join
from purser.plans import rules
from purser.plans.cleaning import clean_grouped, clean_simple, normalize
from purser.plans.traits import age_band
from purser.workspace import create_local_df

# Columns that are cross-tabulated against the outcome, and columns whose outcome shares are charted.
DEMOGRAPHIC_COLUMNS = ("pclass", "sex", "embarked")
FAMILY_AND_TITLE_COLUMNS = ("parch", "sibsp", "is_alone", "title")


def _labelled_survival_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    rates_df = group_rate(df, keys, "survived")
    return rates_df.selectExpr(
        *keys, "n", "labelled", "rate AS survival_rate", "rate_label"
    )


def _strict_survival_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute rates for data that should be fully labelled. A group with null labels gets a null rate to avoid bias."""
    rates_df = group_rate(df, keys, "survived", skip_nulls=False)
    return rates_df.selectExpr(
        *keys, "n", "positives AS survivors", "rate AS survival_rate", "rate_label"
    )


def by_age_and_class(cleaned: DataFrame) -> DataFrame:
    """Return the passenger count, survivor count and survival rate by age band and class."""
    return _strict_survival_rates(
        cleaned.withColumn("age_group", age_band()), ["age_group", "pclass"]
    )


def by_sex_age_and_class(cleaned: DataFrame) -> DataFrame:
    """Return the passenger count, survivor count and survival rate by sex, age band and class."""
    return _strict_survival_rates(
        cleaned.withColumn("age_group", age_band()), ["sex", "age_group", "pclass"]
    )


def survival_by_imputation_strategy(passengers: DataFrame) -> DataFrame:
    """Return the survival rate of labelled rows by sex, age band and class, for each imputation strategy."""
    simple_df = clean_simple(passengers).withColumn("strategy", lit("simple"))
    combined_df = simple_df.unionByName(
        clean_grouped(passengers).withColumn("strategy", lit("grouped"))
    )
    return _labelled_survival_rates(
        combined_df.withColumn("age_group", age_band()),
        ["strategy", "sex", "age_group", "pclass"],
    )


def raw_by_port_and_sex(records: DataFrame) -> DataFrame:
    """Return the survival rate of labelled rows by valid port and sex, before imputation."""
    return _labelled_survival_rates(
        normalize(records).filter(col("embarked").isin(*rules.PORTS)),
        ["embarked", "sex"],
    )


def raw_by_class_and_age(records: DataFrame) -> DataFrame:
    """Return the survival rate of labelled rows by class and age band. Missing ages form their own group."""
    return _labelled_survival_rates(
        records.withColumn("age_group", age_band()), ["pclass", "age_group"]
    )


def raw_outcome_by_sex(records: DataFrame) -> DataFrame:
    """Count rows by outcome and sex without normalizing, to expose inconsistent spellings."""
    return grouped_counts(records, ["survived", "sex"])


def survival_by_ticket(passengers: DataFrame) -> DataFrame:
    """Return the passenger count, survival rate and share of all ticketed passengers for each ticket."""
    ticketed_df = passengers.filter(is_present(col("ticket")))
    total_count = ticketed_df.agg(count("*")).scalar()
    return (
        _labelled_survival_rates(ticketed_df, ["ticket"])
        .drop("rate_label")
        .withColumn("share", col("n") / total_count)
    )


def category_shares(
    cleaned: DataFrame, ports: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the count, share and display label of each outcome, class, sex and port."""
    label_rows = [
        (column, *entry)
        for column, labels in rules.DISPLAY_LABELS.items()
        for entry in labels.items()
    ]
    port_labels_df = ports.filter(col("port_code").isin(*rules.PORTS)).selectExpr(
        "'embarked'", "port_code", "port_name"
    )
    labels_df = create_local_df(
        cleaned.sparkSession,
        label_rows,
        "column_name string, level string, label string",
    )
    counts_df = frequency(cleaned, ["survived", *DEMOGRAPHIC_COLUMNS], weight)
    shares_df = lookup_join(
        counts_df, labels_df.union(port_labels_df), ["column_name", "level"]
    )
    return shares_df.select("column_name", "level", "label", "n", "share")


def outcome_crosstabs(cleaned: DataFrame, weight: str | None = None) -> DataFrame:
    """Cross-tabulate class, sex and port against the outcome, as counts and percentages of all passengers."""
    return crosstab(cleaned, DEMOGRAPHIC_COLUMNS, "survived", weight)


def outcome_percent_matrix(cleaned: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the percentages of `outcome_crosstabs`, pivoted to one column per outcome."""
    return crosstab_percent(
        cleaned,
        DEMOGRAPHIC_COLUMNS,
        "survived",
        {0: "died_pct", 1: "survived_pct"},
        weight,
    )


def outcome_shares(passengers: DataFrame) -> DataFrame:
    """Return the share of each outcome within each level of the `FAMILY_AND_TITLE_COLUMNS`."""
    return share_within(passengers, FAMILY_AND_TITLE_COLUMNS, "survived")
