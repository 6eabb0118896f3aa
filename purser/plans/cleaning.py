"""The two ways to clean a list: grouped filling from class and sex, and simple filling with overall values.

Each is learned from a list and can then be applied to that list, another one or a stream. It repairs those of
age, fare and port that the list has, so a report that needs only ages pays only for ages.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from purser.functions.numeric import finite
from purser.functions.text import normalize_case, null_outside_domain, replace_sentinels
from purser.operators.columns import is_missing_sql
from purser.operators.donors import impute_from_donors
from purser.operators.impute import (
    GroupFill,
    column_medians,
    fill_constant,
    impute_mode,
    fit_imputers,
)
from purser.operators.joins import lookup_join
from purser.operators.profile import blank_sql, mode, violation_sql
from purser.operators.quantiles import MEDIAN, column_quantiles
from purser.operators.reshape import reindex_report, aggregate_per_column
from purser.operators.scaling import moments_sql
from purser.parallel import run_concurrently
from purser.plans import rules
from purser.sources.store import StoredTable

log = logging.getLogger(__name__)

CLEANED_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)


def normalize(df: DataFrame) -> DataFrame:
    """Sex in lower case, port in upper case, and null for an age or fare that is not a finite number."""
    repairs = {
        "sex": lambda value: normalize_case(value, "lower"),
        "embarked": lambda value: normalize_case(value, "upper"),
        "age": finite,
        "fare": finite,
    }
    return df.withColumns(
        {name: repairs[name](col(name)) for name in df.columns if name in repairs}
    )


def _nullify_invalid_ports(df: DataFrame) -> DataFrame:
    if "embarked" not in df.columns:
        return df
    return df.withColumn("embarked", null_outside_domain(col("embarked"), rules.PORTS))


def _fill_default_port(df: DataFrame) -> DataFrame:
    if "embarked" not in df.columns:
        return df
    port = replace_sentinels(col("embarked"), rules.UNKNOWN_PORTS, rules.DEFAULT_PORT)
    return df.withColumn("embarked", coalesce(port, lit(rules.DEFAULT_PORT)))


def _port_fill_value(df: DataFrame) -> dict[str, object]:
    return {"embarked": mode(df, "embarked")} if "embarked" in df.columns else {}


def _fare_fill_value(df: DataFrame) -> dict[str, object]:
    return column_medians(df, ["fare"]) if "fare" in df.columns else {}


@dataclass(frozen=True)
class GroupedCleaner:
    """Fills ports with the commonest, fares with the median of the class, ages with that of class and sex."""

    constants: Mapping[str, object]
    fill_values: Mapping[GroupFill, DataFrame]

    @classmethod
    def learn(cls, passengers: DataFrame) -> "GroupedCleaner":
        """Take the statistics from distinct passengers. This runs jobs; `apply` reads nothing."""
        basis = _nullify_invalid_ports(normalize(passengers))
        fills = [fill for fill in rules.GROUP_FILLS if fill.column in basis.columns]
        return cls(
            *fit_imputers(
                basis, fills, ["embarked"] if "embarked" in basis.columns else []
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise and fill a table or a stream. Other columns pass through."""
        cleaned = fill_constant(_nullify_invalid_ports(normalize(df)), self.constants)
        for fill, values in self.fill_values.items():
            cleaned = fill.apply(cleaned, values)
        return cleaned


@dataclass(frozen=True)
class SimpleCleaner:
    """Fills ages and unknown ports with defaults, invalid ports with the commonest, fares with the median."""

    constants: Mapping[str, object]

    @classmethod
    def learn(cls, passengers: DataFrame) -> "SimpleCleaner":
        """Take the statistics from distinct passengers. This runs jobs; `apply` reads nothing."""
        basis = cls._prepare(passengers)
        age = {"age": rules.DEFAULT_AGE} if "age" in basis.columns else {}
        port, fare = run_concurrently(
            basis.sparkSession,
            partial(_port_fill_value, basis),
            partial(_fare_fill_value, basis),
        )
        return cls({**port, **age, **fare})

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise and fill a table or a stream. Other columns pass through."""
        return fill_constant(self._prepare(df), self.constants)

    @staticmethod
    def _prepare(df: DataFrame) -> DataFrame:
        return _nullify_invalid_ports(_fill_default_port(normalize(df)))


def clean_grouped(passengers: DataFrame) -> DataFrame:
    """Clean a list with its own group statistics."""
    return GroupedCleaner.learn(passengers).apply(passengers)


def clean_simple(passengers: DataFrame) -> DataFrame:
    """Clean a list with defaults and its own overall statistics. Impossible values stay."""
    return SimpleCleaner.learn(passengers).apply(passengers)


def clean_counts(counts: DataFrame) -> DataFrame:
    """Grouped cleaning of sex and port, for a table that says in `n` how many passengers each row stands for."""
    return impute_mode(
        _nullify_invalid_ports(normalize(counts)), "embarked", weight="n"
    )


def audit(passengers: DataFrame, output: str) -> None:
    """Store at `output`, and log, what filling is about to hide: each column's null, empty and impossible values."""
    counts = {}
    for field in passengers.schema:
        rule = rules.IMPOSSIBLE_VALUES.get(field.name)
        counts[field.name] = {
            "null_count": f"count_if({is_missing_sql(field)})",
            "blank_count": f"count_if({blank_sql(field)})",
            "impossible_count": (
                f"count_if({violation_sql(field.name, rule)})"
                if rule
                else "bigint(NULL)"
            ),
        }
    report = StoredTable(passengers.sparkSession, output).write(
        aggregate_per_column(passengers, counts).drop("ordinal")
    )
    for name, nulls, blanks, impossible in report.collect():
        log.info(
            "before filling, %s has %d null and %d empty values", name, nulls, blanks
        )
        if rule := rules.IMPOSSIBLE_VALUES.get(name):
            log.info(
                "before filling, %s has %d impossible values (%s)",
                name,
                impossible,
                rule.label,
            )


def grouped_fill_values(passengers: DataFrame) -> DataFrame:
    """The medians that grouped cleaning uses, with the number of rows that give and receive each."""
    basis = normalize(passengers)
    reports = run_concurrently(
        basis.sparkSession, *(partial(fill.report, basis) for fill in rules.GROUP_FILLS)
    )
    fares, ages = (
        rows.withColumn("column_name", lit(fill.column))
        for fill, rows in zip(rules.GROUP_FILLS, reports)
    )
    both = ages.unionByName(fares, allowMissingColumns=True)
    return both.select(
        "column_name", "pclass", "sex", "donors", "recipients", "fill_value"
    )


def fill_fares_by_ticket(passengers: DataFrame) -> DataFrame:
    """Fill null and zero fares with the median of the booking, which every row gets as `ticket_median`."""
    booked = passengers.withColumn("booking", expr("nullif(ticket, '')"))
    filled = GroupFill.for_sentinel("fare", ["booking"]).trace(booked)
    return filled.withColumnRenamed("fill_value", "ticket_median").drop("booking")


def fill_ages_from_donors(passengers: DataFrame) -> DataFrame:
    """Give each unknown or impossible age that of the passenger of the same class and sex with the closest fare.

    Fares are filled first, as in grouped cleaning. `donor_id` names the passenger whose age was taken.
    """
    basis, (fares, ages) = normalize(passengers), rules.GROUP_FILLS
    priced = fares.apply(basis, fares.learn(basis))
    return impute_from_donors(
        priced, "age", ages.donor, ages.keys, "fare", "passenger_id"
    )


def compare_strategies(passengers: DataFrame) -> DataFrame:
    """Centre and spread of age and fare under each way of filling, and how many values each one changes."""
    strategies = {"none": normalize, "simple": clean_simple, "grouped": clean_grouped}
    recorded = passengers.withColumns(
        {f"recorded_{name}": finite(col(name)) for name in ("age", "fare")}
    )
    filled = run_concurrently(
        passengers.sparkSession,
        *(partial(clean, recorded) for clean in strategies.values()),
    )
    rows = reduce(
        DataFrame.union,
        (df.withColumn("strategy", lit(name)) for name, df in zip(strategies, filled)),
    )

    keys = ["strategy", "column_name"]
    pairs = "stack(2, 'age', age, recorded_age, 'fare', fare, recorded_fare) AS (column_name, value, recorded)"
    measures = {**moments_sql("value"), "changed": "count_if(NOT value <=> recorded)"}
    aggregates = (expr(f"{sql} AS {name}") for name, sql in measures.items())
    described = rows.selectExpr("strategy", pairs).groupBy(*keys).agg(*aggregates)
    report = lookup_join(
        described,
        column_quantiles(rows, ["age", "fare"], MEDIAN, ["strategy"]).drop("n"),
        keys,
    )
    expected = [
        (strategy, column) for strategy in strategies for column in ("age", "fare")
    ]
    ordered = report.select(*keys, "n", "changed", "mean", "median", "sd")
    return reindex_report(ordered, keys, expected, counts=["n", "changed"])
