"""Per-column profiling reports: schema, summary statistics, missing values, rule violations and distinct counts."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, element_at, expr, lit
from pyspark.sql.types import StringType, StructField

from purser.functions.sql import is_finite_sql, quoted
from purser.functions.text import translate
from purser.operators.columns import type_family, numeric_columns, is_missing_sql
from purser.operators.frequencies import grouped_counts
from purser.operators.joins import lookup_join
from purser.operators.ordering import head
from purser.operators.quantiles import MEDIAN, QUARTILES, column_quantiles
from purser.operators.reshape import (
    reindex_column_report,
    aggregate_per_column,
    unpivot_numeric,
)
from purser.parallel import run_concurrently
from purser.workspace import create_local_df

SUMMARY_STATS = ("min_value", "q1", "median", "mean", "q3", "max_value", "sd")

_ZERO_COUNT_COLUMN = "_zeros"


class ValidationRule(NamedTuple):
    """A check on a numeric column: its label in reports, and a SQL condition that is true for invalid values."""

    label: str
    condition: str


def describe_schema(df: DataFrame) -> DataFrame:
    """Return `(column_name, ordinal, kind, row_count)` for every column."""
    counts_df = aggregate_per_column(
        df, {name: {"row_count": "count(*)"} for name in df.columns}
    )
    return _with_column_kinds(counts_df, df)


def summarize(df: DataFrame) -> DataFrame:
    """Return `describe_schema` plus `n`, `null_count` and exact statistics of each numeric column's finite values.

    The statistics are `min_value, q1, median, mean, q3, max_value, sd`. NaN and infinities count as null.
    """
    # A constant zero column provides the row count, so an all-numeric table is scanned only for its quantiles.
    numeric = numeric_columns(df)
    non_numeric = [name for name in df.columns if name not in numeric]
    numeric_stats_df, non_null_counts = run_concurrently(
        df.sparkSession,
        partial(
            column_quantiles,
            df.withColumn(_ZERO_COUNT_COLUMN, lit(0)),
            [*numeric, _ZERO_COUNT_COLUMN],
            QUARTILES,
            moments=True,
        ),
        (
            df.selectExpr(*(f"count({quoted(name)})" for name in non_numeric)).first
            if non_numeric
            else tuple
        ),
    )
    stats_by_column = {
        row.column_name: row.asDict() for row in numeric_stats_df.collect()
    }
    stats_by_column |= {name: {"n": n} for name, n in zip(non_numeric, non_null_counts)}
    row_count = stats_by_column.get(_ZERO_COUNT_COLUMN, {"n": 0})["n"]
    rows = []
    for ordinal, field in enumerate(df.schema, 1):
        stats = stats_by_column.get(field.name, {"n": 0})
        counts = row_count, stats["n"], row_count - stats["n"]
        rows.append(
            (
                field.name,
                ordinal,
                type_family(field.dataType),
                *counts,
                *map(stats.get, SUMMARY_STATS),
            )
        )
    base_schema = "column_name string, ordinal int, kind string, row_count long, n long, null_count long"
    return create_local_df(
        df.sparkSession,
        rows,
        ", ".join([base_schema, *(f"{name} double" for name in SUMMARY_STATS)]),
    )


def _with_column_kinds(report: DataFrame, df: DataFrame) -> DataFrame:
    kind = element_at(
        lit([type_family(field.dataType) for field in df.schema]), col("ordinal")
    )
    return report.select(
        "column_name", "ordinal", kind.alias("kind"), *report.columns[2:]
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return `describe_schema` plus each column's `null_count`. NaN counts as null; empty strings do not."""
    metrics = {
        field.name: {
            "row_count": "count(*)",
            "null_count": f"count_if({is_missing_sql(field)})",
        }
        for field in df.schema
    }
    return _with_column_kinds(aggregate_per_column(df, metrics), df)


def blank_sql(field: StructField) -> str:
    """Return a SQL condition that is true when the column is an empty string."""
    return (
        f"({quoted(field.name)} <=> '')"
        if isinstance(field.dataType, StringType)
        else "false"
    )


def missing_report(
    df: DataFrame, only_missing: bool = False, copies: str | None = None
) -> DataFrame:
    """Return each column's `null_count`, `blank_count` and their sum `missing`, ranked most missing first in `row_no`.

    For deduplicated input, `copies` names the column with each row's occurrence count. The counts then reflect
    the original rows, and an extra `missing_distinct` column gives the count over distinct rows.
    """
    weight = "1" if copies is None else quoted(copies)
    metrics = {}
    for field in df.schema:
        if field.name != copies:
            checks = {
                "null_count": is_missing_sql(field),
                "blank_count": blank_sql(field),
            }
            checks["missing"] = " OR ".join(checks.values())
            metrics[field.name] = {
                name: f"nvl(sum(if({check}, {weight}, 0)), 0)"
                for name, check in checks.items()
            }
            if copies is not None:
                metrics[field.name][
                    "missing_distinct"
                ] = f"count_if({checks['missing']})"
    ranked_df = head(
        aggregate_per_column(df, metrics), ["missing"], len(metrics), True, ["ordinal"]
    )
    report = ranked_df.select(*ranked_df.columns[1:], "row_no").drop("ordinal")
    return report.filter("missing > 0") if only_missing else report


def violation_sql(column: str, rule: ValidationRule) -> str:
    """Return a SQL condition that is true when the column is finite and violates the rule."""
    return f"({is_finite_sql(column)} AND ({rule.condition}))"


def rule_violations(df: DataFrame, rules: Mapping[str, ValidationRule]) -> DataFrame:
    """Return `(column_name, rule, violations)` for each column's rule."""
    counts = {
        name: {"violations": f"count_if({violation_sql(name, rule)})"}
        for name, rule in rules.items()
    }
    label = translate(
        col("column_name"), {name: rule.label for name, rule in rules.items()}
    )
    return aggregate_per_column(df, counts).select(
        "column_name", label.alias("rule"), "violations"
    )


def mode(df: DataFrame, column: str, weight: str | None = None) -> object:
    """Return the column's most frequent non-missing value, or None if it has none. Ties resolve to the smallest.

    `weight` names a column of frequency weights.
    """
    non_missing_df = df.filter(f"NOT {is_missing_sql(df.schema[column])}")
    top_row = (
        grouped_counts(non_missing_df, [quoted(column)], weight)
        .toDF("value", "n")
        .orderBy(desc("n"), "value")
        .first()
    )
    return None if top_row is None else top_row.value


def central_tendency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(column_name, n, mean, median, mode, mode_count)` over each column's finite values."""
    frequencies = (
        unpivot_numeric(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("times"))
    )
    stats_df = frequencies.groupBy("column_name").agg(
        expr("sum(times) AS n"),
        expr("sum(value * times) / sum(times) AS mean"),
        expr("max_by(value, struct(times, -value)) AS mode"),
        expr("max(times) AS mode_count"),
    )
    joined_df = lookup_join(
        stats_df, column_quantiles(df, columns, MEDIAN).drop("n"), ["column_name"]
    )
    report = joined_df.select(
        "column_name", "n", "mean", "median", "mode", "mode_count"
    )
    return reindex_column_report(report, columns, counts=["n", "mode_count"])


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return `(column_name, distinct_count)` with exact counts. Null and NaN each count as one distinct value.

    Each column is scanned and deduplicated separately, which amounts to one full scan of a columnar table. With a
    shared hash table, as in `count_distinct` over several columns, high-cardinality columns such as names and IDs
    displace the low-cardinality ones.

    Each column is also counted before the union. Shuffles read by the same stage are allocated tasks by compressed
    size, which would leave all the values of a narrow column, such as IDs, to one or two tasks.
    """
    counts = (
        df.selectExpr(quoted(name)).distinct().select(lit(name), count("*"))
        for name in df.columns
    )
    return reduce(DataFrame.union, counts).toDF("column_name", "distinct_count")
