"""Filtering, appending and deduplicating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, struct

from purser.functions.sql import quoted
from purser.operators.columns import is_missing_sql


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Return the rows that satisfy every condition. A condition that evaluates to null drops the row."""
    for condition in conditions:
        df = df.filter(condition)
    return df


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Unlike `dropna`, the null checks are pushed down to the scan."""
    fields = df.schema if columns is None else [df.schema[name] for name in columns]
    return filter_rows(df, *(f"NOT {is_missing_sql(field)}" for field in fields))


def check_same_columns(df: DataFrame, other: DataFrame) -> None:
    """Raise `ValueError` unless both DataFrames have the same column names and types, ignoring order."""
    if differences := sorted(set(df.dtypes) ^ set(other.dtypes)):
        raise ValueError(f"the tables do not have the same columns: {differences}")


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Union two DataFrames by column name. Types must match exactly and are never widened."""
    check_same_columns(df, other)
    return df.unionByName(other)


def deduplicate(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Remove duplicate rows, optionally adding each row's occurrence count in a column named by `copies`.

    Nulls compare equal, as do NaNs. Duplicates are combined map-side before the shuffle, so a heavily repeated row
    does not cause skew.
    """
    if copies is None:
        return df.distinct()
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(copies))


def get_latest_versions(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_columns` with null treated as oldest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of its input size.
    """
    value_columns = [quoted(name) for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(*version_columns)).alias("latest")
    )
    return latest.select(key, "latest.*").select(*map(quoted, df.columns))
