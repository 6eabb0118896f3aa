"""Skew-aware lookup and enrichment joins for large tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructType

from purser.functions.sql import literal_sql, quoted
from purser.operators.skew import HotKeys
from purser.workspace import create_local_df, collect_if_small, materialize

# For lookup tables up to this many rows, an inline CASE expression is faster than a hash join.
INLINE_ROWS = 16

# A key with more rows than this is a hot key, and its rows are never shuffled to a single task.
HOT_KEY_ROWS = 10_000

# Hot keys cannot be detected up front in a stream, so every key is salted into this many buckets.
STREAM_SALTS = 16


def lookup_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `df` to a lookup `table` that has at most one row per key.

    The join is null-safe, consistent with `groupBy`, so group aggregates can be joined back to their rows.
    The strategy depends on the size of `table`. A tiny table is inlined as an expression and a small one is
    broadcast, so `df` is not shuffled and skew has no effect. A larger table uses a shuffle join with the hot
    keys of `df` salted (all keys if `df` is streaming). The size check evaluates `table`, so pass an
    expensive one through `purser.workspace.materialize` first.
    """
    rows = collect_if_small(table)
    has_simple_types = all(
        isinstance(field.dataType, (NumericType, StringType)) for field in table.schema
    )
    if rows is not None and len(rows) <= INLINE_ROWS and has_simple_types:
        return _inline_lookup(df, rows, table.schema, keys)
    return _join_by_size(df, table, rows, keys, "left", "true")


def null_safe_inner_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Inner join on `keys` and a SQL condition, with the same null-safe matching and size check as `lookup_join`."""
    return _join_by_size(df, table, collect_if_small(table), keys, "inner", condition)


def _join_by_size(
    df: DataFrame,
    table: DataFrame,
    rows: list[Row] | None,
    keys: Sequence[str],
    how: str,
    condition: str,
) -> DataFrame:
    if rows is not None:
        return _null_safe_join(
            df,
            broadcast(create_local_df(df.sparkSession, rows, table.schema)),
            keys,
            how,
            condition,
        )
    # Map columns cannot be hashed, so exclude them from the salt.
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if "map<" not in field.dataType.simpleString()
    ]
    if df.isStreaming:
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(*hash_cols), lit(STREAM_SALTS))
        )
        replicated_df = table.withColumn(
            "_salt", expr(f"explode(sequence(0L, {STREAM_SALTS - 1}))")
        )
    else:
        hot_keys = HotKeys.of(df, [quoted(key) for key in keys])
        # Include the partition ID in the hash so exact duplicates in different partitions can get different salts.
        salted_df = hot_keys.salted(
            df.withColumn("_task", spark_partition_id()), [*hash_cols, "_task"]
        )
        replicated_df = hot_keys.replicated(table)
    return _null_safe_join(
        salted_df, replicated_df, [*keys, "_salt"], how, condition
    ).drop("_salt", "_task")


def _null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, condition: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    key_conditions = [
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        table.withColumnsRenamed(key_aliases),
        expr(" AND ".join([*key_conditions, f"({condition})"])),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def _inline_lookup(
    df: DataFrame, rows: list[Row], schema: StructType, keys: Sequence[str]
) -> DataFrame:
    literal_rows = [
        {
            field.name: literal_sql(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    conditions = [
        " AND ".join(f"{quoted(key)} <=> {row[key]}" for key in keys)
        for row in literal_rows
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate([*conditions, "true"])
    )
    columns = []
    for field in schema:
        if field.name not in keys:
            values = [
                *(row[field.name] for row in literal_rows),
                literal_sql(None, field.dataType),
            ]
            columns.append(
                f"array({', '.join(values)})[_lookup_row] AS {quoted(field.name)}"
            )
    return df.selectExpr("*", f"CASE {when_clauses} END AS _lookup_row").selectExpr(
        "* EXCEPT (_lookup_row)", *columns
    )


class HotKeySplit(NamedTuple):
    """The keys with more than `HOT_KEY_ROWS` rows, the rows with those keys, and the remaining rows."""

    hot_keys: DataFrame
    hot_rows: DataFrame
    ordinary_rows: DataFrame


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeySplit:
    """Count rows per key, including null keys, and split the rows with hot keys from the rest."""
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys_df = materialize(key_counts_df.filter(col("_size") > HOT_KEY_ROWS))
    flagged_df = lookup_join(df, hot_keys_df, keys)
    parts = (
        hot_keys_df,
        flagged_df.filter("_size IS NOT NULL"),
        flagged_df.filter("_size IS NULL"),
    )
    return HotKeySplit(*(part.drop("_size") for part in parts))


def consensus_values(df: DataFrame, on: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per key with each column's single distinct non-null value, or null if there are none or several.

    `<column>_conflicts` is true when there are several, and `row_count` is the number of rows for the key.
    """
    aggregates = ["count(*) AS row_count"]
    for column in columns:
        name = quoted(column)
        aggregates += [
            f"if(min({name}) = max({name}), min({name}), NULL) AS {name}",
            f"NOT min({name}) <=> max({name}) AS {quoted(column + '_conflicts')}",
        ]
    return df.groupBy(on).agg(*map(expr, aggregates))


def enrich_by_key(
    df: DataFrame, other: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Left join `columns` from another large table by key, without duplicating or dropping rows.

    A row gets null where `other` has no value or conflicting values for its key. Hot keys are handled
    separately, because adaptive query execution (AQE) cannot split a skewed join against an aggregate.
    """

    def deduplicate_by_key(source_df: DataFrame) -> DataFrame:
        return consensus_values(
            source_df.filter(col(on).isNotNull()), on, columns
        ).select(on, *columns)

    split = split_hot_keys(df, [on])
    enriched_df = split.ordinary_rows.join(deduplicate_by_key(other), on, "left")
    if not split.hot_keys.isEmpty():
        hot_values_df = materialize(
            deduplicate_by_key(null_safe_inner_join(other, split.hot_keys, [on]))
        )
        enriched_df = enriched_df.unionByName(
            lookup_join(split.hot_rows, hot_values_df, [on])
        )
    return enriched_df
