"""Categorical encoding: ordered levels, integer codes and one-hot indicator columns.

Levels are sorted by value (numbers numerically, strings by code point), unless `orders` specifies an order
for the column or its metadata defines one, as for factors in `purser.operators.factors`. Nulls sort last.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, when

from purser.functions.sql import literal_sql, quoted
from purser.functions.text import translate
from purser.operators.columns import numeric_columns
from purser.operators.frequencies import level_counts
from purser.operators.joins import lookup_join, null_safe_inner_join
from purser.operators.ordering import with_row_numbers, sort_rows
from purser.operators.reshape import unpivot_categorical
from purser.workspace import all_rows, materialize

Levels = Mapping[str, Sequence[str | None]]

# Label used for the null level in indicator names.
NULL_LEVEL = "NA"

# Column metadata key that stores the ordered list of levels.
LEVELS_METADATA_KEY = "levels"


def _level_sort_keys(
    df: DataFrame, columns: Sequence[str], orders: Levels | None
) -> list[Column]:
    """Return sort keys that order the output of `level_counts` by column, then by level."""
    name, level = col("column_name"), col("level")
    metadata_orders = {
        field.name: field.metadata[LEVELS_METADATA_KEY]
        for field in df.schema
        if LEVELS_METADATA_KEY in field.metadata
    }
    orders = {**metadata_orders, **(orders or {})}
    explicit_sort_keys = [
        when(
            name == column,
            translate(level, {value: index for index, value in enumerate(order)}),
        )
        for column, order in orders.items()
    ]
    numeric_cols = [
        column
        for column in numeric_columns(df)
        if column in columns and column not in orders
    ]
    numeric_sort_key = when(name.isin(numeric_cols), level.try_cast("double"))
    return [
        array_position(lit(list(columns)), name),
        coalesce(*explicit_sort_keys, numeric_sort_key),
        level,
    ]


def _rank_levels(
    df: DataFrame, columns: Sequence[str], orders: Levels | None
) -> tuple[DataFrame, dict]:
    """Return `level_counts` with a global `row_no`, and the row number of each column's first non-null level."""
    ranked_df = with_row_numbers(
        level_counts(df, columns), _level_sort_keys(df, columns, orders)
    )
    first_rows_df = (
        ranked_df.filter("level IS NOT NULL")
        .groupBy("column_name")
        .agg(F.min("row_no"))
    )
    return ranked_df, dict(first_rows_df.collect())


def distinct_values(
    df: DataFrame, columns: Sequence[str], orders: Levels | None = None
) -> DataFrame:
    """Return `(column_name, level, code, n)` per distinct value; `code` numbers a column's non-null levels from 1."""
    ranked_df, first_row_numbers = _rank_levels(df, columns, orders)
    code = when(
        col("level").isNotNull(),
        col("row_no") - translate(col("column_name"), first_row_numbers) + 1,
    )
    return ranked_df.select("column_name", "level", code.alias("code"), "n")


def with_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label-encode each column as `<column>_code`, using the codes from `distinct_values`."""
    codes_df = materialize(distinct_values(df, columns))
    for column in columns:
        column_codes_df = codes_df.filter(col("column_name") == column)
        lookup_df = column_codes_df.select(
            col("level").alias("_level"),
            col("code").cast("int").alias(f"{column}_code"),
        )
        df = lookup_join(
            df.withColumn("_level", expr(f"string({quoted(column)})")),
            lookup_df,
            ["_level"],
        ).drop("_level")
    return df


def discover_levels(
    df: DataFrame, columns: Sequence[str], orders: Levels | None = None
) -> Levels:
    """Collect each column's levels as strings, for operations that output one column per level.

    For high-cardinality columns, use `with_codes` or `one_hot_sparse`, which keep the levels in a DataFrame.
    """
    levels = {column: [] for column in columns}
    if columns:
        sorted_df = sort_rows(
            materialize(level_counts(df, columns)),
            _level_sort_keys(df, columns, orders),
        )
        for row in all_rows(sorted_df, f"the levels of {', '.join(columns)}"):
            levels[row.column_name].append(row.level)
    return levels


def one_hot(
    df: DataFrame, levels: Levels, drop_first: bool = True, drop_source: bool = True
) -> DataFrame:
    """Add a lowercase 0/1 indicator column `<column>_<level>` for each declared or discovered level.

    Null values produce null indicators, and values not listed in `levels` produce all zeros.
    A None level gets its own indicator, which is never null. `drop_first` omits each column's
    first level, since it is implied by the others.
    """
    indicators = []
    used_names = {name.lower() for name in df.columns}
    for column, values in levels.items():
        source = quoted(column)
        data_type = df.schema[column].dataType
        for index, level in enumerate(values):
            if index > 0 or level is None or not drop_first:
                name = _indicator_name(column, level, used_names)
                predicate = (
                    "IS NULL" if level is None else f"= {literal_sql(level, data_type)}"
                )
                indicators.append(f"int({source} {predicate}) AS {quoted(name)}")
                used_names.add(name)
    passthrough_cols = [
        quoted(name) for name in df.columns if not (drop_source and name in levels)
    ]
    return df.selectExpr(*passthrough_cols, *indicators)


def _indicator_name(column: str, level: str | None, used_names: Collection[str]) -> str:
    """Return a sanitized column name, with a numeric suffix on collision (e.g. levels differing only in case)."""
    base_name = re.sub(
        r"\W", "_", f"{column}_{NULL_LEVEL if level is None else level}".lower()
    )
    name, suffix = base_name, 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def indicator_dictionary(
    df: DataFrame, columns: Sequence[str], orders: Levels | None = None
) -> DataFrame:
    """Return `(column_name, level, indicator, indicator_no)`, numbered from 1, omitting each column's first level."""
    ranked_df, first_row_numbers = _rank_levels(df, columns, orders)
    dropped_rows_sql = f"cast(array({', '.join(map(str, first_row_numbers.values()))}) AS array<bigint>)"
    return ranked_df.filter(
        f"NOT array_contains({dropped_rows_sql}, row_no)"
    ).selectExpr(
        "column_name",
        "level",
        f"concat(column_name, '_', nvl(level, '{NULL_LEVEL}')) AS indicator",
        f"int(row_no - size(filter({dropped_rows_sql}, place -> place < row_no))) AS indicator_no",
    )


def one_hot_sparse(
    df: DataFrame, columns: Sequence[str], dictionary_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return `(*keep, source_column, indicator, indicator_no)` for only the dictionary indicators that equal 1."""
    matched_df = null_safe_inner_join(
        unpivot_categorical(df, columns, keep), dictionary_df, ["column_name", "level"]
    )
    return matched_df.select(
        *keep, expr("column_name AS source_column"), "indicator", "indicator_no"
    )
