"""Factors: categorical columns that store their ordered levels in column metadata.

Spark preserves metadata through filters, joins, renames and Parquet, so downstream readers sort and encode the column
consistently without specifying the levels, even if some no longer occur in the data. A column derived through an
expression loses the metadata. Levels are stored as strings. A list too large to inline in the schema is written to a
separate level table, and the metadata stores its path instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from purser.functions.sql import quoted
from purser.operators.encoding import (
    LEVELS_METADATA_KEY,
    Levels,
    discover_levels,
    distinct_values,
    one_hot,
)
from purser.operators.frequencies import level_counts
from purser.operators.joins import lookup_join
from purser.operators.ordering import with_row_numbers
from purser.sources.store import StoredTable
from purser.workspace import SMALL_TABLE_ROWS, create_local_df, create_shared_temp_dir

LEVEL_TABLE_METADATA_KEY = "level_table"

# Metadata is serialized with every query plan and written to every file, so cap the size of inline level lists.
MAX_INLINE_LEVEL_BYTES = 2**16


def as_factors(
    df: DataFrame, columns: Sequence[str], declared_levels: Levels | None = None
) -> DataFrame:
    """Attach levels to each column, taken from `declared_levels` or inferred from its non-null values.

    Inferred levels are sorted ascending: numbers numerically, strings by code point. Column values are
    unchanged. Nulls and values outside the declared levels have no code.
    """
    declared_levels = {
        name: declared_levels[name]
        for name in columns
        if name in (declared_levels or {})
    }
    undeclared_cols = [name for name in columns if name not in declared_levels]
    high_cardinality_cols = (
        _find_high_cardinality_columns(df, undeclared_cols)
        if undeclared_cols
        else set()
    )
    inline_levels = (
        discover_levels(
            df, [name for name in undeclared_cols if name not in high_cardinality_cols]
        )
        | declared_levels
    )
    for name in columns:
        if name in high_cardinality_cols:
            path = f"{create_shared_temp_dir(df.sparkSession)}/levels"
            distinct_values(df, [name]).dropna().selectExpr(
                "level", "int(code) AS code"
            ).write.parquet(path)
            df = _with_column_metadata(df, name, LEVEL_TABLE_METADATA_KEY, path)
        else:
            levels = [str(level) for level in inline_levels[name] if level is not None]
            if len(set(levels)) < len(levels):
                raise ValueError(f"a level of {name} is declared twice")
            df = _with_column_metadata(df, name, LEVELS_METADATA_KEY, levels)
    return df


def factor_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that have level metadata."""
    return [
        field.name
        for field in df.schema
        if {LEVELS_METADATA_KEY, LEVEL_TABLE_METADATA_KEY} & field.metadata.keys()
    ]


def level_table(df: DataFrame, column: str) -> DataFrame:
    """Return `(level, code)` for each level of a factor column, with codes starting at 1."""
    metadata = df.schema[column].metadata
    if LEVEL_TABLE_METADATA_KEY in metadata:
        return df.sparkSession.read.parquet(metadata[LEVEL_TABLE_METADATA_KEY])
    if LEVELS_METADATA_KEY not in metadata:
        raise ValueError(f"{column} carries no levels; pass it through as_factors")
    rows = (
        (level, code) for code, level in enumerate(metadata[LEVELS_METADATA_KEY], 1)
    )
    return create_local_df(df.sparkSession, rows, "level string, code int")


def with_factor_codes(
    df: DataFrame, columns: Sequence[str] | None = None, suffix: str = "_code"
) -> DataFrame:
    """Insert a column of 1-based level codes after each factor in `columns` (default: all factors)."""
    columns, encoded_df = factor_columns(df) if columns is None else columns, df
    for name in columns:
        codes_df = level_table(df, name).toDF("_level", name + suffix)
        keyed_df = encoded_df.drop(name + suffix).withColumn(
            "_level", expr(f"string({quoted(name)})")
        )
        encoded_df = lookup_join(keyed_df, codes_df, ["_level"])
    output_cols = (
        output_col
        for name in df.columns
        for output_col in (name, name + suffix)[: 1 + (name in columns)]
    )
    return encoded_df.select(*map(quoted, dict.fromkeys(output_cols)))


def number_by_levels(
    df: DataFrame, order_by: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_row_numbers`, sorting factors in `order_by` by level order. Values without a code sort last."""
    factors = [name for name in order_by if name in factor_columns(df)]
    sort_keys = [
        quoted(f"{name}_sort_key" if name in factors else name) for name in order_by
    ]
    numbered_df = with_row_numbers(
        with_factor_codes(df, factors, "_sort_key"), sort_keys, tiebreak=tiebreak
    )
    return numbered_df.drop(*(f"{name}_sort_key" for name in factors))


def one_hot_factors(
    df: DataFrame, columns: Sequence[str], drop_source: bool = True
) -> DataFrame:
    """Apply `one_hot` using the levels in column metadata, so the output schema does not depend on the data."""
    if invalid_cols := [
        name for name in columns if LEVELS_METADATA_KEY not in df.schema[name].metadata
    ]:
        raise ValueError(
            f"{', '.join(invalid_cols)}: no levels, or too many for a column each; use the codes"
        )
    return one_hot(
        df,
        {name: df.schema[name].metadata[LEVELS_METADATA_KEY] for name in columns},
        drop_source=drop_source,
    )


def write_factors(df: DataFrame, location: str) -> None:
    """Overwrite the `StoredTable` at `location`. Level tables are stored in its directory to keep it portable."""
    level_tables = {
        field.name: level_table(df, field.name)
        for field in df.schema
        if LEVEL_TABLE_METADATA_KEY in field.metadata
    }
    relative_paths = {
        name: f"_levels/{index}" for index, name in enumerate(level_tables)
    }
    for name, relative_path in relative_paths.items():
        df = _with_column_metadata(df, name, LEVEL_TABLE_METADATA_KEY, relative_path)

    def write_version(version_dir: str) -> None:
        df.write.parquet(version_dir)
        for name, levels_df in level_tables.items():
            levels_df.write.parquet(f"{version_dir}/{relative_paths[name]}")

    StoredTable(df.sparkSession, location).add_version(write_version)


def read_factors(spark: SparkSession, location: str) -> DataFrame:
    """Read a `write_factors` table and resolve its level table paths. Inline levels also survive a plain Parquet read."""
    table = StoredTable(spark, location)
    version = max(table.versions(), default=None)
    df = table.read(version)
    for field in df.schema:
        if LEVEL_TABLE_METADATA_KEY in field.metadata:
            df = _with_column_metadata(
                df,
                field.name,
                LEVEL_TABLE_METADATA_KEY,
                f"{table.folder(version)}/{field.metadata[LEVEL_TABLE_METADATA_KEY]}",
            )
    return df


def _find_high_cardinality_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    exceeds_limit = expr(
        f"count(level) > {SMALL_TABLE_ROWS} OR sum(octet_length(level)) > {MAX_INLINE_LEVEL_BYTES} AS is_long"
    )
    flags_df = level_counts(df, columns).groupBy("column_name").agg(exceeds_limit)
    return {row.column_name for row in flags_df.collect() if row.is_long}


def _with_column_metadata(
    df: DataFrame, column: str, key: str, value: object
) -> DataFrame:
    other_metadata = {
        k: v
        for k, v in df.schema[column].metadata.items()
        if k not in (LEVELS_METADATA_KEY, LEVEL_TABLE_METADATA_KEY)
    }
    updated_col = col(quoted(column)).alias(
        column, metadata={**other_metadata, key: value}
    )
    return df.select(
        *(updated_col if name == column else quoted(name) for name in df.columns)
    )
