"""Select, rename and cast columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from purser.functions.sql import quoted


def type_family(data_type: DataType) -> str:
    """Return the type family used in reports: 'integer', 'double', 'text', or otherwise the Spark type name."""
    families = {IntegralType: "integer", NumericType: "double", StringType: "text"}
    matches = (
        family
        for base_type, family in families.items()
        if isinstance(data_type, base_type)
    )
    return next(matches, data_type.simpleString())


def is_floating(field: StructField) -> bool:
    """Return whether the column is floating-point and can therefore contain NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate that is true when the column is null or NaN."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, including key columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Select columns by name, then by prefix, then by suffix, without duplicates."""
    selected = [
        *names,
        *(
            name
            for prefix in prefixes
            for name in df.columns
            if name.startswith(prefix)
        ),
        *(name for suffix in suffixes for name in df.columns if name.endswith(suffix)),
    ]
    return df.selectExpr(*map(quoted, dict.fromkeys(selected)))


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return select_columns(df, numeric_columns(df))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist. Matching is exact and case-sensitive."""
    return select_columns(df, [name for name in df.columns if name not in names])


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only null or NaN values. Scans the table once."""
    has_value_flags = df.selectExpr(
        *(f"any(NOT {is_missing_sql(field)})" for field in df.schema)
    ).first()
    return select_columns(
        df, [name for name, has_value in zip(df.columns, has_value_flags) if has_value]
    )


def project_as(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `aliases` (old name to new name), in mapping order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in aliases.items())
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns, keeping their names and positions. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: col(quoted(name)).try_cast(data_type)
            for name, data_type in types.items()
        }
    )
