"""Wide-to-long reshaping, so that many columns can be processed in a single pass over a table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get, lit, posexplode_outer

from purser.functions.sql import is_finite_sql, quoted
from purser.workspace import create_local_df


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into one `(*id_columns, column_name, value)` row per finite value."""
    return _unpivot(df, columns, id_columns, "double", "value").filter(
        is_finite_sql("value")
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `(*id_columns, column_name, level)` rows, casting values to string and keeping nulls."""
    return _unpivot(df, columns, id_columns, "string", "level")


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    data_type: str,
    value_col: str,
) -> DataFrame:
    values = [
        expr(f"{data_type}({quoted(column)}) AS {quoted(column)}") for column in columns
    ]
    return df.unpivot(
        [quoted(column) for column in id_columns], values, "column_name", value_col
    )


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one `(column_name, ordinal, *metrics)` row per column, in a single pass that shuffles no input rows.

    `metrics` maps each input column to its output column names and their SQL aggregates. The rows are returned
    even if the table is empty.
    """
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        + ")"
        for aggregates in metrics.values()
    )
    return (
        df.selectExpr(f"array({', '.join(structs)}) AS measured")
        .select(posexplode_outer("measured"))
        .select(
            get(lit(list(metrics)), "pos").alias("column_name"),
            expr("pos + 1 AS ordinal"),
            "col.*",
        )
    )


def reindex_report(
    report: DataFrame,
    keys: Sequence[str],
    expected_keys: Iterable[Sequence[str]],
    counts: Sequence[str],
) -> DataFrame:
    """Return one report row per expected key. Missing keys get 0 in the `counts` columns and null in the others.

    The report must contain only expected keys, with at most one row each. This bounds the size of the broadcast.
    """
    keys_df = create_local_df(
        report.sparkSession, expected_keys, ", ".join(f"{key} string" for key in keys)
    )
    return keys_df.join(broadcast(report), list(keys), "left").fillna(0, list(counts))


def reindex_column_report(
    report: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Apply `reindex_report` to a report keyed by `column_name`."""
    return reindex_report(
        report, ["column_name"], [(column,) for column in columns], counts
    )
