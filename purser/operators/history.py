"""Slowly changing dimension (SCD) type 2: version history with validity intervals, and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, max_by, struct, when

from purser.functions.sql import quoted
from purser.operators.nearest import as_of_join
from purser.operators.running import OrderedGroups, first_after, last_before, sum_before


def build_version_history(
    versions_df: DataFrame, key: str, time_col: str, sequence_col: str
) -> DataFrame:
    """Return `(key, version_no, sequence_col, valid_from, valid_to, changed_columns, *values)`, one row per change.

    All other columns are tracked as values. A version with a null time is valid from the start. Versions with the same
    key and time are deduplicated by highest `sequence_col`, and unchanged versions are dropped (null equals null and
    NaN equals NaN). `valid_to` is exclusive and null for the current version, so a key's intervals have no overlaps
    or gaps. The result does not depend on duplicates or input order, and skewed keys are supported.
    """
    tracked_cols = [
        name
        for name in versions_df.columns
        if name not in (key, time_col, sequence_col)
    ]
    payload = struct(
        col(quoted(sequence_col)).alias("_serial"),
        struct(*map(quoted, tracked_cols)).alias("_values"),
    )
    grouped = versions_df.groupBy(
        col(quoted(key)).alias("_key"), col(quoted(time_col)).alias("valid_from")
    )
    deduplicated_df = grouped.agg(
        max_by(payload, struct(quoted(sequence_col))).alias("won")
    ).select("_key", "valid_from", "won.*")
    history_df = (
        OrderedGroups.of(deduplicated_df, ["_key"], ["valid_from"])
        .with_running(_earlier=last_before("_values"))
        .transform(lambda df: df.filter("NOT _values <=> _earlier"))
        .with_running(_preceding=sum_before("1"), valid_to=first_after("valid_from"))
        .rows()
    )
    changed_name_exprs = (
        when(~col("_values")[name].eqNullSafe(col("_earlier")[name]), name)
        for name in tracked_cols
    )
    return history_df.select(
        col("_key").alias(key),
        expr("int(_preceding + 1) AS version_no"),
        col("_serial").alias(sequence_col),
        "valid_from",
        "valid_to",
        F.filter(
            array(*changed_name_exprs),
            lambda name: name.isNotNull() & isnotnull("_earlier"),
        ).alias("changed_columns"),
        "_values.*",
    )


def join_valid_version(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Join each row to the version valid for its key as of `time_col`. Unmatched rows and null times get nulls.

    `columns` defaults to all history columns except the key. They are added with `prefix` and replace any
    existing columns of the same name.
    """
    selected_cols = (
        [name for name in history_df.columns if name != key]
        if columns is None
        else columns
    )
    return as_of_join(
        df,
        history_df,
        [key],
        time_col,
        "valid_from",
        {name: prefix + name for name in selected_cols},
    )
