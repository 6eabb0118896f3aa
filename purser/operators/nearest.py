"""As-of and nearest-value joins.

An inequality join would pair every row with its whole group. Instead, both tables are unioned and sorted, and each row
is matched to its neighbours; see `purser.operators.running` for how very large groups are split. The row count is
preserved. Join keys are null-safe, as in `purser.operators.joins.lookup_join`. Both tables are scanned several times,
so they should be cheap to recompute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from purser.functions.sql import quoted
from purser.operators.columns import is_missing_sql
from purser.operators.rows import drop_missing
from purser.operators.running import (
    RunningAggregate,
    first_after,
    last_before,
    with_running,
)


def as_of_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns from the `table` row with matching keys and the greatest `right_on` at or before `left_on`.

    `columns` maps source names to output names, replacing any column of `df` with the same name. A null `right_on`
    sorts first. A row gets nulls if its `left_on` is null or it has no match. Ties in `table` resolve to the row
    with the greatest values in `columns`.
    """
    candidates = _with_neighbour_candidates(
        df, table, keys, left_on, right_on, columns, _below=last_before("_offer")
    )
    return _select_match(candidates, "if(_at IS NULL, NULL, _below)", df, columns)


def nearest_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    on: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns, as in `as_of_join`, from the `table` row with matching keys and the closest numeric `on` value.

    Ties resolve to the lower value. Integers are compared exactly. Null and NaN values of `on` never match.
    """
    sides = {"_below": last_before("_offer"), "_above": first_after("_offer")}
    candidates = _with_neighbour_candidates(
        df, drop_missing(table, [on]), keys, on, on, columns, **sides
    )
    on_field = candidates.schema["_at"]
    value_sql = (
        "cast(_at AS decimal(20, 0))"
        if isinstance(on_field.dataType, IntegralType)
        else "_at"
    )
    nearest_sql = f"if(_above IS NULL OR {value_sql} - _below._at <= _above._at - {value_sql}, _below, _above)"
    return _select_match(
        candidates, f"if({is_missing_sql(on_field)}, NULL, {nearest_sql})", df, columns
    )


def _with_neighbour_candidates(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    columns: Mapping[str, str],
    **sides: RunningAggregate,
) -> DataFrame:
    """Pack each row of `df` into a struct to avoid name collisions, and attach its neighbouring `table` rows."""
    key_aliases = [f"_key_{i}" for i in range(len(keys))]
    key_exprs = [f"{quoted(key)} AS {alias}" for key, alias in zip(keys, key_aliases)]
    fields_sql = ", ".join(
        f"{quoted(old)} AS {quoted(new)}"
        for old, new in [(right_on, "_at"), *columns.items()]
    )
    left_df = df.selectExpr(
        *key_exprs, f"{quoted(left_on)} AS _at", "true AS _asks", "struct(*) AS _row"
    )
    right_df = table.selectExpr(
        *key_exprs,
        f"{quoted(right_on)} AS _at",
        "false AS _asks",
        f"struct({fields_sql}) AS _offer",
    )
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return with_running(
        union_df, key_aliases, ["_at", "_asks", "_offer"], **sides
    ).filter("_asks")


def _select_match(
    candidates: DataFrame, match_sql: str, df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    left_columns = (
        f"_row.{quoted(name)}" for name in df.columns if name not in columns.values()
    )
    right_columns = (f"_chosen.{quoted(name)}" for name in columns.values())
    return candidates.selectExpr("_row", f"{match_sql} AS _chosen").select(
        *left_columns, *right_columns
    )
