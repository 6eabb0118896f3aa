"""Sorting, top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from purser.operators.joins import lookup_join
from purser.workspace import freeze, create_local_df


def sort_rows(
    df: DataFrame,
    by: Sequence[Column | str],
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Sort with nulls last in either direction. Break ties by the `tiebreak` columns, always ascending."""
    direction = desc_nulls_last if descending else asc_nulls_last
    return df.orderBy(*map(direction, by), *map(asc_nulls_last, tiebreak))


def head(
    df: DataFrame,
    by: Sequence[str],
    n: int = 6,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows in `sort_rows` order, numbered from 1 in `row_no`.

    Each task emits only its own top `n` rows. The final `n` share one partition, so their IDs are consecutive.
    """
    top_df = sort_rows(df, by, descending, tiebreak).limit(n).coalesce(1)
    return top_df.selectExpr("int(monotonically_increasing_id() + 1) AS row_no", "*")


def with_row_numbers(
    df: DataFrame,
    by: Sequence[Column | str],
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return all rows in `sort_rows` order, numbered from 1 in `row_no`.

    A global `row_number` would sort the whole table in one task. Instead, each range partition numbers its
    own rows, and only its size and first ID are collected to compute offsets. A unique tiebreak also lets the
    sort spread a skewed value across several partitions.
    """
    sorted_df = freeze(
        sort_rows(df, by, descending, tiebreak).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    offsets, next_row_no = [], 1
    for partition, size, first_id in sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_place")).collect()
    ):
        offsets.append((partition, next_row_no - first_id))
        next_row_no += size
    joined_df = lookup_join(
        sorted_df,
        create_local_df(df.sparkSession, offsets, "_range int, _shift long"),
        ["_range"],
    )
    return joined_df.selectExpr("_place + _shift AS row_no", "*").drop(
        "_range", "_place", "_shift"
    )
