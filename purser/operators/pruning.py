"""Page pruning for looking up a few keys in a large Parquet table without a full scan.

Parquet stores min/max statistics for every page. If a table is sorted by its key, a range filter on that key
lets the scan skip all non-matching pages.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from purser.functions.sql import literal_sql, quoted

# Approximate number of rows read per key lookup, and the writer option that sets this page size.
PAGE_ROWS = 1024
SMALL_PAGES = {"parquet.page.row.count.limit": PAGE_ROWS}

# Lookup keys are grouped into about KEY_CELLS buckets, which are collected and merged into at most KEY_RANGES ranges.
KEY_CELLS = 2**12
KEY_RANGES = 256


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, position_sql: str | None = None
) -> DataFrame:
    """Return a superset of the rows of `df` whose key is in `lookup_df`. An exact join must follow.

    The key must be an integer, or `position_sql` must map it to one while preserving order. The ranges exclude the
    widest gaps between lookup keys, so more data is read as the number of key clusters grows beyond `KEY_RANGES`.
    """
    keys_df = lookup_df.selectExpr(
        f"{quoted(key)} AS key", f"bigint({position_sql or quoted(key)}) AS at"
    ).dropna()
    min_position, max_position, key_count = keys_df.selectExpr(
        "min(at)", "max(at)", "count(*)"
    ).first()
    shift = (
        ((max_position - min_position) // KEY_CELLS).bit_length()
        if key_count > KEY_CELLS
        else 0
    )
    bound_exprs = (expr(f"{agg}(struct(at, key)) AS {agg}") for agg in ("min", "max"))
    buckets = sorted(
        keys_df.groupBy(shiftright("at", shift)).agg(*bound_exprs).collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].max.at - buckets[i].min.at
    )
    split_points = sorted({0, len(buckets), *indices_by_gap[: KEY_RANGES - 1]})
    ranges = [
        (buckets[start].min, buckets[end - 1].max)
        for start, end in pairwise(split_points)
    ]
    # Evaluating many range predicates per row is only worthwhile if they are selective.
    if (
        ranges
        and 2 * sum(high.at - low.at for low, high in ranges)
        > max_position - min_position
    ):
        ranges = [(buckets[0].min, buckets[-1].max)]
    literals = (
        [literal_sql(bound.key, df.schema[key].dataType) for bound in bounds]
        for bounds in ranges
    )
    conditions = [
        f"({quoted(key)} >= {low} AND {quoted(key)} <= {high})"
        for low, high in literals
    ]
    return df.filter(_balanced_or_sql(conditions or ["false"]))


def _balanced_or_sql(conditions: list[str]) -> str:
    """Combine the conditions with OR as a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or_sql(conditions[:mid])} OR {_balanced_or_sql(conditions[mid:])})"
        if mid
        else conditions[0]
    )
