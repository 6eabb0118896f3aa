"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in a single task's memory. This module instead builds
a histogram, keeps the buckets that contain a target rank, and refines them until each holds one distinct value.
Only bucket counts are shuffled. Low-cardinality columns need one pass over the table, and most others need two.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, expr, median, when

from purser.functions.numeric import finite
from purser.functions.sql import double_sql, quoted
from purser.operators.joins import lookup_join, null_safe_inner_join, split_hot_keys
from purser.operators.reshape import unpivot_numeric
from purser.workspace import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The value range is unknown on the first pass, so buckets have equal width on a log scale. The logarithm of a
# double lies between -745 and 710, which bounds the number of buckets per group regardless of group size.
LOG_CELL = "sign(value) * floor((ln(abs(value)) + 746) * 200)"

# Scale values in buckets beyond about 1e110 down by a power of two before squaring, to avoid overflow.
CELL_SCALE = "if(abs(_cell) > 200000, pow(2, -600), 1D)"

# Later passes split a bucket into this many equal-width sub-buckets, or by distinct value if it has at most
# this many rows.
FAN_OUT = 100_000

# Up to this many buckets, evaluating one range predicate per bucket is cheaper than a join lookup.
LISTED_CELLS = 32

# Merge per-bucket moments into group moments. Terms are divided by the group's largest magnitude before
# squaring, to avoid overflow.
MERGED_MOMENTS = {
    "mean": "max(_mean)",
    "sd": """
        if(_n > 1 AND min(_low) = max(_high), 0D, max(_unit) * sqrt(try_divide(sum(
            _rows * (pow(_sd / _unit, 2) + pow((_sum / _rows - _mean) / _unit, 2))
        ), _n - 1)))
    """,
    "min_value": "min(_low)",
    "max_value": "max(_high)",
}


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    moments: bool = False,
) -> DataFrame:
    """Return `(column_name, *by, n, *probabilities)` for each column and group that has a finite value.

    Null keys form their own group. Quantiles are linearly interpolated at rank (n - 1) p + 1, definition 7 of
    Hyndman and Fan (1996). The computation is eager, and the result is cheap to reuse. If `moments` is set, the
    first pass also computes each group's `mean`, `sd`, `min_value` and `max_value`.
    """
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError("probabilities must lie between 0 and 1")
    key_names = ["column_name", *by]
    keys = [quoted(name) for name in key_names]

    buckets = _count_log_buckets(unpivot_numeric(df, columns, by), keys, moments)
    groups = first_pass = materialize(
        _select_quantile_buckets(
            buckets, keys, probabilities.values(), MERGED_MOMENTS if moments else {}
        )
    )
    while unresolved_groups := groups.filter(
        "exists(_cells, cell -> cell._low < cell._high)"
    ).take(LISTED_CELLS + 1):
        selected_buckets = groups.selectExpr(*keys, "_n", "inline(_cells)")
        candidates = _candidate_values(df, columns, by, unresolved_groups)
        bucket_values = null_safe_inner_join(
            candidates,
            selected_buckets.filter("_low < _high"),
            key_names,
            "value BETWEEN _low AND _high",
        )
        groups = materialize(
            _select_quantile_buckets(
                _refine_buckets(selected_buckets, bucket_values, keys),
                keys,
                probabilities.values(),
                {},
            )
        )
    quantile_exprs = (
        f"{_interpolate_sql(p)} AS {quoted(name)}" for name, p in probabilities.items()
    )
    # Materialize the result: as a lazy expression over a local table, its lambda variable would be shared by all
    # reader threads.
    quantiles = materialize(groups.selectExpr(*keys, "_n AS n", *quantile_exprs))
    return (
        lookup_join(quantiles, first_pass.select(*keys, *MERGED_MOMENTS), key_names)
        if moments
        else quantiles
    )


def group_median(
    df: DataFrame, column: str, keys: Sequence[str], is_valid: Column
) -> DataFrame:
    """Return `(*keys, n, median)` over the rows that satisfy `is_valid`. Rows with a null key are excluded."""
    return column_quantiles(
        df.filter(is_valid).filter(_keys_not_null_sql(keys)), [column], MEDIAN, keys
    ).drop("column_name")


def with_group_median(
    df: DataFrame, column: str, keys: Sequence[str], is_valid: Column, output_col: str
) -> DataFrame:
    """Add the `group_median` result to every row. Designed for high-cardinality, heavily skewed keys.

    Small groups use one shuffle and a window. Rows with hot keys are never shuffled: their medians are
    computed by `column_quantiles` and attached with a lookup join.
    """
    split = split_hot_keys(df, keys)
    valid_value = when(is_valid & expr(_keys_not_null_sql(keys)), finite(col(column)))
    result = split.ordinary_rows.withColumn(
        output_col, median(valid_value).over(Window.partitionBy(*keys))
    )
    if not split.hot_keys.isEmpty():
        medians = group_median(split.hot_rows, column, keys, is_valid).select(
            *keys, col("median").alias(output_col)
        )
        result = result.unionByName(lookup_join(split.hot_rows, medians, keys))
    return result


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)


def _count_buckets(
    values: DataFrame, keys: Sequence[str], cell: str, *extra_aggregates: str
) -> DataFrame:
    aggregates = (
        "count(*) AS _rows",
        "min(value) AS _low",
        "max(value) AS _high",
        *extra_aggregates,
    )
    return (
        values.withColumn("_cell", expr(cell))
        .groupBy(*keys, "_cell")
        .agg(*map(expr, aggregates))
        .drop("_cell")
    )


def _count_log_buckets(
    values: DataFrame, keys: Sequence[str], moments: bool
) -> DataFrame:
    """Build a log-scale histogram per group, with the group size in `_n` and the count of lower values in `_before`."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _low ROWS BETWEEN UNBOUNDED PRECEDING AND"
    over_group = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    bucket_exprs = []
    group_exprs = [
        f"sum(_rows) {over_group} AS _n",
        f"sum(_rows) OVER ({window_prefix} CURRENT ROW) - _rows AS _before",
    ]
    if moments:
        bucket_exprs += [
            "sum(value) AS _sum",
            f"stddev_pop(value * {CELL_SCALE}) / {CELL_SCALE} AS _sd",
        ]
        group_exprs += [
            f"sum(_sum) {over_group} / sum(_rows) {over_group} AS _mean",
            f"nullif(max(greatest(_high, -_low)) {over_group}, 0) AS _unit",
        ]
    return _count_buckets(values, keys, f"int({LOG_CELL})", *bucket_exprs).selectExpr(
        "*", *group_exprs
    )


def _candidate_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    unresolved_groups: list[Row],
) -> DataFrame:
    """Return the values that may fall in a bucket that still needs refining.

    If there are few such buckets, only their columns are read, and a range filter drops most rows before the join.
    """
    buckets = [
        bucket
        for group in unresolved_groups
        for bucket in group["_cells"]
        if bucket["_low"] < bucket["_high"]
    ]
    if len(buckets) > LISTED_CELLS:
        return unpivot_numeric(df, columns, by)
    range_filters = sorted(
        {
            f"value BETWEEN {double_sql(bucket['_low'])} AND {double_sql(bucket['_high'])}"
            for bucket in buckets
        }
    )
    return unpivot_numeric(
        df, sorted({group.column_name for group in unresolved_groups}), by
    ).filter(" OR ".join(range_filters))


def _refine_buckets(
    buckets: DataFrame, bucket_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split multi-value buckets into sub-buckets counted from `bucket_values`. Single-value buckets pass through."""
    sub_bucket = f"if(_rows <= {FAN_OUT}, value, floor(try_divide(value - _low, _high - _low) * {FAN_OUT}))"
    parent_partition = f"PARTITION BY {', '.join(keys)}, _before"
    return (
        _count_buckets(bucket_values, [*keys, "_n", "_before"], sub_bucket)
        .unionByName(buckets.filter("_low = _high"))
        .repartition(*keys)
        .withColumn(
            "_before",
            expr(
                f"_before + sum(_rows) OVER ({parent_partition} ORDER BY _low) - _rows"
            ),
        )
    )


def _select_quantile_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    probabilities: Iterable[float],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with the `aggregates` and the buckets holding the two ranks around each quantile."""
    rank_conditions = (
        f"(ceil({_rank_sql(p)}) >= _before AND floor({_rank_sql(p)}) < _before + _rows)"
        for p in probabilities
    )
    bucket_agg = {
        "_cells": f"collect_list(if({' OR '.join(rank_conditions)}, struct(_before, _rows, _low, _high), NULL))"
    }
    return buckets.groupBy(*keys, "_n").agg(
        *(expr(sql).alias(name) for name, sql in {**bucket_agg, **aggregates}.items())
    )


def _rank_sql(probability: float) -> str:
    return f"((_n - 1) * {double_sql(probability)})"


def _interpolate_sql(probability: float) -> str:
    rank = _rank_sql(probability)
    lower, upper = (
        f"array_max(filter(_cells, cell -> cell._before <= {round_fn}({rank})))._low"
        for round_fn in ("floor", "ceil")
    )
    weight = f"({rank} - floor({rank}))"
    return (
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )
