"""Single-pass approximate statistics, for profiling tables where exact results need several passes or a full shuffle.

Each task builds a sketch of its own partition. Sketches are merged in two stages, so that no single task has to
read a sketch from every other task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from purser.functions.sql import quoted
from purser.operators.quantiles import QUARTILES
from purser.operators.reshape import (
    aggregate_per_column,
    unpivot_categorical,
    unpivot_numeric,
)

MERGE_BUCKETS = 256

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The count error of a frequent-items sketch is at most about 4 / counters of the total row count.
COUNTERS_PER_REPORTED_VALUE = 32


def _build_partial_sketches(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, str]
) -> DataFrame:
    bucketed_df = df.withColumn(
        "_lane", expr(f"spark_partition_id() % {MERGE_BUCKETS}")
    )
    return bucketed_df.groupBy(*keys, "_lane").agg(
        *(expr(f"{sql} AS {name}") for name, sql in sketches.items())
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `(column_name, *by, n, min_value, q1, median, q3, max_value)`. Only the quartiles are approximate."""
    keys = ["column_name", *by]
    sketches = {
        "n": "count(*)",
        "low": "min(value)",
        "high": "max(value)",
        "sketch": f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
    }
    merged = (
        _build_partial_sketches(unpivot_numeric(df, columns, by), keys, sketches)
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("min(low) AS min_value"),
            expr("max(high) AS max_value"),
            expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    quartiles = (
        f"kll_sketch_get_quantile_double(sketch, {p}D) AS {name}"
        for name, p in QUARTILES.items()
    )
    return merged.selectExpr(*keys, "n", "min_value", *quartiles, "max_value")


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return `(column_name, row_count, distinct_estimate)`. Null and NaN each count as one distinct value."""
    sketches = {
        f"sketch_{index}": f"hll_sketch_agg(xxhash64({quoted(name)}), {DISTINCT_SKETCH_BITS})"
        for index, name in enumerate(df.columns)
    }
    estimates = {
        name: {
            "row_count": "nvl(sum(n), 0)",
            "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({sketch}))",
        }
        for name, sketch in zip(df.columns, sketches)
    }
    return aggregate_per_column(
        _build_partial_sketches(df, [], {"n": "count(*)", **sketches}), estimates
    ).drop("ordinal")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return `(column_name, value, n_estimate, total)` for each column's heavy hitters. `total` excludes nulls.

    Every value that makes up at least `min_support` of the total is reported, and none below half that fraction.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    num_counters = COUNTERS_PER_REPORTED_VALUE * top_k
    values = unpivot_categorical(df, columns).filter("level IS NOT NULL")
    sketches = {
        "n": "count(*)",
        "sketch": f"approx_top_k_accumulate(level, {num_counters})",
    }
    return (
        _build_partial_sketches(values, ["column_name"], sketches)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS total"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, n_estimate)",
        )
        .filter(col("n_estimate") >= cutoff * col("total"))
        .select("column_name", "value", "n_estimate", "total")
    )
