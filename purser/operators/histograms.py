"""Histograms of finite values. Bins are right-closed, the first also includes its lower edge, and empty bins are kept."""

import itertools
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit

from purser.functions.sql import double_sql, finite_sql, is_finite_sql, quoted
from purser.operators.frequencies import grouped_counts
from purser.operators.joins import lookup_join
from purser.operators.scaling import column_moments
from purser.workspace import create_local_df, materialize

BIN_SCHEMA = "bin_no int, bin_low double, bin_high double"
MAX_BINS = 2**31 - 1

# Maps each "nice" step to the largest raw step that rounds to it, both as multiples of a power of ten.
NICE_STEP_THRESHOLDS = {
    1: Decimal("1.4"),
    2: Decimal("2.8"),
    5: Decimal(7),
    10: Decimal(10),
}


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite_sql(column)).selectExpr(
        f"double({quoted(column)}) AS value"
    )


def _fill_empty_bins(
    counts_df: DataFrame, num_bins: int, lower_edge_sql: str
) -> DataFrame:
    """Add empty bins and bin edges to `(bin_no, n)` counts. `lower_edge_sql` is a template with a `{bin}` placeholder."""
    zero_counts_df = counts_df.sparkSession.range(num_bins).selectExpr(
        "id AS bin_no", "0L AS n"
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("bin_no")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "int(bin_no) AS bin_no",
            f"{lower_edge_sql.format(bin='bin_no')} AS bin_low",
            f"{lower_edge_sql.format(bin='(bin_no + 1)')} AS bin_high",
            "n",
        )
    )


def histogram_by_width(df: DataFrame, column: str, width: float) -> DataFrame:
    """Return `(bin_no, bin_low, bin_high, n)` for bins centred on multiples of `width`. Scans the input once."""
    if not width > 0:
        raise ValueError("the bin width must be positive")
    width_sql = double_sql(width)
    # Floating-point division can put a value on the wrong side of an edge, so use it only to pick the edge to compare.
    centre_sql = f"below + double(value > (below + 0.5D) * {width_sql})"
    non_empty_bins_df = materialize(
        _values(df, column)
        .selectExpr("value", f"floor(value / {width_sql}) AS below")
        .groupBy(expr(f"{centre_sql} AS centre"))
        .agg(count("*").alias("n"), F.min("value").alias("smallest"))
    )
    first_bin, last_bin, min_value = non_empty_bins_df.agg(
        F.min("centre"), F.max("centre"), F.min("smallest")
    ).first()
    if first_bin is None:
        return create_local_df(df.sparkSession, [], f"{BIN_SCHEMA}, n long")
    if min_value == (first_bin + 0.5) * width:
        first_bin += 1
    if last_bin - first_bin >= MAX_BINS:
        raise ValueError(f"{column} spans over {MAX_BINS} bins of width {width}")
    first_bin_sql = double_sql(first_bin)
    counts_df = non_empty_bins_df.selectExpr(
        f"bigint(greatest(centre - {first_bin_sql}, 0)) AS bin_no", "n"
    )
    return _fill_empty_bins(
        counts_df,
        max(int(last_bin - first_bin), 0) + 1,
        f"({first_bin_sql} + {{bin}} - 0.5D) * {width_sql}",
    )


def _equal_bin_sql(
    value_sql: str, low: float | None, high: float | None, num_bins: int
) -> str:
    """Return SQL for a value's equal-width bin index, with the first bin centred on `low` and the last on `high`."""
    if num_bins < 2:
        raise ValueError("a range needs at least two bins")
    if low == high:
        return f"if({value_sql} IS NULL, NULL, 0)"
    return f"int(ceil({num_bins - 1} * ({value_sql} - {double_sql(low)}) / {double_sql(high - low)} - 0.5D))"


def histogram_by_count(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return `(bin_no, bin_low, bin_high, n)` for equal-width bins, the first and last centred on the min and max."""
    stats = column_moments(df, [column])[column]
    low, high = stats.min_value, stats.max_value
    if low is None:
        return create_local_df(df.sparkSession, [], f"{BIN_SCHEMA}, n long")
    binned_df = _values(df, column).selectExpr(
        f"{_equal_bin_sql('value', low, high, num_bins)} AS bin_no"
    )
    lower_edge_sql = f"{double_sql(low)} + ({{bin}} - 0.5D) * {double_sql((high - low) / (num_bins - 1))}"
    return _fill_empty_bins(
        grouped_counts(binned_df, ["bin_no"]),
        1 if low == high else num_bins,
        lower_edge_sql,
    )


def pretty_bin_edges(low: float, high: float, breaks: int) -> list[float]:
    """Return edges at multiples of a "nice" step that cover [low, high] with approximately `breaks` bins."""
    if low == high:
        return [low, high]
    start = Decimal(repr(low))
    end = Decimal(repr(high))
    raw_step = (end - start) / breaks
    magnitude = Decimal(10) ** raw_step.adjusted()
    step = magnitude * next(
        multiple
        for multiple, limit in NICE_STEP_THRESHOLDS.items()
        if raw_step / magnitude <= limit
    )
    return sorted(
        {
            float(k * step)
            for k in range(math.floor(start / step), math.ceil(end / step) + 1)
        }
    )


def pretty_histograms(df: DataFrame, specs: Sequence[tuple[str, int]]) -> DataFrame:
    """Return `(column_name, breaks, bin_no, bin_low, bin_high, n)` per (column, breaks), using `pretty_bin_edges`."""
    stats_by_column = column_moments(df, [column for column, _ in specs])
    bin_rows, stack_args = [], []
    for spec_id, (column, breaks) in enumerate(specs):
        stats = stats_by_column[column]
        edges = (
            pretty_bin_edges(stats.min_value, stats.max_value, breaks)
            if stats.n
            else []
        )
        bin_rows += [
            (spec_id, column, breaks, k, *bounds)
            for k, bounds in enumerate(itertools.pairwise(edges))
        ]
        stack_args.append(
            f"{spec_id}, if({is_finite_sql(column)}, {_bin_index_sql(quoted(column), edges)}, NULL)"
        )
    binned_df = df.selectExpr(
        f"stack({len(specs)}, {', '.join(stack_args)}) AS (request, bin_no)"
    )
    bins_df = create_local_df(
        df.sparkSession,
        bin_rows,
        f"request int, column_name string, breaks int, {BIN_SCHEMA}",
    )
    counts_df = lookup_join(
        bins_df, grouped_counts(binned_df, ["request", "bin_no"]), ["request", "bin_no"]
    )
    return counts_df.fillna(0, ["n"]).drop("request")


def _bin_index_sql(value_sql: str, edges: Sequence[float]) -> str:
    """Return SQL for a value's bin index, found by comparing it with the nearest of the evenly spaced `edges`."""
    if len(edges) < 3:
        return "0"
    step = (edges[-1] - edges[0]) / (len(edges) - 1)
    nearest_edge_sql = (
        f"int(rint(({value_sql} - {double_sql(edges[0])}) / {double_sql(step)}))"
    )
    return f"greatest({nearest_edge_sql} - int({value_sql} <= array({', '.join(map(double_sql, edges))})[{nearest_edge_sql}]), 0)"


def pairwise_bin_counts(
    df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Return `(column_x, column_y, x_bin, y_bin, n)` for the non-empty cells of each column pair's 2D histogram.

    A scalable alternative to scatter plots, which need one point per row. Bins match those of
    `histogram_by_count`. Rows are pre-aggregated by their bins across all columns, so the pairs are
    generated from the aggregated counts rather than from every input row.
    """
    stats_by_column = column_moments(df, columns)
    binned_df = df.selectExpr(
        *(
            f"{_equal_bin_sql(finite_sql(name), stats_by_column[name].min_value, stats_by_column[name].max_value, num_bins)} AS bin_{index}"
            for index, name in enumerate(columns)
        )
    )
    stack_args = [
        f"{x}, {y}, bin_{x}, bin_{y}"
        for x, y in itertools.combinations(range(len(columns)), 2)
    ]
    column_names = lit(list(columns))
    return (
        grouped_counts(binned_df, binned_df.columns)
        .selectExpr(
            "n",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (x, y, x_bin, y_bin)",
        )
        .filter("x_bin IS NOT NULL AND y_bin IS NOT NULL")
        .groupBy("x", "y", "x_bin", "y_bin")
        .agg(F.sum("n").alias("n"))
        .select(
            get(column_names, "x").alias("column_x"),
            get(column_names, "y").alias("column_y"),
            "x_bin",
            "y_bin",
            "n",
        )
    )
