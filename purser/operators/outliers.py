"""Outlier detection, winsorizing and filtering with Tukey's fences, plus box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from purser.functions.numeric import clamp
from purser.functions.sql import double_sql, finite_sql, is_finite_sql, quoted
from purser.operators.joins import lookup_join
from purser.operators.quantiles import QUARTILES, column_quantiles
from purser.operators.reshape import unpivot_numeric

# Distance from the quartiles to the fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def with_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add `iqr`, `lower_fence` and `upper_fence` to a table that has `q1` and `q3`."""
    margin = f"{double_sql(k)} * (q3 - q1)"
    return quartiles.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {margin} AS lower_fence",
        f"q3 + {margin} AS upper_fence",
    )


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return `(column_name, *by, n, q1, median, q3, iqr, lower_fence, upper_fence)` using exact quartiles."""
    return with_fences(column_quantiles(df, columns, QUARTILES, by), k)


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    fences: DataFrame | None = None,
    suffix: str = "_w",
) -> DataFrame:
    """Add a copy of each column clamped to its fences. All rows are kept and nulls stay null.

    `fences` has one row per column, as returned by `iqr_fences`, and is computed from `df` by default. The copy of
    a column without fences is null.
    """
    bounds = {
        row.column_name: row
        for row in (iqr_fences(df, columns) if fences is None else fences).collect()
    }

    def clamp_column(name: str) -> Column:
        if name not in bounds:
            return expr("double(NULL)")
        clamped = clamp(
            col(quoted(name)), bounds[name].lower_fence, bounds[name].upper_fence
        )
        return when(expr(is_finite_sql(name)), clamped)

    return df.withColumns({name + suffix: clamp_column(name) for name in columns})


def _join_fences(df: DataFrame, column: str, by: Sequence[str], k: float) -> DataFrame:
    """Add the `lower_fence` and `upper_fence` of each row's group."""
    fences = iqr_fences(df, [column], by, k).select(*by, "lower_fence", "upper_fence")
    if by:
        return lookup_join(df, fences, by)
    lower, upper = fences.first() or (None, None)
    return df.selectExpr(
        "*",
        f"{double_sql(lower)} AS lower_fence",
        f"{double_sql(upper)} AS upper_fence",
    )


def filter_iqr(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows whose value lies strictly between the fences."""
    within_fences = (
        f"{finite_sql(column)} > lower_fence AND {finite_sql(column)} < upper_fence"
    )
    return (
        _join_fences(df, column, by, k)
        .filter(within_fences)
        .drop("lower_fence", "upper_fence")
    )


def box_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows strictly outside the fences, with the `side` ('low' or 'high') and the `fence` they crossed."""
    below = f"{finite_sql(column)} < lower_fence"
    above = f"{finite_sql(column)} > upper_fence"
    return (
        _join_fences(df, column, by, k)
        .filter(f"{below} OR {above}")
        .selectExpr(
            "*",
            f"if({below}, 'low', 'high') AS side",
            f"if({below}, lower_fence, upper_fence) AS fence",
        )
        .drop("lower_fence", "upper_fence")
    )


def fence_report(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return `iqr_fences` plus outlier counts (`n_below`, `n_above`) and whiskers (the extremes within the fences)."""
    keys = ["column_name", *by]
    fences = iqr_fences(df, columns, by, k)
    values_df = lookup_join(
        unpivot_numeric(df, columns, by),
        fences.select(*keys, "lower_fence", "upper_fence"),
        keys,
    )
    stats_df = values_df.groupBy(*keys).agg(
        expr("count_if(value < lower_fence) AS n_below"),
        expr("count_if(value > upper_fence) AS n_above"),
        expr("min(if(value >= lower_fence, value, NULL)) AS whisker_low"),
        expr("max(if(value <= upper_fence, value, NULL)) AS whisker_high"),
    )
    return lookup_join(stats_df, fences, keys).select(
        *fences.columns, *stats_df.columns[len(keys) :]
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `(column_name, *by, n, q1, median, q3, whisker_low, whisker_high, outliers)`, one row per box."""
    stats = ("n", "q1", "median", "q3", "whisker_low", "whisker_high")
    return fence_report(df, columns, by).select(
        "column_name", *by, *stats, expr("n_below + n_above AS outliers")
    )
