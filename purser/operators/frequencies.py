"""Counts, shares, rates and crosstabs. Multi-column operators count all columns in a single pass.

The optional `weight` argument names a frequency weight column: the number of observations each row represents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from purser.functions.numeric import format_percent, percentage
from purser.functions.sql import quoted
from purser.operators.joins import lookup_join, null_safe_inner_join
from purser.operators.reshape import unpivot_categorical
from purser.workspace import materialize


def grouped_counts(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `(*keys, n)` for each distinct key combination, including those with nulls."""
    return df.groupBy(*keys).agg(
        (count("*") if weight is None else F.sum(quoted(weight))).alias("n")
    )


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return `(column_name, level, *group_by, n)`: the `grouped_counts` of each column's values, cast to string."""
    unpivoted_df = unpivot_categorical(
        df, columns, group_by if weight is None else [*group_by, weight]
    )
    return grouped_counts(unpivoted_df, ["column_name", "level", *group_by], weight)


def with_group_total(
    counts_df: DataFrame, keys: Sequence[str], output_col: str = "total"
) -> DataFrame:
    """Add the per-group sum of `n` to each row of `counts_df`, which should already be materialized.

    Uses a join because a window would shuffle an entire group to one task, regardless of its cardinality.
    """
    return lookup_join(
        counts_df, counts_df.groupBy(*keys).agg(F.sum("n").alias(output_col)), keys
    )


def _with_share(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        with_group_total(materialize(counts_df), keys)
        .withColumn("share", expr("n / total"))
        .drop("total")
    )


def frequency(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the frequency table `(column_name, level, n, share)` of each column's non-null values."""
    return _with_share(
        level_counts(df, columns, weight=weight).filter("level IS NOT NULL"),
        ["column_name"],
    )


def share_within(df: DataFrame, columns: Sequence[str], category: str) -> DataFrame:
    """Return `(column_name, level, category, n, share)`, with shares summing to 1 per level. Nulls are included."""
    return _with_share(level_counts(df, columns, [category]), ["column_name", "level"])


def crosstab(
    df: DataFrame, columns: Sequence[str], pivot_col: str, weight: str | None = None
) -> DataFrame:
    """Return each column's crosstab in long format: `(column_name, level, pivot_col, n, percentage)`.

    Includes every combination of non-null level and non-null `pivot_col` value, with 0 for empty cells.
    Percentages are relative to the crosstab's grand total and rounded to two decimals.
    """
    pivot_sql = quoted(pivot_col)
    counts_df = materialize(level_counts(df, columns, [pivot_col], weight))
    levels_df = (
        counts_df.filter("level IS NOT NULL").select("column_name", "level").distinct()
    )
    pivot_values_df = (
        counts_df.filter(f"{pivot_sql} IS NOT NULL")
        .select("column_name", pivot_sql)
        .distinct()
    )
    zero_counts_df = null_safe_inner_join(
        levels_df, pivot_values_df, ["column_name"]
    ).withColumn("n", lit(0))
    observed_df = counts_df.filter(f"level IS NOT NULL AND {pivot_sql} IS NOT NULL")
    cells_df = (
        observed_df.unionByName(zero_counts_df)
        .groupBy("column_name", "level", pivot_sql)
        .agg(F.sum("n").alias("n"))
    )
    totals_df = observed_df.groupBy("column_name").agg(F.sum("n").alias("total"))
    percent_of_total = percentage(col("n"), col("total"))
    return (
        lookup_join(cells_df, totals_df, ["column_name"])
        .withColumn("percentage", percent_of_total)
        .drop("total")
    )


def crosstab_percent(
    df: DataFrame,
    columns: Sequence[str],
    pivot_col: str,
    output_names: Mapping,
    weight: str | None = None,
) -> DataFrame:
    """Return `crosstab` percentages in wide format; `output_names` maps each `pivot_col` value to a column name."""
    pivot_expr = col(quoted(pivot_col))
    counts_df = level_counts(df, columns, [pivot_col], weight).filter(
        "level IS NOT NULL"
    )
    valid_counts_df = materialize(
        counts_df.withColumn("n", when(pivot_expr.isNotNull(), col("n")).otherwise(0))
    )
    aggregates = [
        F.sum(when(pivot_expr == value, col("n")).otherwise(0)).alias(name)
        for value, name in output_names.items()
    ]
    pivoted_df = (
        with_group_total(valid_counts_df, ["column_name"])
        .groupBy("column_name", "level", "total")
        .agg(*aggregates)
    )
    percentages = {
        name: percentage(col(name), col("total")) for name in output_names.values()
    }
    return pivoted_df.withColumns(percentages).drop("total")


def group_rate(
    df: DataFrame, keys: Sequence[str], target: str, skip_nulls: bool = True
) -> DataFrame:
    """Return `(*keys, n, labelled, positives, rate, rate_label)` for a 0/1 target. Null keys form their own group.

    The rate is the mean over the `labelled` rows, those with a non-null target. If `skip_nulls` is False,
    the rate is null for any group that contains a null target.
    """
    target_sql = quoted(target)
    counts_df = df.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr(f"count({target_sql}) AS labelled"),
        expr(f"count_if({target_sql} = 1) AS positives"),
        expr(
            f"if({skip_nulls} OR count({target_sql}) = count(*), sum({target_sql}), NULL) AS _sum"
        ),
    )
    rates = {
        "rate": try_divide("_sum", "labelled"),
        "rate_label": format_percent(col("_sum"), col("labelled")),
    }
    return counts_df.withColumns(rates).drop("_sum")
