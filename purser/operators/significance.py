"""Hypothesis tests. Spark aggregates the data to a few sums per test; only tail probabilities use Python."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, sqrt

from purser.functions.distributions import (
    chi_square_p_value,
    t_critical_value,
    t_p_value,
)
from purser.functions.sql import finite_sql, quoted
from purser.operators.frequencies import level_counts
from purser.operators.joins import lookup_join
from purser.operators.reshape import (
    reindex_column_report,
    aggregate_per_column,
    unpivot_numeric,
)
from purser.operators.scaling import moments_sql
from purser.workspace import materialize


def chi_square(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Run Pearson's chi-square test of independence between each column and `target`.

    Returns `(column_name, n, statistic, df, p_value, corrected)`. Each test uses the rows where both values are
    non-null. Yates's (1934) continuity correction is applied to 2x2 tables. If either variable has only one level,
    the test is undefined and its results are null.
    """
    counts = level_counts(df, columns, [target]).toDF(
        "column_name", "level", "heading", "n"
    )
    cells = materialize(counts.filter("level IS NOT NULL AND heading IS NOT NULL"))
    row_totals = cells.groupBy("column_name", "level").agg(
        F.sum("n").alias("row_total")
    )
    column_totals = materialize(
        cells.groupBy("column_name", "heading").agg(F.sum("n").alias("heading_total"))
    )
    grand_totals = column_totals.groupBy("column_name").agg(
        expr("sum(heading_total) AS total"), expr("count(*) AS width")
    )
    for marginal, keys in (
        (row_totals, ["level"]),
        (column_totals, ["heading"]),
        (grand_totals, []),
    ):
        cells = lookup_join(cells, marginal, ["column_name", *keys])

    # An empty cell contributes its expected count, so a row's empty cells can be summed without enumerating them.
    per_level = (
        cells.selectExpr("*", "double(row_total) * heading_total / total AS expected")
        .groupBy("column_name", "total", "width", "level", "row_total")
        .agg(
            expr("sum(pow(n - expected, 2) / expected) AS occupied"),
            expr("double(row_total) * (total - sum(heading_total)) / total AS empty"),
            expr("max(abs(n - expected)) AS gap"),
        )
    )
    per_table = per_level.groupBy("column_name", expr("total AS n"), "width").agg(
        expr("sum(occupied + empty) AS plain"),
        expr("int(nullif((count(*) - 1) * (width - 1), 0)) AS df"),
        expr("max(gap) AS gap"),
    )
    # All four cells of a 2x2 table have the same |observed - expected|, which Yates's correction reduces by up to 0.5.
    statistic = "CASE WHEN df > 1 THEN plain WHEN df = 1 THEN if(gap > 0.5, plain * pow(1 - 0.5D / gap, 2), 0) END"
    results = reindex_column_report(per_table, columns, counts=["n"]).withColumn(
        "statistic", expr(statistic)
    )
    p_value = chi_square_p_value(col("statistic"), col("df")).alias("p_value")
    return results.select(
        "column_name", "n", "statistic", "df", p_value, expr("df <=> 1 AS corrected")
    )


def welch_t_test(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    sides: Sequence | None = None,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Run Welch's (1947) two-sided t-test of equal means (first group minus second) for each column in one pass.

    Returns `(column_name, n_first, n_second, mean_first, mean_second, t, df, p_value, ci_low, ci_high)`.
    `sides` gives the two values of `group_col` to compare; if omitted, the column must have exactly two distinct
    non-null values. Test results are null if either group has fewer than two finite values or both are constant.
    """
    group_key = col(quoted(group_col))
    sides = sides or sorted(
        row[0] for row in df.select(group_key).dropna().distinct().take(3)
    )
    if len(sides) != 2:
        raise ValueError(f"a t-test compares exactly two values of {group_col}")

    def build_group_aggregates(column: str) -> dict[str, str]:
        moments = {
            side: moments_sql(f"if(_{side}, {finite_sql(column)}, NULL)")
            for side in ("first", "second")
        }
        return {
            f"{name}_{side}": sql[name]
            for name in ("n", "mean", "sd")
            for side, sql in moments.items()
        }

    flagged_df = df.withColumns(
        {"_first": group_key == sides[0], "_second": group_key == sides[1]}
    )
    results = (
        aggregate_per_column(
            flagged_df, {column: build_group_aggregates(column) for column in columns}
        )
        .selectExpr(
            "*",
            "sd_first * sd_first / n_first AS v1",
            "sd_second * sd_second / n_second AS v2",
        )
        .selectExpr(
            "*",
            "mean_first - mean_second AS difference",
            "nullif(v1 + v2, 0) AS variance",
        )
        .selectExpr(
            "*",
            "difference / sqrt(variance) AS t",
            "1 / (pow(v1 / variance, 2) / (n_first - 1) + pow(v2 / variance, 2) / (n_second - 1)) AS df",
        )
    )
    margin = t_critical_value(confidence_level, col("df")) * sqrt("variance")
    return results.withColumns(
        {"p_value": t_p_value(col("t"), col("df")), "margin": margin}
    ).selectExpr(
        *(
            "column_name",
            "n_first",
            "n_second",
            "mean_first",
            "mean_second",
            "t",
            "df",
            "p_value",
        ),
        "difference - margin AS ci_low",
        "difference + margin AS ci_high",
    )


def rank_sum_test(
    df: DataFrame, columns: Sequence[str], group_col: str, sides: Sequence
) -> DataFrame:
    """Run the two-sided Wilcoxon rank-sum (Mann-Whitney U) test for each column. Normality is not assumed.

    Returns `(column_name, n_first, n_second, w, superiority, z, p_value)`. `sides` gives the two values of `group_col`
    to compare. `w` counts the pairs in which the first group has the greater value, with ties counting half, and
    `superiority` is `w` as a fraction of all pairs. `z` is corrected for ties and continuity, and is null if there are
    no pairs or all values are equal.

    Needs neither a cross join nor a global ranking. Distinct values are counted and range-partitioned; each partition
    counts its own pairs, and cross-partition pairs are derived from the partition totals.
    """
    group_key = col(quoted(group_col))
    grouped_values = unpivot_numeric(
        df.filter(group_key.isin(*sides)), columns, [group_col]
    ).groupBy("column_name", "value")
    counts = grouped_values.agg(
        count_if(group_key == sides[0]).alias("n_first"),
        count_if(group_key == sides[1]).alias("n_second"),
    )
    count_sql = "cast(n_first + n_second AS decimal(38, 0))"
    partials = counts.repartitionByRange("column_name", "value").selectExpr(
        "*",
        "spark_partition_id() AS part",
        "0.5D * n_first * n_second AS w",
        f"{count_sql} * {count_sql} * {count_sql} AS cubes",
    )
    totals = _merge_ordered_partials(
        _merge_ordered_partials(partials, ["column_name", "part"], "value"),
        ["column_name"],
        "part",
    )
    results = (
        reindex_column_report(totals, columns, counts=["n_first", "n_second", "w"])
        .selectExpr(
            "*",
            "double(n_first + n_second) AS n",
            "nullif(double(n_first) * n_second, 0) AS pairs",
        )
        .selectExpr(
            "*",
            "w - pairs / 2 AS d",
            f"double(nullif({count_sql} * {count_sql} * {count_sql} - cubes, 0)) AS untied",
        )
        .selectExpr(
            "*",
            "(d - sign(d) / 2) / sqrt(pairs / 12 * try_divide(untied, n * (n - 1))) AS z",
        )
        .withColumn("p_value", chi_square_p_value(expr("z * z"), lit(1)))
    )
    return results.selectExpr(
        "column_name",
        "n_first",
        "n_second",
        "w",
        "w / pairs AS superiority",
        "z",
        "p_value",
    )


def _merge_ordered_partials(
    partials: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates that cover ascending value ranges.

    Each first-group value exceeds all second-group values in earlier ranges, so those pairs are added to `w`.
    """
    preceding_count = f"sum(n_second) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col}) - n_second"
    adjusted_df = partials.withColumn(
        "w", expr(f"w + double(n_first) * ({preceding_count})")
    )
    return adjusted_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_first", "n_second", "w", "cubes"))
    )
