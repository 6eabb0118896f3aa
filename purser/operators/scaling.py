"""Summary statistics and z-score standardization for numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from purser.functions.sql import double_sql, finite_sql, sample_sd_sql
from purser.operators.reshape import aggregate_per_column


def moments_sql(value: str) -> dict[str, str]:
    """Return the SQL aggregates `n`, `mean`, `sd`, `min_value` and `max_value` for an expression."""
    return {
        "n": f"count({value})",
        "mean": f"avg({value})",
        "sd": sample_sd_sql(value),
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute the `moments_sql` aggregates over each column's finite values in a single pass."""
    if not columns:
        return {}
    stats_df = aggregate_per_column(
        df, {name: moments_sql(finite_sql(name)) for name in columns}
    )
    return {row.column_name: row for row in stats_df.collect()}


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    moments: Mapping[str, Row] | None = None,
    suffix: str = "_z",
) -> DataFrame:
    """Add a z-score, (value - mean) / sample standard deviation, for each of `columns` present in `df`.

    `moments` takes the output of `column_moments` and is computed from `df` by default. The z-score is null if the
    standard deviation is zero or undefined.
    """
    present_columns = [name for name in columns if name in df.columns]
    moments = column_moments(df, present_columns) if moments is None else moments

    def z_score(name: str) -> Column:
        if name not in moments:
            return expr("double(NULL)")
        mean = double_sql(moments[name].mean)
        stddev = double_sql(moments[name].sd or None)
        return expr(f"({finite_sql(name)} - {mean}) / {stddev}")

    return df.withColumns({name + suffix: z_score(name) for name in present_columns})
