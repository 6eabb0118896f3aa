"""Missing value imputation with constants, medians and modes, globally or per group."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from purser.functions.sql import finite_sql, is_finite_sql, quoted
from purser.operators.columns import is_missing_sql
from purser.operators.joins import lookup_join
from purser.operators.profile import mode
from purser.operators.quantiles import (
    MEDIAN,
    column_quantiles,
    group_median,
    with_group_median,
)
from purser.operators.reshape import unpivot_numeric
from purser.operators.rows import drop_missing


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN with a constant per column. Unlike `fillna`, a float value widens an integer column."""
    return df.withColumns(
        {
            name: when(expr(is_missing_sql(df.schema[name])), value).otherwise(
                col(quoted(name))
            )
            for name, value in values.items()
        }
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values."""
    medians = {
        row.column_name: row.median
        for row in column_quantiles(df, columns, MEDIAN).collect()
    }
    return {name: medians.get(name) for name in columns}


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's median. Zeros and negatives are treated as valid values."""
    return fill_constant(df, column_medians(df, columns))


def impute_mode(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Impute missing values with the column's most frequent value."""
    return fill_constant(df, {column: mode(df, column, weight)})


@dataclass(frozen=True)
class GroupFill:
    """A rule for imputing a numeric column with the median of each row's group.

    `donor` and `recipient` are SQL predicates that select the rows used to compute the median and the rows to
    impute. A recipient whose group has no donors becomes null. Fitting (`learn`) and applying are separate
    steps, so medians fitted on one table can be applied to another table or a stream.
    """

    column: str
    keys: tuple[str, ...]
    donor: str
    recipient: str

    @classmethod
    def for_sentinel(
        cls, column: str, keys: Sequence[str], sentinel: float = 0
    ) -> "GroupFill":
        """Create a rule that imputes sentinel and missing values from values above the sentinel. Lower values are kept."""
        finite_value = f"{is_finite_sql(column)} AND {quoted(column)}"
        return cls(
            column,
            tuple(keys),
            f"{finite_value} > {sentinel}",
            f"({finite_value} != {sentinel}) IS NOT TRUE",
        )

    @classmethod
    def for_range(
        cls, column: str, keys: Sequence[str], low: float, high: float
    ) -> "GroupFill":
        """Create a rule that imputes out-of-range and missing values from those in (low, high], skipping null keys."""
        in_range = f"({quoted(column)} > {low} AND {quoted(column)} <= {high})"
        keys_not_null = [f"{quoted(key)} IS NOT NULL" for key in keys]
        return cls(
            column,
            tuple(keys),
            in_range,
            " AND ".join([f"{in_range} IS NOT TRUE", *keys_not_null]),
        )

    def learn(self, df: DataFrame) -> DataFrame:
        """Return `(*keys, fill_value)` for each group that has donors."""
        medians_df = group_median(df, self.column, self.keys, expr(self.donor))
        return medians_df.select(*self.keys, expr("median AS fill_value"))

    def apply(self, df: DataFrame, fill_values_df: DataFrame) -> DataFrame:
        """Impute the recipient rows of `df` with the fill values returned by `learn`."""
        return self._filled(lookup_join(df, fill_values_df, self.keys)).drop(
            "fill_value"
        )

    def trace(self, df: DataFrame) -> DataFrame:
        """Impute `df` from its own group medians, adding the audit columns `fill_value` and `was_filled`.

        Suitable for high-cardinality keys, since it does not build a lookup table of all the medians.
        """
        with_median_df = with_group_median(
            df, self.column, self.keys, expr(self.donor), "fill_value"
        )
        return self._filled(
            with_median_df.selectExpr(
                "*", f"{self.recipient} AND fill_value IS NOT NULL AS was_filled"
            )
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return `(*keys, donors, recipients, fill_value)` for every group, including those without donors."""
        counts = expr(f"count_if({self.donor}) AS donors"), expr(
            f"count_if({self.recipient}) AS recipients"
        )
        return lookup_join(
            drop_missing(df, self.keys).groupBy(*self.keys).agg(*counts),
            self.learn(df),
            self.keys,
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.column,
            expr(f"if({self.recipient}, fill_value, {finite_sql(self.column)})"),
        )


def fit_imputers(
    df: DataFrame, fills: Sequence[GroupFill], categorical_cols: Sequence[str]
) -> tuple[dict[str, object], dict[GroupFill, DataFrame]]:
    """Compute each categorical column's `mode` and each fill's `learn` result in as many passes as a single median.

    Each imputation target has its own grouping keys. A categorical (string) column is grouped by its own values
    with a dummy value of zero, since only the group sizes are needed.
    """
    targets = [
        *(
            (fill.keys, f"if({fill.donor}, {finite_sql(fill.column)}, NULL)")
            for fill in fills
        ),
        *(((name,), "0D") for name in categorical_cols),
    ]
    if not targets:
        return {}, {}
    value_exprs = {}
    targets_by_key = defaultdict(list)
    for index, (group_keys, value_sql) in enumerate(targets):
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in group_keys)
        value_exprs[f"_subject_{index}"] = expr(
            f"if({keys_not_null}, {value_sql}, NULL)"
        )
        for key in group_keys:
            targets_by_key[key].append(f"_subject_{index}")
    masked_keys = {
        key: when(col("_subject").isin(names), col(quoted(key)))
        for key, names in targets_by_key.items()
    }
    unpivoted_df = unpivot_numeric(
        df.withColumns(value_exprs), list(value_exprs), list(targets_by_key)
    ).toDF(*targets_by_key, "_subject", "_donated")
    medians_df = column_quantiles(
        unpivoted_df.withColumns(masked_keys),
        ["_donated"],
        MEDIAN,
        ["_subject", *targets_by_key],
    )
    target_dfs = (medians_df.filter(col("_subject") == name) for name in value_exprs)
    fill_values = {
        fill: next(target_dfs).select(*fill.keys, expr("median AS fill_value"))
        for fill in fills
    }
    mode_rows = {
        name: next(target_dfs).orderBy(desc("n"), name).first()
        for name in categorical_cols
    }
    return {name: row and row[name] for name, row in mode_rows.items()}, fill_values


def impute_sentinel_by_group(
    df: DataFrame, column: str, keys: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Fit and apply `GroupFill.for_sentinel` on the same DataFrame."""
    fill = GroupFill.for_sentinel(column, keys, sentinel)
    return fill.apply(df, fill.learn(df))


def impute_range_by_group(
    df: DataFrame, column: str, keys: Sequence[str], low: float, high: float
) -> DataFrame:
    """Fit and apply `GroupFill.for_range` on the same DataFrame."""
    fill = GroupFill.for_range(column, keys, low, high)
    return fill.apply(df, fill.learn(df))
