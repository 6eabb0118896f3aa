"""Pairwise-complete Pearson correlations: each pair of columns uses all rows where both are finite.

Thirty or so columns produce over five hundred pairs, too many for one SQL aggregate each. Instead, each task
computes the moments of all pairs with a few matrix products, and Spark merges the partial aggregates by pair.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from purser.functions.distributions import t_p_value
from purser.functions.numeric import round_value
from purser.functions.sql import MAX_SAFE_TO_SQUARE, quoted
from purser.operators.columns import numeric_columns
from purser.operators.reshape import reindex_report

_PAIR_SCHEMA = """
    x long, y long, n double, products double,
    seen_x double, unit_x double, origin_x double, drift_x double, squares_x double, low_x double, high_x double,
    seen_y double, unit_y double, origin_y double, drift_y double, squares_y double, low_y double, high_y double
"""

# A correlation this close to 1 or -1 differs from it only through floating-point error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def correlation(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the full symmetric correlation matrix as `(column_x, column_y, n, r)`.

    Defaults to all numeric columns. Columns with no finite values are excluded. `r` is null if either column is
    constant on the pair's rows.
    """
    columns = columns or numeric_columns(df)
    symmetric_pairs_sql = (
        "inline(array_distinct(array((x AS a, y AS b), (y AS a, x AS b))))"
    )
    matrix_df = (
        _correlation_upper_triangle(df, columns)
        .filter("has_values")
        .selectExpr(symmetric_pairs_sql, "n", "r")
    )
    return matrix_df.select(
        _column_name_at(columns, "a", "column_x"),
        _column_name_at(columns, "b", "column_y"),
        "n",
        "r",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return `(later_column, earlier_column, n, r)` for pairs with |r| >= `threshold`, rounding r to 3 decimals."""
    columns = columns or numeric_columns(df)
    correlated_df = (
        _correlation_upper_triangle(df, columns)
        .filter("x < y")
        .filter(F.abs("r") >= threshold)
    )
    name_cols = _column_name_at(columns, "y", "later_column"), _column_name_at(
        columns, "x", "earlier_column"
    )
    return correlated_df.select(*name_cols, "n", round_value(col("r"), 3).alias("r"))


def correlation_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test whether each pair's correlation differs from zero, returning `(column_x, column_y, n, r, t, p_value)`."""
    pairs_df = _correlation_upper_triangle(df, columns).filter("x < y")
    t_stats_df = pairs_df.selectExpr(
        "*", "if(n > 2, r * sqrt(try_divide(n - 2, 1 - r * r)), NULL) AS t"
    )
    p_value = when(expr("n > 2 AND abs(r) = 1"), 0.0).otherwise(
        t_p_value(col("t"), expr("n - 2"))
    )
    name_cols = _column_name_at(columns, "x", "column_x"), _column_name_at(
        columns, "y", "column_y"
    )
    report_df = t_stats_df.select(*name_cols, "n", "r", "t", p_value.alias("p_value"))
    return reindex_report(
        report_df,
        ["column_x", "column_y"],
        itertools.combinations(columns, 2),
        counts=["n"],
    )


def _column_name_at(columns: Sequence[str], index_col: str, alias: str) -> Column:
    return get(lit(list(columns)), expr(f"int({index_col})")).alias(alias)


def _correlation_upper_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(x, y, n, has_values, r)` for column indices x <= y. `has_values` is false if either column is empty."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    # Each task's sums are centred on its own means; Chan's formula re-centres them on the global means.
    pair_window = "OVER (PARTITION BY x, y)"
    scale_ratios = (
        f"unit_{c} / max(unit_{c}) {pair_window} AS ratio_{c}" for c in "xy"
    )
    rescale_exprs = {
        "products": "products * ratio_x * ratio_y",
        **{f"squares_{c}": f"squares_{c} * ratio_{c} * ratio_{c}" for c in "xy"},
        **{
            f"{name}_{c}": f"{name}_{c} * ratio_{c}"
            for name in ("origin", "drift")
            for c in "xy"
        },
    }
    means = (
        f"origin_{c} - max_by(origin_{c}, n) {pair_window} + drift_{c} AS mean_{c}"
        for c in "xy"
    )
    offsets = (
        f"mean_{c} - try_divide(sum(n * mean_{c}) {pair_window}, sum(n) {pair_window}) AS off_{c}"
        for c in "xy"
    )
    moments_df = (
        df.selectExpr(f"array({values_sql}) AS row")
        .mapInArrow(_compute_pair_moments, _PAIR_SCHEMA)
        .selectExpr("*", *scale_ratios)
        .withColumns({name: expr(sql) for name, sql in rescale_exprs.items()})
        .selectExpr("*", *means)
        .selectExpr("*", *offsets)
        .groupBy("x", "y")
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr("sum(seen_x) > 0 AND sum(seen_y) > 0 AS has_values"),
            expr("min(low_x) < max(high_x) AND min(low_y) < max(high_y) AS varies"),
            expr("sum(products + n * off_x * off_y) AS products"),
            *(
                expr(f"sum(squares_{c} + n * off_{c} * off_{c}) AS squares_{c}")
                for c in "xy"
            ),
        )
    )
    r = "if(varies, nanvl(try_divide(products, sqrt(squares_x) * sqrt(squares_y)), NULL), NULL)"
    return moments_df.selectExpr(
        "x",
        "y",
        "n",
        "has_values",
        f"if(abs({r}) > {_PERFECT_CORRELATION_THRESHOLD}D, sign({r}), {r}) AS r",
    )


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per column pair."""
    accumulator = None
    for batch in batches:
        values = (
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
            .T
        )
        accumulator = accumulator or _PairMomentAccumulator(len(values))
        accumulator.add(values)
    if accumulator is not None:
        yield accumulator.to_batch()


class _PairMomentAccumulator:
    """Running sums in which entry [i, j] aggregates column i over the rows where column j is also finite.

    Each column is divided by its scale factor `unit`: 1, or a power of two that prevents overflow when squaring.
    """

    def __init__(self, width: int) -> None:
        self.origin = np.full(width, np.nan)
        self.unit = np.ones(width)
        self.n, self.total, self.squares, self.products = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        """Accumulate a batch of shape `(n_columns, n_rows)`."""
        is_finite = np.isfinite(values)
        # Centre on a typical value to avoid catastrophic cancellation in the variance of large values such as IDs.
        for i in np.flatnonzero(np.isnan(self.origin) & is_finite.any(axis=1)):
            self.origin[i] = np.median(values[i, is_finite[i]])
        centred = self._in_units(
            np.where(is_finite, values - self.origin[:, None], 0.0)
        )
        mask = is_finite.astype(float)
        self.n += mask @ mask.T
        self.total += centred @ mask.T
        self.squares += np.square(centred) @ mask.T
        self.products += centred @ centred.T
        # Min and max are only used to detect constant columns, so stop updating them once they differ.
        for i, j in np.argwhere(self.low >= self.high):
            pair_values = values[i, is_finite[i] & is_finite[j]]
            self.low[i, j], self.high[i, j] = pair_values.min(
                initial=self.low[i, j]
            ), pair_values.max(initial=self.high[i, j])

    def _in_units(self, centred: np.ndarray) -> np.ndarray:
        """Scale a batch, first increasing the scale factors as needed and rescaling the running sums to match."""
        max_magnitude = np.abs(centred).max(axis=1) + np.abs(np.nan_to_num(self.origin))
        scale = np.exp2(
            np.ceil(np.log2(np.maximum(max_magnitude / MAX_SAFE_TO_SQUARE, self.unit)))
        )
        ratio, self.unit = (self.unit / scale)[:, None], scale
        self.total, self.squares = self.total * ratio, self.squares * ratio * ratio
        self.products = self.products * ratio * ratio.T
        return centred if (scale == 1).all() else centred / scale[:, None]

    def to_batch(self) -> pa.RecordBatch:
        """Return the sums for pairs x <= y, centred on each pair's own means (`origin` plus `drift`)."""
        x, y = np.triu_indices(len(self.origin))
        mean_offset = self.total / np.maximum(self.n, 1)
        columns = {
            "x": x,
            "y": y,
            "n": self.n[x, y],
            "products": (self.products - self.total * mean_offset.T)[x, y],
        }
        for suffix, i, j in (("x", x, y), ("y", y, x)):
            columns |= {
                f"seen_{suffix}": self.n[i, i],
                f"unit_{suffix}": self.unit[i],
                f"origin_{suffix}": (np.nan_to_num(self.origin) / self.unit)[i],
                f"drift_{suffix}": mean_offset[i, j],
                f"squares_{suffix}": (self.squares - self.total * mean_offset)[i, j],
                f"low_{suffix}": self.low[i, j],
                f"high_{suffix}": self.high[i, j],
            }
        return pa.record_batch(columns)
