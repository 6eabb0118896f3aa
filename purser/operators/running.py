"""Running totals and previous/next non-null values within arbitrarily large ordered groups.

A window sorts each group in a single task, so it is used directly only for non-skewed groups. Hot groups are
range-partitioned instead. Each range is aggregated to one summary row, a window over the summaries computes the value
carried into each range from the others, and that value is prepended to the range as an extra row.

The partition count is derived from the row count. By default Spark sizes partitions by compressed bytes, and a sort
needs many times that much memory.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from purser.operators.joins import split_hot_keys
from purser.workspace import stage

# Approximate maximum number of rows sorted per task, regardless of table size.
TASK_ROWS = 250_000

# Smaller tables use one task per core, but at least this many, since executors may still be starting.
MIN_TASKS = 8


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over the preceding or following rows, always excluding the current row."""

    value: str
    is_total: bool = False
    looks_ahead: bool = False


def sum_before(value: str) -> RunningAggregate:
    """Return an aggregate for the sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(value, is_total=True)


def last_before(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(value)


def first_after(value: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value in the following rows."""
    return RunningAggregate(value, looks_ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped by `keys`, with each group sorted ascending by `order`, nulls first.

    Null keys form their own group, and the order of ties is undefined. Operations can be chained, and non-skewed groups
    are shuffled once for the whole chain. Each row's `_range` identifies which of the `tasks` partitions sorts it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int
    ordinary: DataFrame
    ranged: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect, range-partition and stage the hot groups. Scans `df` up to five times, so it should be cheap to read."""
        num_partitions = max(
            math.ceil(df.count() / TASK_ROWS),
            df.sparkSession.sparkContext.defaultParallelism,
            MIN_TASKS,
        )
        split = split_hot_keys(df, keys)
        if split.hot_keys.isEmpty():
            return cls(
                keys,
                order,
                num_partitions,
                _repartition_by_group(df, keys, num_partitions),
                None,
            )
        # Use the input partition ID as a tiebreaker, so that even a run of equal rows is split across ranges.
        hot_rows = split.hot_rows.withColumn("_range", spark_partition_id())
        ranged = hot_rows.repartitionByRange(
            num_partitions, *keys, *order, "_range"
        ).withColumn("_range", spark_partition_id())
        return cls(
            keys,
            order,
            num_partitions,
            _repartition_by_group(split.ordinary_rows, keys, num_partitions),
            stage(ranged),
        )

    def with_running(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add running aggregate columns. Their names must not clash with existing columns."""
        values = {name: expr(aggregate.value) for name, aggregate in columns.items()}
        partition_keys = [*self.keys, "_range"]
        ordinary = _with_running_aggregates(
            self.ordinary.withColumns(values), partition_keys, self.order, columns
        )
        if self.ranged is None:
            return replace(self, ordinary=ordinary)
        hot_rows = self.ranged.withColumns({**values, "_is_row": lit(True)})
        # Repartition first: the aggregation also sorts, and a single scan task would read many staged ranges at once.
        summaries = (
            self._by_range(hot_rows)
            .groupBy(*partition_keys)
            .agg(*(self._summary(*column) for column in columns.items()))
        )
        carry_rows = _with_running_aggregates(
            summaries, self.keys, ["_range"], columns
        ).withColumn("_is_row", lit(False))
        combined = self._by_range(
            hot_rows.unionByName(carry_rows, allowMissingColumns=True)
        )
        ranged = _with_running_aggregates(
            combined, partition_keys, self.order, columns, "_is_row"
        )
        return replace(
            self, ordinary=ordinary, ranged=ranged.filter("_is_row").drop("_is_row")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply `func` to filter rows or add columns. It must pass any unknown columns through unchanged."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            ranged=None if self.ranged is None else func(self.ranged),
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.ordinary
            if self.ranged is None
            else self.ordinary.unionByName(self.ranged)
        ).drop("_range")

    def _by_range(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.tasks, "_range")

    def _summary(self, name: str, aggregate: RunningAggregate) -> Column:
        if aggregate.is_total:
            return F.sum(name).alias(name)
        boundary_fn = min_by if aggregate.looks_ahead else max_by
        return boundary_fn(name, when(isnotnull(name), struct(*self.order))).alias(name)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns to `df` with a single `OrderedGroups.with_running` call."""
    return OrderedGroups.of(df, keys, order).with_running(**columns).rows()


def _repartition_by_group(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition groups on a dedicated column, since a window would reshuffle on a floating-point key."""
    return df.withColumn(
        "_range", pmod(F.hash(struct(*keys)), lit(num_partitions))
    ).repartitionById(num_partitions, "_range")


def _with_running_aggregates(
    df: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *order_prefix: str,
) -> DataFrame:
    def build_window_expr(name: str, aggregate: RunningAggregate) -> Column:
        sort_columns = map(desc if aggregate.looks_ahead else asc, order)
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order_prefix, *sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if aggregate.is_total:
            return coalesce(F.sum(name).over(window), lit(0))
        return last(name, ignorenulls=True).over(window)

    return df.withColumns(
        {
            name: build_window_expr(name, aggregate)
            for name, aggregate in columns.items()
        }
    )
