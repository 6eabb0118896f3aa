"""Poisson bootstrap confidence intervals for rates and medians, at a cost independent of the number of resamples.

Each resample gives every value a Poisson(1) weight (Hanley and MacGibbon, 2006). Weights are assigned to ranks in a
group's sorted values and seeded by a hash of the group keys, so results are deterministic across partitionings, row
orders and reruns. A sum of these weights is also Poisson and splits binomially between two halves of a range. Only
the sums along the binary search path to a target rank therefore need to be sampled, and the table is only counted
and ranked, never replicated per resample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    expr,
    lit,
    posexplode_outer,
    xxhash64,
)

from purser.functions.sql import double_sql, finite_sql, quoted
from purser.operators.nearest import as_of_join
from purser.operators.running import sum_before, with_running
from purser.operators.skew import get_shuffle_partitions
from purser.workspace import stage


@dataclass(frozen=True)
class ResampleWeights:
    """Bootstrap weights for ranks 0 to n - 1 of one group. All methods are vectorized over the resamples."""

    seed: int
    n: int
    resamples: int

    def total(self) -> np.ndarray:
        """Return the size of each resample, redrawing any that are empty."""
        rng = np.random.default_rng(self.seed % 2**64)
        sizes = np.zeros(self.resamples, np.int64)
        while (is_empty := sizes == 0).any():
            sizes[is_empty] = rng.poisson(self.n, is_empty.sum())
        return sizes

    def halve(self, low: int, high: int, weight: np.ndarray) -> tuple[int, np.ndarray]:
        """Bisect the rank range [low, high) and return the midpoint and the weight of the lower half."""
        mid = (low + high) // 2
        rng = np.random.default_rng([self.seed % 2**64, low, high])
        return mid, rng.binomial(weight, (mid - low) / (high - low))

    def share_from(self, rank: int) -> np.ndarray:
        """Return the fraction of the total weight at or above `rank`."""
        low = 0
        high = self.n
        range_weight = self.total()
        weight_above = 0
        while low < rank < high:
            mid, left_weight = self.halve(low, high, range_weight)
            if rank < mid:
                high, range_weight, weight_above = (
                    mid,
                    left_weight,
                    weight_above + range_weight - left_weight,
                )
            else:
                low = mid
                range_weight = range_weight - left_weight
        return (weight_above + range_weight * (rank == low)) / self.total()

    def middle_ranks(self) -> np.ndarray:
        """Return a two-row array with the ranks of each resample's lower and upper median."""

        def find_ranks(
            offsets: np.ndarray, low: int, high: int, weight: np.ndarray
        ) -> np.ndarray:
            in_range = (offsets >= 0) & (offsets < weight)
            if high - low == 1 or not in_range.any():
                return low * in_range
            mid, left_weight = self.halve(low, high, weight)
            return find_ranks(offsets, low, mid, left_weight) + find_ranks(
                offsets - left_weight, mid, high, weight - left_weight
            )

        sizes = self.total()
        return find_ranks(np.array([(sizes - 1) // 2, sizes // 2]), 0, self.n, sizes)


@dataclass(frozen=True)
class Bootstrap:
    """Poisson bootstrap with a configurable number of resamples and random seed.

    Both statistics return `(*keys, n, resample, value)` for each group with at least one valid value; null keys form
    their own group. Resample 0 is the original sample, so it holds the exact statistic.
    """

    resamples: int = 1000
    seed: int = 0

    def rates(self, df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
        """Bootstrap the fraction of 1s among values that are 0 or 1, using a single count aggregation."""
        count_exprs = count("*").alias("n"), expr(
            f"count_if({quoted(column)} = 0) AS _zeros"
        )
        groups = (
            df.filter(f"{quoted(column)} IN (0, 1)").groupBy(*keys).agg(*count_exprs)
        )

        def sample_rates(weights: ResampleWeights, zero_count: int) -> np.ndarray:
            return np.append(
                (weights.n - zero_count) / weights.n, weights.share_from(zero_count)
            )

        return self._drawn(
            groups, keys, sample_rates, "double", "_zeros"
        ).withColumnRenamed("_place", "resample")

    def medians(self, df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
        """Bootstrap the median of the finite values, using one count aggregation and one sort of distinct values."""
        values = df.select(*keys, expr(f"{finite_sql(column)} AS _number")).filter(
            "_number IS NOT NULL"
        )
        counts = stage(
            values.groupBy(*keys, "_number").agg(count("*").alias("_copies"))
        )

        def sample_median_ranks(weights: ResampleWeights) -> np.ndarray:
            return np.append(
                [(weights.n - 1) // 2, weights.n // 2], weights.middle_ranks().T
            )

        target_ranks = stage(
            self._drawn(
                counts.groupBy(*keys).agg(F.sum("_copies").alias("n")),
                keys,
                sample_median_ranks,
                "long",
            )
        )
        ranked = stage(
            with_running(counts, keys, ["_number"], _first_rank=sum_before("_copies"))
        )
        middle_values = as_of_join(
            target_ranks, ranked, keys, "value", "_first_rank", {"_number": "value"}
        )
        median_expr = expr(
            "if(min(value) = max(value), min(value), min(value) / 2 + max(value) / 2) AS value"
        )
        return middle_values.groupBy(
            *keys, "n", expr("int(_place div 2) AS resample")
        ).agg(median_expr)

    def _drawn(
        self,
        groups: DataFrame,
        keys: Sequence[str],
        sampler: Callable[..., np.ndarray],
        dtype: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Apply `sampler` to each group's weights and `extra_cols`, and explode to `(*keys, n, _place, value)`."""
        resamples = self.resamples

        @arrow_udf(f"array<{dtype}>")
        def sample_udf(args: pa.Array) -> pa.Array:
            return pa.array(
                [
                    sampler(ResampleWeights(seed, n, resamples), *rest)
                    for seed, n, *rest in args.to_pylist()
                ]
            )

        samples = posexplode_outer(
            sample_udf(array(xxhash64(lit(self.seed), *keys), "n", *extra_cols))
        )
        repartitioned = groups.repartition(
            get_shuffle_partitions(groups.sparkSession), *keys
        )
        return repartitioned.select(*keys, "n", samples.alias("_place", "value"))


def percentile_intervals(
    resamples: DataFrame, keys: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Compute `(*keys, n, estimate, ci_low, ci_high)` from `Bootstrap` output, which has a fixed row count per group."""
    bounds = {"ci_low": (1 - level) / 2, "ci_high": (1 + level) / 2}
    resampled_sql = "if(resample > 0, value, NULL)"
    percentiles = (
        expr(f"percentile({resampled_sql}, {double_sql(q)}) AS {name}")
        for name, q in bounds.items()
    )
    return resamples.groupBy(*keys, "n").agg(
        expr("min_by(value, resample) AS estimate"), *percentiles
    )
