"""Exact rank correlations for any data size and any number of ties, without enumerating row pairs.

Rows are first aggregated into contingency table cells, one per distinct (x, y). Kendall's tau then requires the
discordant pair count. The cells are range-partitioned into strips along x and along y. Any two cells share an x strip,
or else share a y strip, or else are ordered by their strip ids alone. The first two cases are counted within each
strip; the third is the same problem on a much smaller grid.
"""

import math
from collections import Counter
from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from purser.functions.sql import finite_sql
from purser.operators.joins import lookup_join
from purser.operators.running import sum_before, with_running
from purser.operators.skew import HotKeys
from purser.parallel import run_concurrently
from purser.workspace import create_local_df, materialize, stage

# Target cells per strip. Raised to 4 * sqrt(total cells) if that is larger: a few million for a trillion cells.
CELLS_PER_STRIP = 2**16

# Pair counts use decimals because they overflow 64 bits at about four billion rows.
PAIR_COUNT_COLUMNS = ("concordant", "discordant", "tied_x", "tied_y")
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `(column_x, column_y, n, *PAIR_COUNT_COLUMNS, kendall_tau, spearman_rho)` for each pair of columns.

    Each column is paired with every later one, using the rows where both values are finite, compared as doubles. Two
    rows that are equal in both columns count toward both tie counts. The coefficients are Kendall's tau-b and the
    correlation of average ranks; both are null if either column is constant.
    """
    if len(columns) < 2:
        raise ValueError("rank correlations need two columns or more")
    pairs = list(combinations(columns, 2))
    struct_exprs = (
        f"struct({i} AS pair, {finite_sql(x)} AS x, {finite_sql(y)} AS y)"
        for i, (x, y) in enumerate(pairs)
    )
    stacked = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").dropna()
    cells = stage(stacked.groupBy("pair", "x", "y").agg(count("*").alias("n")))
    discordant, sums = run_concurrently(
        df.sparkSession, partial(discordant_pairs, cells), partial(_rank_sums, cells)
    )
    rows = [
        (*names, *_compute_rank_statistics(sums.get(i), discordant[i]))
        for i, names in enumerate(pairs)
    ]
    count_fields = ", ".join(
        f"{name} {_EXACT_DECIMAL_TYPE}" for name in PAIR_COUNT_COLUMNS
    )
    schema = f"column_x string, column_y string, n long, {count_fields}, kendall_tau double, spearman_rho double"
    return create_local_df(df.sparkSession, rows, schema)


def discordant_pairs(cells: DataFrame) -> Counter[int]:
    """Count discordant row pairs per column pair, given a materialized table of distinct cells (pair, x, y, n)."""
    counts = Counter()
    while (num_cells := cells.count()) > (
        strip_size := max(CELLS_PER_STRIP, 4 * math.isqrt(num_cells))
    ):
        # Break ties on the other axis, so a partition boundary inside a run of ties never introduces an inversion.
        for strip_col, sort_cols in (("x_strip", ("x", "y")), ("y_strip", ("y", "x"))):
            partitioned = cells.repartitionByRange(
                math.ceil(num_cells / strip_size), "pair", *sort_cols
            )
            cells = stage(partitioned.withColumn(strip_col, spark_partition_id()))
        x_strips = cells.selectExpr("pair", "x_strip AS strip", "x", "y", "n")
        counts += _count_inversions_within_strips(
            x_strips.union(
                cells.selectExpr("pair", "-1 - y_strip", "x_strip", "y", "n")
            )
        )
        grid = cells.groupBy(
            "pair", expr("double(x_strip) AS x"), expr("double(y_strip) AS y")
        )
        cells = stage(grid.agg(F.sum("n").alias("n")))
    return counts + _count_inversions_within_strips(cells.withColumn("strip", lit(0)))


def _count_inversions_within_strips(cells: DataFrame) -> Counter[int]:
    def count_inversions(strip: pa.Table) -> pa.Table:
        inversions = _count_weighted_inversions(
            *(strip[name].to_numpy() for name in ("x", "y", "n"))
        )
        return pa.table(
            {
                "pair": strip["pair"][:1],
                "found": pa.array([inversions], pa.decimal128(38)),
            }
        )

    strip_counts = cells.groupBy("pair", "strip").applyInArrow(
        count_inversions, f"pair int, found {_EXACT_DECIMAL_TYPE}"
    )
    return Counter(
        {
            pair: int(total)
            for pair, total in strip_counts.groupBy("pair").sum("found").collect()
        }
    )


def _count_weighted_inversions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> int:
    """Sort cells by x, then radix sort by y, accumulating for each cell the weight of earlier cells with a larger y."""
    order = np.lexsort((y, x))
    ranks = np.unique(y, return_inverse=True)[1][order]
    weights = weights[order]
    inversion_weights = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_bit_set = (ranks >> bit & 1).astype(bool)
        prefix_weight = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        is_run_start = np.diff(ranks >> bit + 1, prepend=-1) != 0
        inversion_weights += (
            prefix_weight - np.maximum.accumulate(prefix_weight * is_run_start)
        ) * ~is_bit_set
        order = np.argsort(is_bit_set, kind="stable")
        ranks = ranks[order]
        weights = weights[order]
        inversion_weights = inversion_weights[order]
    return math.sumprod(weights.tolist(), inversion_weights.tolist())


def _rank_sums(cells: DataFrame) -> dict[int, Row]:
    """Per column pair, compute the row count, doubled tie counts, and sums of squares and products of centred ranks."""
    stacked = cells.selectExpr("pair", "stack(2, 'x', x, 'y', y) AS (axis, value)", "n")
    by_value = stacked.groupBy("pair", "axis", "value")
    marginals = stage(by_value.agg(F.sum("n").alias("ties"), count("*").alias("cells")))
    cumulative = with_running(
        marginals, ["pair", "axis"], ["value"], before=sum_before("ties")
    )
    with_totals = lookup_join(
        cumulative,
        materialize(cells.groupBy("pair").agg(F.sum("n").alias("size"))),
        ["pair"],
    )
    ranks = stage(
        with_totals.withColumn("rank", expr("double(2 * before + ties - size)"))
    )

    joined, agg_exprs = cells, [
        "sum(n) AS n",
        "sum(n * rank_x * rank_y) AS product",
        f"sum({_ties_sql('n')}) AS both",
    ]
    for axis, other_axis in ("xy", "yx"):
        axis_ranks = ranks.filter(col("axis") == axis).withColumnRenamed("value", axis)
        rank_lookup = axis_ranks.selectExpr(
            "pair", axis, f"rank AS rank_{axis}", f"ties AS ties_{axis}"
        )
        joined = HotKeys.from_sizes(axis_ranks, ["pair", axis], "cells").join(
            joined, rank_lookup, [other_axis]
        )
        agg_exprs += [
            f"sum(n * pow(rank_{axis}, 2)) AS square_{axis}",
            f"sum({_ties_sql(f'ties_{axis}')}) AS {axis}",
        ]
    return {
        row.pair: row
        for row in joined.groupBy("pair").agg(*map(expr, agg_exprs)).collect()
    }


def _ties_sql(tie_count_col: str) -> str:
    return f"cast(n AS decimal(18, 0)) * cast({tie_count_col} - 1 AS decimal(18, 0))"


def _compute_rank_statistics(sums: Row | None, discordant: int) -> tuple:
    if sums is None:
        return 0, *[Decimal(0)] * len(PAIR_COUNT_COLUMNS), None, None
    row_pairs, (tied_x, tied_y, tied_both) = math.comb(sums.n, 2), (
        int(sums[name]) // 2 for name in ("x", "y", "both")
    )
    concordant = row_pairs - tied_x - tied_y + tied_both - discordant
    tau = rho = None
    if untied_product := (row_pairs - tied_x) * (row_pairs - tied_y):
        tau = (concordant - discordant) / math.sqrt(untied_product)
        rho = max(
            -1.0, min(sums.product / math.sqrt(sums.square_x * sums.square_y), 1.0)
        )
    return sums.n, *map(Decimal, (concordant, discordant, tied_x, tied_y)), tau, rho
