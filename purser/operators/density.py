"""Gaussian kernel density estimation (KDE).

Values are first aggregated into narrow bins, so the kernel is evaluated per bin rather than per row, and only at
grid points within the kernel cutoff. The cost after binning is therefore bounded regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from purser.operators.joins import lookup_join
from purser.operators.quantiles import column_quantiles
from purser.operators.reshape import unpivot_numeric
from purser.workspace import materialize

# Beyond this many bandwidths the kernel underflows to zero in double precision, so truncating it is lossless.
KERNEL_CUTOFF = 39

# This resolution keeps every point of a curve within 0.3% of the unbinned estimate, including the far tails.
BINS_PER_BANDWIDTH = 256

# Silverman's (1986) rule of thumb, with fallbacks for a zero IQR or standard deviation.
BANDWIDTH_SQL = """
    0.9D * pow(n, -0.2D) * coalesce(
        nullif(least(sd, (q3 - q1) / 1.34D), 0), nullif(sd, 0), nullif(abs(mean), 0), 1
    )
"""


def density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), points: int = 512
) -> DataFrame:
    """Estimate a density curve for each column and group with at least two values.

    Returns `(column_name, *by, point, n, x, bandwidth, density)`. Each curve has its own bandwidth. All curves of
    a column share one grid spanning the column's range.
    """
    keys = ["column_name", *by]
    params_df = _compute_kde_parameters(df, columns, by)
    x_sql = f"(low + (high - low) * point / {points - 1})"

    bins_df = (
        lookup_join(unpivot_numeric(df, columns, by), params_df, keys)
        .groupBy(*keys, expr(f"rint(value / bandwidth * {BINS_PER_BANDWIDTH}) AS bin"))
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
    )
    start_sql, stop_sql = (
        f"try_divide(centre {sign} {KERNEL_CUTOFF} * bandwidth - low, high - low) * {points - 1}"
        for sign in "-+"
    )
    kernels_df = (
        lookup_join(bins_df, params_df, keys)
        .selectExpr(
            "*",
            f"greatest(floor({start_sql}), 0) AS start",
            f"least(ceil({stop_sql}), {points - 1}) AS stop",
        )
        .selectExpr("*", "explode(sequence(int(start), int(stop))) AS point")
        .selectExpr(
            *keys,
            "point",
            f"weight * exp(-0.5D * pow(({x_sql} - centre) / bandwidth, 2)) AS mass",
        )
    )
    grid_df = params_df.selectExpr(
        *keys, f"explode(sequence(0, {points - 1})) AS point", "0D AS mass"
    )
    sums_df = (
        kernels_df.unionByName(grid_df)
        .groupBy(*keys, "point")
        .agg(F.sum("mass").alias("mass"))
    )
    density_sql = "mass / (n * bandwidth * sqrt(2 * pi()))"
    curves_df = lookup_join(sums_df, params_df, keys).filter("n >= 2")
    return curves_df.selectExpr(
        *keys, "point", "n", f"{x_sql} AS x", "bandwidth", f"{density_sql} AS density"
    )


def _compute_kde_parameters(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `(column_name, *by, n, bandwidth, low, high)` per group. `low` and `high` span the entire column."""
    keys = ["column_name", *by]
    stats_df = column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by, moments=True)
    ranges_df = stats_df.groupBy("column_name").agg(
        F.min("min_value").alias("low"), F.max("max_value").alias("high")
    )
    params_df = lookup_join(stats_df, ranges_df, ["column_name"])
    return materialize(
        params_df.selectExpr(*keys, "n", f"{BANDWIDTH_SQL} AS bandwidth", "low", "high")
    )
