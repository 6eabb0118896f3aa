"""Bootstrap confidence intervals for survival rates and imputation values."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from purser.operators.bootstrap import Bootstrap, percentile_intervals
from purser.operators.rows import drop_missing
from purser.parallel import run_concurrently
from purser.plans import rules
from purser.plans.cleaning import clean_grouped, normalize
from purser.plans.traits import age_band
from purser.sources.store import StoredTable

GROUP_KEYS = ("statistic", "pclass", "level")


def bootstrap_intervals(
    passengers: DataFrame, output: str, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Compute 95% confidence intervals for survival rates by class and age band, and for grouped imputation medians.

    `level` is the age band for a rate, the sex for a median age and null for a median fare. The table at `output` is
    overwritten with the statistics of each resample, and the bounds are computed from that table.
    """
    tasks = partial(_bootstrap_rates, passengers, bootstrap), partial(
        _bootstrap_medians, passengers, bootstrap
    )
    rates_df, medians_df = run_concurrently(passengers.sparkSession, *tasks)
    return percentile_intervals(
        StoredTable(passengers.sparkSession, output).write(
            rates_df.unionByName(medians_df)
        ),
        GROUP_KEYS,
    )


def _bootstrap_rates(passengers: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    banded_df = clean_grouped(passengers.drop("fare", "embarked")).withColumn(
        "level", age_band()
    )
    return bootstrap.rates(
        banded_df.selectExpr("*", "'survival_rate' AS statistic"),
        "survived",
        GROUP_KEYS,
    )


def _bootstrap_medians(passengers: DataFrame, bootstrap: Bootstrap) -> DataFrame:
    donor_dfs = (
        drop_missing(normalize(passengers), fill.keys)
        .filter(fill.donor)
        .selectExpr(
            f"'median_{fill.column}'",
            "pclass",
            "sex" if "sex" in fill.keys else "string(NULL)",
            fill.column,
        )
        for fill in rules.GROUP_FILLS
    )
    return bootstrap.medians(
        reduce(DataFrame.union, donor_dfs).toDF(*GROUP_KEYS, "donated"),
        "donated",
        GROUP_KEYS,
    )
