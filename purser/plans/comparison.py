"""Sensitivity analysis: build the same reports under both cleaning strategies and compare the results."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from purser.plans import charts, inference, survival
from purser.plans.features import GROUPED_RECIPE, SIMPLE_RECIPE, encode
from purser.plans.study_run import StudyRun
from purser.plans.traits import distinct_passengers
from purser.sources.schemas import PASSENGER_SCHEMA
from purser.sources.tables import read_input

RECIPES = {"grouped": GROUPED_RECIPE, "simple": SIMPLE_RECIPE}


class ReportSpec(NamedTuple):
    """A report's builder, source table, two grouping keys (`items`), and SQL for its metric (`figure`) and count (`n`)."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    items: tuple[str, str]
    figure: str
    n: str = "max(n)"


REPORTS = {
    "pair_plot_correlations": ReportSpec(
        inference.key_feature_correlations,
        "encoded",
        ("column_x", "column_y"),
        "max(r)",
    ),
    "pair_plot_bins": ReportSpec(
        charts.pair_plot_bins, "encoded", ("column_x", "column_y"), "count(*)", "sum(n)"
    ),
    "pair_plot_densities": ReportSpec(
        charts.pair_plot_densities, "encoded", ("column_name", "NULL"), "max(bandwidth)"
    ),
    "outcome_densities": ReportSpec(
        charts.outcome_densities,
        "features",
        ("column_name", "survived"),
        "max(bandwidth)",
    ),
    "survival_by_age_class": ReportSpec(
        survival.by_age_and_class,
        "features",
        ("age_group", "pclass"),
        "max(survival_rate)",
    ),
}


def compare_cleaning_strategies(
    spark: SparkSession, records_path: str, output: str
) -> DataFrame:
    """Write the `REPORTS` to `output`/grouped and `output`/simple, and return each strategy's metric per report key.

    The result has the columns `(report, item_a, item_b, n_grouped, n_simple, figure_grouped, figure_simple)`. A key
    that is absent under one strategy gets a count of 0 and a null metric for that strategy.
    """
    records = read_input(spark, records_path, PASSENGER_SCHEMA)
    with StudyRun(spark, [records_path], output) as run:
        passengers = run.keep(
            "passengers", lambda: distinct_passengers(records, SIMPLE_RECIPE.columns)
        )
        features = {
            strategy: run.keep(f"{strategy}/features", recipe.features, passengers)
            for strategy, recipe in RECIPES.items()
        }
        encoded = {
            strategy: run.keep(f"{strategy}/encoded", encode, features[strategy])
            for strategy in RECIPES
        }
        sources = {"features": features, "encoded": encoded}
        reports = {
            (strategy, name): run.report(
                f"{strategy}/{name}", spec.build, sources[spec.source][strategy]
            )
            for name, spec in REPORTS.items()
            for strategy in RECIPES
        }
        comparison = run.report(
            "comparison",
            lambda *dfs: _pivot_by_strategy(dict(zip(reports, dfs))),
            *reports.values(),
        )
        run.finish()
        return comparison.result()


def _pivot_by_strategy(reports: dict[tuple[str, str], DataFrame]) -> DataFrame:
    metrics_df = reduce(
        DataFrame.union,
        (
            _extract_metrics(strategy, name, df)
            for (strategy, name), df in reports.items()
        ),
    )
    count_exprs = (
        f"sum(if(way = '{strategy}', n, 0)) AS n_{strategy}" for strategy in RECIPES
    )
    metric_exprs = (
        f"max(if(way = '{strategy}', figure, NULL)) AS figure_{strategy}"
        for strategy in RECIPES
    )
    return metrics_df.groupBy("report", "item_a", "item_b").agg(
        *map(expr, (*count_exprs, *metric_exprs))
    )


def _extract_metrics(
    strategy: str, report_name: str, report_df: DataFrame
) -> DataFrame:
    spec = REPORTS[report_name]
    group_keys = (
        expr(f"string({sql}) AS item_{suffix}") for sql, suffix in zip(spec.items, "ab")
    )
    metrics_df = report_df.groupBy(*group_keys).agg(
        expr(f"{spec.n} AS n"), expr(f"double({spec.figure}) AS figure")
    )
    return metrics_df.withColumns({"way": lit(strategy), "report": lit(report_name)})
