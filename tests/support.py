"""Helpers for building small DataFrames and comparing results."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from purser.workspace import create_local_df


def table(spark, schema, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples or dicts, repartitioned to exercise merging across partitions."""
    tuples = [
        [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, tuples, schema).repartition(num_partitions)


def create_double_df(spark, values, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame with a single double column `x`."""
    return table(
        spark,
        "x double",
        [(None if value is None else float(value),) for value in values],
        num_partitions,
    )


def evaluate_expression(spark, expression, schema: str, rows) -> list:
    """Evaluate a column expression on each row and return the results in input order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, tuples, schema).select(expression).collect()
    ]


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def statement_of(query) -> str | None:
    """Return the DuckDB SQL for a query function, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with floats compared within `tolerance`. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            (
                tuple(row)
                for row in (side.collect() if isinstance(side, DataFrame) else side)
            ),
            key=_order,
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:20]}"
    for got, want in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(got, want, strict=True)
        ), f"{got} is not {want}"


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_coalesced_partition_counts(df: DataFrame) -> dict[str, int]:
    """Execute a DataFrame and return the partition count of each AQE-coalesced shuffle, keyed by its first column."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    partition_counts = {}
    for node in nodes:
        if node.nodeName() == "AQEShuffleRead":
            partition_counts[node.output().head().name()] = node.partitionSpecs().size()
        is_stage = node.nodeName().endswith("QueryStage")
        children = node.children()
        nodes += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return partition_counts


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
