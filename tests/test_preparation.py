"""Tests for vector layouts and saved preparations against hand-computed values and full refits, on synthetic data."""

import math
import shutil
from pathlib import Path

import pytest
from pyspark.ml.linalg import SparseVector

from purser.operators.encoding import one_hot
from purser.operators.factors import as_factors
from purser.operators.scorecard import feature_vector
from purser.operators.vectors import VECTOR_COLUMNS, VectorLayout
from purser.plans import rules
from purser.plans.preparation import Preparation
from purser.queries.features_sql import PREPARE_GROUPED, PREPARE_SIMPLE
from purser.sources.schemas import UPDATE_SCHEMA, SchemaError
from purser.sources.tables import read_table
from purser.streaming.feeds import append_to_table, read_file_stream
from tests.support import assert_rows_equal, run_duckdb, get_final_plan, table


@pytest.fixture(scope="module")
def saved(spark, awkward_data, tmp_path_factory):
    """Return a directory of preparations fitted on the edge-case data: version 1 is simple, version 2 is grouped."""
    base_dir = tmp_path_factory.mktemp("preparation")
    for strategy in ("simple", "grouped"):
        Preparation.learn(
            read_table(spark, awkward_data, "passenger_records"), strategy
        ).save(f"{base_dir}/learned")
    return str(shutil.copytree(base_dir / "learned", base_dir / "shipped"))


def test_vector_encoding_matches_hand_computed_values(spark):
    schema = "`x.y` double, size string, deck int, never string, feature_count string"
    rows = [
        (0.0, "L", 10, None, ""),
        (0.0, "S", 9, None, ""),
        (0.0, "M", None, None, ""),
        (0.0, "M", 9, None, ""),
    ]
    training = as_factors(
        table(spark, schema, rows), ["size"], {"size": ["S", "M", "L"]}
    )
    layout = VectorLayout.learn(training, ["x.y"], ["never", "size", "deck"])
    expected = {
        (0.0, "S", 9, None): ([0], [0.0], ["never"], []),
        (2.5, "L", 10, "a"): ([0, 2, 3], [2.5, 1.0, 1.0], [], ["never"]),
        (math.inf, "M", 11, None): ([1], [1.0], ["x.y", "never"], ["deck"]),
        (None, "m", None, None): ([], [], ["x.y", "never", "deck"], ["size"]),
    }
    encoded = layout.encode(
        table(spark, schema, [(*row, "replaced") for row in expected])
    )
    assert encoded.columns == ["x.y", "size", "deck", "never", *VECTOR_COLUMNS]
    assert_rows_equal(encoded, [(*row, 4, *vector) for row, vector in expected.items()])
    assert dict(encoded.select("size", feature_vector()).collect())[
        "L"
    ] == SparseVector(4, {0: 2.5, 2: 1.0, 3: 1.0})
    with pytest.raises(ValueError, match="only once"):
        VectorLayout.learn(training, ["deck"], ["deck"])


def test_encodes_skewed_category_with_too_many_levels_to_broadcast(spark):
    layout = VectorLayout.learn(spark.range(12_000).toDF("booking"), [], ["booking"])
    encoded = layout.encode(
        spark.range(15_000).selectExpr("if(id % 3 = 0, 7, id) AS booking")
    )
    bookings = [7 if i % 3 == 0 else i for i in range(15_000)]
    expected = [
        (
            n,
            11_999,
            *(([n - 1], [1.0], [], []) if n < 12_000 else ([], [], [], ["booking"])),
        )
        for n in bookings
    ]
    assert_rows_equal(encoded, expected)


@pytest.mark.parametrize(
    "version, statement",
    [(1, PREPARE_SIMPLE), (None, PREPARE_GROUPED)],
    ids=["simple", "grouped"],
)
def test_loaded_preparation_reproduces_features_on_subset_of_training_data(
    spark, awkward_data, saved, version, statement
):
    predicate = "passenger_id % 4 = 1"
    records = (
        read_table(spark, awkward_data, "passenger_records")
        .filter(predicate)
        .distinct()
    )
    prepared = one_hot(
        Preparation.load(spark, saved, version).features(records), rules.CATEGORY_LEVELS
    )
    expected = run_duckdb(
        awkward_data, f"SELECT * FROM ({statement}) WHERE {predicate}"
    )
    assert_rows_equal(prepared.select(*expected.columns), expected.fetchall())


def test_streaming_vectors_match_batch_and_batch_needs_no_extra_scan_or_shuffle(
    spark, awkward_data, saved, tmp_path
):
    preparation = Preparation.load(spark, saved)
    columns = ["update_id", *VECTOR_COLUMNS]
    batch_df = preparation.vectors(
        read_table(spark, awkward_data, "passenger_updates")
    ).select(*columns)
    assert all("passenger_updates" in path for path in batch_df.inputFiles())
    assert "hashpartitioning" not in get_final_plan(batch_df)
    stream_df = preparation.vectors(
        read_file_stream(
            spark, f"{awkward_data}/passenger_updates.parquet", UPDATE_SCHEMA
        )
    )
    assert_rows_equal(
        append_to_table(stream_df.select(*columns), str(tmp_path)).result(), batch_df
    )


def test_interrupted_save_keeps_previous_version_current(spark, saved):
    Path(saved, "version-0000000003-attempt-0001", "settings").mkdir(parents=True)
    assert Preparation.load(spark, saved).strategy == "grouped"
    with pytest.raises(FileNotFoundError):
        Preparation.load(spark, saved, 3)


def test_rejects_missing_columns_and_changed_rules(
    spark, awkward_data, saved, monkeypatch
):
    with pytest.raises(SchemaError, match="fare is missing"):
        Preparation.load(spark, saved).vectors(
            read_table(spark, awkward_data, "holdout_passengers").drop("fare")
        )
    monkeypatch.setattr(rules, "AGE_BREAKS", (10, 18, 35, 60))
    with pytest.raises(ValueError, match="other rules"):
        Preparation.load(spark, saved)
