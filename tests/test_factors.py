import shutil

import pytest

from purser.operators import factors
from purser.operators.encoding import discover_levels
from purser.plans.rules import AGE_BANDS
from purser.queries import features
from purser.sources.store import StoredTable
from tests.support import assert_rows_equal, table

ROWS = [
    (1, "low", 10, "b"),
    (2, "high", 9, ""),
    (3, None, -1, " b"),
    (4, "odd", None, "𝔸"),
    (5, "low", 9, "Ａ"),
]


@pytest.fixture(scope="module")
def plain(spark):
    return table(spark, "id int, `a.size` string, number int, word string", ROWS)


@pytest.fixture(scope="module")
def stored(spark, plain, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("factors"))
    factors.write_factors(
        factors.as_factors(
            plain, plain.columns[1:], {"a.size": ["low", "mid", "high"]}
        ),
        location,
    )
    return spark.newSession().read.parquet(StoredTable(spark, location).folder())


def test_parquet_read_preserves_declared_and_observed_levels(stored):
    levels = [
        stored.schema[name].metadata["levels"]
        for name in factors.factor_columns(stored)
    ]
    assert levels == [
        ["low", "mid", "high"],
        ["-1", "9", "10"],
        ["", " b", "b", "Ａ", "𝔸"],
    ]
    assert_rows_equal(stored, ROWS)


def test_factor_codes_and_one_hot_columns_are_stable_after_filtering(stored):
    filtered = stored.filter("id IN (2, 4)").withColumnRenamed("word", "name")
    assert_rows_equal(
        factors.with_factor_codes(filtered),
        [(2, "high", 3, 9, 2, "", 1), (4, "odd", None, None, None, "𝔸", 5)],
    )
    encoded = factors.one_hot_factors(stored.filter("id < 4"), ["a.size"])
    assert_rows_equal(
        encoded.select("id", "a_size_mid", "a_size_high"),
        [(1, 0, 0), (2, 0, 1), (3, None, None)],
    )


def test_sorting_and_level_discovery_use_level_order_from_metadata(stored):
    numbered = factors.number_by_levels(stored, ["a.size", "number"], tiebreak=["id"])
    assert_rows_equal(numbered.select("row_no", "id"), enumerate([5, 1, 2, 3, 4], 1))
    assert factors.factor_columns(numbered) == stored.columns[1:]
    assert discover_levels(stored, ["a.size"]) == {
        "a.size": ["low", "high", "odd", None]
    }


def test_high_cardinality_levels_are_stored_in_table_directory(spark, tmp_path):
    df = spark.range(18_000).selectExpr("if(id % 3 = 0, 0, id - id div 3) AS number")
    factors.write_factors(
        factors.as_factors(df, ["number"]).filter("number % 2 = 0"), f"{tmp_path}/first"
    )
    loaded = factors.read_factors(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "copy"))
    )
    assert list(loaded.schema["number"].metadata) == ["level_table"]
    assert all(
        "/copy/" in path for path in factors.level_table(loaded, "number").inputFiles()
    )
    encoded = factors.with_factor_codes(loaded)
    assert_rows_equal(
        encoded.selectExpr("count(*)", "every(number_code <=> number + 1)"),
        [(12_000, True)],
    )
    with pytest.raises(ValueError, match="too many"):
        factors.one_hot_factors(loaded, ["number"])


def test_duplicate_or_missing_levels_raise_descriptive_errors(plain):
    with pytest.raises(ValueError, match="declared twice"):
        factors.as_factors(plain, ["word"], {"word": ["a", "a"]})
    with pytest.raises(ValueError, match="word carries no levels"):
        factors.with_factor_codes(plain, ["word"])


def test_rerun_overwrites_feature_table_and_levels(
    spark, small_data, empty_data, tmp_path
):
    for data_dir, classes in ((small_data, ["1", "2", "3"]), (empty_data, [])):
        features.store_ordered_categories(spark, data_dir, str(tmp_path))
        schema = factors.read_factors(spark, str(tmp_path)).schema
        assert len(schema) == 18
        assert [
            schema[name].metadata["levels"] for name in ("age_group", "pclass")
        ] == [list(AGE_BANDS), classes]
