"""Tests for batch job side effects: validation, logging, persisted output, reruns and failure recovery."""

import logging
from functools import partial
from pathlib import Path

import pytest

from purser import cli
from purser.parallel import run_concurrently
from purser.plans import charts, features, intake, studies
from purser.plans.study_run import StudyRun
from purser.queries import cleaning as cleaning_queries
from purser.queries import features as feature_queries
from purser.queries.catalog import all_queries
from purser.queries.features_sql import FEATURES_GROUPED
from purser.queries.intake_sql import ASSEMBLE_PASSENGERS
from purser.queries.studies import run_exploration_study, run_inference_study
from purser.sources.exports import PassengerCsv
from purser.sources.schemas import (
    HOLDOUT_SCHEMA,
    LABEL_SCHEMA,
    PASSENGER_SCHEMA,
    UPDATE_SCHEMA,
    SchemaError,
)
from purser.sources.store import StoredTable
from tests.made_up import (
    CSV_HEADER,
    generate_edge_case_tables,
    passenger,
    update,
    write_rows,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    run_duckdb,
    get_final_plan,
    statement_of,
    table,
)


def test_cleaning_logs_missing_and_invalid_counts_after_deduplication(
    spark, tmp_path, caplog
):
    rows = [passenger(1, age=None, cabin=None)] * 2 + [
        passenger(2, fare=0.0, age=101.0)
    ]
    data_dir = write_tables(tmp_path, {"passenger_records": rows})
    caplog.set_level(logging.INFO, "purser")
    cleaning_queries.clean_simple(spark, data_dir)
    assert "age has 1 null and 0 empty" in caplog.text
    caplog.clear()
    cleaning_queries.clean_grouped(spark, data_dir)
    for message in (
        "cabin has 1 null and 1 empty",
        "fare has 1 impossible",
        "age has 1 impossible",
        "parch has 0 imp",
    ):
        assert message in caplog.text


def test_prepare_features_validates_schema_logs_indicators_and_overwrites_output(
    spark, tmp_path, caplog
):
    records = table(spark, PASSENGER_SCHEMA, [passenger(1), passenger(2, age=4.0)])
    with pytest.raises(SchemaError, match="ticket is missing"):
        features.prepare_features(
            records.drop("ticket"), features.SIMPLE_RECIPE, str(tmp_path)
        )
    caplog.set_level(logging.INFO, "purser")
    features.prepare_features(records, features.SIMPLE_RECIPE, str(tmp_path))
    assert "added indicator columns: ['sex_male', 'embarked_q'" in caplog.text
    features.prepare_features(
        records.where("passenger_id = 2"), features.SIMPLE_RECIPE, str(tmp_path)
    )
    assert_rows_equal(
        StoredTable(spark, str(tmp_path)).read().select("passenger_id", "age_z"),
        [(2, None)],
    )


def test_one_hot_encoding_drops_only_the_first_level(spark, awkward_data):
    wide = (
        feature_queries.prepare_with_discovered_levels(spark, awkward_data)
        .toPandas()
        .set_index("passenger_id")
    )
    source = (
        run_duckdb(awkward_data, FEATURES_GROUPED)
        .df()
        .set_index("passenger_id")
        .loc[wide.index]
    )
    assert {"title_prof", "sex_unknown", "pclass_10", "pclass_na", "fare_z"} <= set(
        wide
    )
    assert "age_group_child" not in wide and not set(features.CATEGORIES) & set(wide)
    for name in features.CATEGORIES:
        indicators = wide.filter(regex=f"^{name}_").fillna(0)
        levels = source[name].astype("string").fillna("no value")
        assert len(indicators.columns) == levels.nunique() - 1
        assert indicators.sum(axis=1).max() == 1
        assert len(indicators.drop_duplicates()) == levels.nunique()
        assert (
            len(indicators.assign(level=levels).drop_duplicates()) == levels.nunique()
        )


def test_one_hot_encoding_handles_high_cardinality_titles(spark, tmp_path):
    rows = [passenger(k, full_name=f"Vale, T{k:04d}. Orlo") for k in range(4500)] + [
        passenger(-1, full_name="")
    ]
    wide = feature_queries.prepare_with_discovered_levels(
        spark, write_tables(tmp_path, {"passenger_records": rows})
    )
    title_cols = [name for name in wide.columns if name.startswith("title")]
    assert title_cols == [*(f"title_t{k:04d}" for k in range(1, 4500)), "title_na"]
    sample_rows = [
        row.asDict() for row in wide.where("passenger_id IN (-1, 0, 4499)").collect()
    ]
    active_indicators = {
        row["passenger_id"]: [name for name in title_cols if row[name]]
        for row in sample_rows
    }
    assert active_indicators == {-1: ["title_na"], 0: [], 4499: ["title_t4499"]}


def test_sparse_encoding_persists_all_indicator_names(spark, small_data, tmp_path):
    encoded = feature_queries.one_hot_discovered(spark, small_data, str(tmp_path))
    names = StoredTable(spark, str(tmp_path)).read()
    assert_rows_equal(
        names.select("indicator", "indicator_no"),
        encoded.select("indicator", "indicator_no").distinct(),
    )


def test_combine_datasets_reports_missing_and_conflicting_labels(spark, tmp_path):
    training = table(spark, PASSENGER_SCHEMA, [passenger(9)])
    holdout = table(spark, HOLDOUT_SCHEMA, [passenger(k) for k in (1, 2, 3, 3, 4)])
    labels = table(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (2, 1), (4, None), (5, 1)])
    with pytest.raises(ValueError, match="same columns.*cabin"):
        intake.combine_datasets(training, holdout.drop("cabin"), labels, str(tmp_path))
    assert not list(tmp_path.iterdir())

    for _ in range(2):
        intake.combine_datasets(training, holdout, labels, str(tmp_path))
    combined = (
        PassengerCsv(spark, f"{tmp_path}/combined")
        .read()
        .select("passenger_id", "survived")
    )
    assert_rows_equal(
        combined, [(9, 0), (1, 1), (2, None), (3, None), (3, None), (4, None)]
    )
    problems = StoredTable(spark, f"{tmp_path}/label_problems").read()
    assert_rows_equal(
        problems, [(2, "conflicting"), (3, "unlabelled"), (4, "unlabelled")]
    )


def test_incremental_merge_matches_single_batch_after_failure_and_replay(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=4, size=80)
    initial = table(spark, PASSENGER_SCHEMA, tables["passenger_records"])
    feed = tables["passenger_updates"]
    expected = intake.merge_updates(
        table(spark, UPDATE_SCHEMA, feed), f"{tmp_path}/once", initial
    )

    location = f"{tmp_path}/batches"
    newest_first = sorted(feed, key=lambda row: row["recorded_at"], reverse=True)
    after_first_batch = intake.merge_updates(
        table(spark, UPDATE_SCHEMA, newest_first[:50]), location, initial
    )
    failing = table(spark, UPDATE_SCHEMA, [update(999, 999, 1)]).where(
        "assert_true(update_id < 0, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        intake.merge_updates(failing, location)
    assert_rows_equal(
        intake.read_current_passengers(spark, location), after_first_batch
    )
    for batch in (newest_first[50:], feed):
        assert_rows_equal(
            intake.merge_updates(table(spark, UPDATE_SCHEMA, batch), location), expected
        )


@pytest.mark.parametrize("known", [[], [1, 2, 4]])
def test_compaction_preserves_rows_and_stale_updates_are_still_ignored(
    spark, tmp_path, known
):
    location = str(tmp_path)
    initial = (
        table(spark, PASSENGER_SCHEMA, list(map(passenger, known))) if known else None
    )
    early = table(
        spark,
        UPDATE_SCHEMA,
        [update(10, 5, 1, age=40.0), update(11, 5, 2), update(12, 5, 3)],
    )
    before = intake.merge_updates(early, location, initial).collect()
    # Simulate uncommitted output from an interrupted compaction.
    table(spark, UPDATE_SCHEMA, [update(99, 99, 1)]).write.parquet(
        f"{location}/base/version-0000000002-attempt-0001"
    )
    assert_rows_equal(intake.read_current_passengers(spark, location), before)

    compacted = intake.compact_passenger_table(spark, location)
    assert_rows_equal(compacted, before)
    assert "Exchange" not in get_final_plan(compacted)

    late = table(
        spark,
        UPDATE_SCHEMA,
        [update(20, 4, 1), update(21, 5, 2), update(9, 5, 3), update(22, 0, 4)],
    )
    expected = [(1, 10), (2, 21), (3, 12), (4, 22)]
    assert_rows_equal(
        intake.merge_updates(late, location, initial).select(
            "passenger_id", "update_id"
        ),
        expected,
    )
    assert_rows_equal(
        intake.compact_passenger_table(spark, location).select(
            "passenger_id", "update_id"
        ),
        expected,
    )


def assert_reports_match(spark, manifest, data_dir):
    """Assert that each report matches the result of the same-named query on ``data_dir``."""

    def check_report(entry):
        query = all_queries()[entry.report]
        statement = statement_of(query)
        expected = (
            run_duckdb(data_dir, statement).fetchall()
            if statement
            else query(spark, data_dir).collect()
        )
        assert entry.row_count == len(expected)
        assert_rows_equal(spark.read.parquet(entry.location), expected, tolerance=1e-7)

    run_concurrently(spark, *(partial(check_report, entry) for entry in manifest))


def test_exploration_study_resumes_after_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    def raise_error(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(charts, "fare_boxes", raise_error)
        run_exploration_study(spark, awkward_data, str(tmp_path))
    committed_dir = StoredTable(spark, f"{tmp_path}/preview_passengers").folder()
    assert committed_dir and not StoredTable(spark, f"{tmp_path}/manifest").folder()

    manifest = run_exploration_study(spark, awkward_data, str(tmp_path)).collect()
    assert len(manifest) == 24 and committed_dir in {
        entry.location for entry in manifest
    }
    assert_reports_match(spark, manifest, awkward_data)


def test_inference_study_uses_combined_dataset(spark, typical_data, tmp_path):
    manifest = {
        entry.report: entry
        for entry in run_inference_study(
            spark, typical_data, f"{tmp_path}/out"
        ).collect()
    }
    combined = run_duckdb(typical_data, ASSEMBLE_PASSENGERS).fetchall()
    assert len(manifest) == 15 and manifest.pop("assemble_passengers").row_count == len(
        combined
    )
    assert_rows_equal(
        PassengerCsv(spark, f"{tmp_path}/out/assemble_passengers").read(), combined
    )

    rows = [dict(zip(PASSENGER_SCHEMA.names, row)) for row in combined]
    combined_dir = write_tables(tmp_path / "a", {"passenger_records": rows})
    assert_reports_match(
        spark,
        [manifest.pop(name) for name in ("profile_passengers", "prepare_simple")],
        combined_dir,
    )
    # The other reports contain no IDs. Standalone queries deduplicate by ID, so give each distinct row its own ID.
    ids = {row: index for index, row in enumerate(combined)}
    renumbered = [
        dict(zip(PASSENGER_SCHEMA.names, (ids[row], *row[1:]))) for row in combined
    ]
    assert_reports_match(
        spark,
        manifest.values(),
        write_tables(tmp_path / "b", {"passenger_records": renumbered}),
    )


def test_csv_study_keeps_rows_with_same_id_and_different_tickets(spark, tmp_path):
    # Synthetic passenger record.
    line = '1,3,"Vale, Mr. Orlo",male,,0,0,{ticket},8,,S'
    header = CSV_HEADER.replace("Survived,", "")
    files = {
        "train_passengers": [
            f"Survived,{header}",
            *["0," + line.format(ticket="T1")] * 2,
        ],
        "holdout_passengers": [header, line.format(ticket="T2")],
        "holdout_labels": ["PassengerId,Survived", "1,0"],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    manifest = run_inference_study(spark, str(tmp_path)).collect()
    counts = {entry.report: entry.row_count for entry in manifest}
    assert (
        counts["assemble_passengers"],
        counts["prepare_simple"],
        counts["correlated_feature_pairs"],
    ) == (3, 2, 0)


def test_study_validates_inputs_before_writing(spark, small_data, tmp_path):
    with pytest.raises(SchemaError, match="survived is missing"):
        studies.run_exploratory_study(
            spark,
            f"{small_data}/holdout_passengers.parquet",
            f"{small_data}/ports.parquet",
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_new_run_starts_after_completion_or_input_change(spark, tmp_path):
    input_dir = tmp_path / "labels"
    output_dir = str(tmp_path / "out")

    def run_study(finish: bool) -> int:
        with StudyRun(spark, [str(input_dir)], output_dir) as study:
            study.report("copy", lambda: spark.read.parquet(str(input_dir))).result()
            if finish:
                study.finish()
            return study.number

    write_rows(input_dir / "a.parquet", "holdout_labels", [{"passenger_id": 1}])
    assert [
        run_study(finish=False),
        run_study(finish=True),
        run_study(finish=False),
    ] == [1, 1, 2]
    write_rows(input_dir / "b.parquet", "holdout_labels", [{"passenger_id": 2}])
    assert run_study(finish=True) == 3
    assert_rows_equal(
        StoredTable(spark, f"{output_dir}/copy").read(), [(1, None), (2, None)]
    )


def test_cli_prints_and_saves_result(spark, small_data, tmp_path, capsys):
    cli.main(
        [
            "export_passengers_csv",
            small_data,
            "--output",
            f"{tmp_path}/csv",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert "passenger_id" in capsys.readouterr().out
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/saved").read(),
        PassengerCsv(spark, f"{tmp_path}/csv").read(),
    )


def test_cli_help_and_docs_list_every_query():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in all_queries()
        if name not in help_text or f"`{name}`" not in documentation
    ] == []
