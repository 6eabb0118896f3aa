"""Tests for CSV I/O, raw file ingestion, stored tables and the workspace. Data is synthetic and often deliberately malformed."""

import csv
import itertools
import math
from contextlib import nullcontext
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from purser import workspace
from purser.plans import intake
from purser.queries.profiling import distinct_counts
from purser.sources import deliveries, exports, undeclared
from purser.sources.csv_files import read_csv, write_csv
from purser.sources.exports import PassengerCsv
from purser.sources.schemas import (
    DELIVERY_SCHEMA,
    LABEL_SCHEMA,
    PASSENGER_SCHEMA,
    SchemaError,
    enforce_schema,
)
from purser.sources.store import AppendOnlyTable, StoredTable
from purser.sources.tables import read_table
from tests.made_up import EDGE_CASE_FILES, CSV_HEADER, SCHEMALESS_FILES, passenger
from tests.support import assert_rows_equal, table


def read_with_python(directory) -> list[list[str]]:
    rows = []
    for path in Path(directory).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == CSV_HEADER.split(",")
        rows += records
    return rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "a", "Ж"]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(characters, repeat=length)
    ]
    rows = [
        passenger(k, full_name=text, embarked=text)
        for k, text in enumerate([*texts, 'long "' * 20_000])
    ]
    df = table(spark, PASSENGER_SCHEMA, rows)
    assert_rows_equal(PassengerCsv(spark, str(tmp_path)).write(df), df)
    stdlib_rows = [(int(row[0]), row[3], row[11]) for row in read_with_python(tmp_path)]
    assert_rows_equal(stdlib_rows, df.select("passenger_id", "full_name", "embarked"))


def test_csv_export_preserves_precision_and_writes_missing_values_as_na(
    spark, tmp_path
):
    precision_rows = [
        passenger(2**63 - 1, age=0.1 + 0.2, fare=5e-324),
        passenger(-5, age=math.inf, fare=-math.inf),
    ]
    sparse_row = passenger(
        1, survived=None, full_name="NA", sex=None, age=math.nan, ticket="007"
    )
    round_trip_df = PassengerCsv(spark, str(tmp_path)).write(
        table(spark, PASSENGER_SCHEMA, [*precision_rows, sparse_row])
    )
    assert_rows_equal(
        round_trip_df,
        table(
            spark,
            PASSENGER_SCHEMA,
            [*precision_rows, sparse_row | {"full_name": None, "age": None}],
        ),
        tolerance=0,
    )
    assert [
        "1",
        "NA",
        "3",
        "NA",
        "NA",
        "NA",
        "0",
        "0",
        "007",
        "8.0",
        "",
        "S",
    ] in read_with_python(tmp_path)


def test_read_csv_infers_schema_of_external_file(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        b'Id,Name,Age,Cabin.No\r\n1,"Vale, Ms. ""Z"" ",,\r\n2,NA,0.5,B5\r\n3,x,NA,NA\r\n'
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [
        ("Id", "int"),
        ("Name", "string"),
        ("Age", "double"),
        ("Cabin.No", "string"),
    ]
    assert_rows_equal(
        df,
        [(1, 'Vale, Ms. "Z" ', None, ""), (2, None, 0.5, "B5"), (3, "x", None, None)],
    )


def test_rerun_replaces_csv_for_external_readers_only_on_success(spark, tmp_path):
    export = PassengerCsv(spark, str(tmp_path))
    for ids in ((1, 2), (2, 3)):
        export.write(table(spark, PASSENGER_SCHEMA, list(map(passenger, ids))))
    with pytest.raises(Exception, match="stopped"):
        export.write(
            export.read().filter("assert_true(passenger_id < 3, 'stopped') IS NULL")
        )
    assert sorted(row[0] for row in read_with_python(tmp_path / "current")) == [
        "2",
        "3",
    ]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 2
    )
    assert sorted(
        row[0] for row in read_with_python(*tmp_path.glob("_superseded-*"))
    ) == ["1", "2"]


@pytest.mark.parametrize("writer_stops", [True, False])
def test_read_between_commit_renames_returns_new_version(
    spark, tmp_path, monkeypatch, writer_stops
):
    export = PassengerCsv(spark, str(tmp_path))
    original_rename = exports.rename_folder
    observed_ids = []
    export.write(table(spark, PASSENGER_SCHEMA, [passenger(1)]))
    (tmp_path / "_draft-abandoned").mkdir()

    def rename_then_fail_or_read(*args):
        original_rename(*args)
        monkeypatch.undo()
        if writer_stops:
            raise InterruptedError
        observed_ids.append(export.read().first().passenger_id)

    monkeypatch.setattr(exports, "rename_folder", rename_then_fail_or_read)
    with pytest.raises(InterruptedError) if writer_stops else nullcontext():
        export.write(table(spark, PASSENGER_SCHEMA, [passenger(2)]), version=1)
    assert observed_ids == ([] if writer_stops else [2])
    assert_rows_equal(export.read(version=1).select("passenger_id"), [(2,)])
    assert [row[0] for row in read_with_python(tmp_path / "current")] == ["2"]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        PassengerCsv(spark, str(tmp_path)).write(
            table(spark, PASSENGER_SCHEMA, [passenger(1)])
        )


def test_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "events.csv").write_text(
        "Id,Name\n" + "".join(f'{k},"Vale, {k}"\n' for k in range(5000))
    )
    df = read_csv(spark, str(tmp_path), multi_line=False)
    assert df.rdd.getNumPartitions() > 3 and df.dtypes == [
        ("Id", "int"),
        ("Name", "string"),
    ]
    assert_rows_equal(df, [(k, f"Vale, {k}") for k in range(5000)])
    settings({"purser.csv.multiLine": "false"})
    assert read_table(spark, str(tmp_path), "events").rdd.getNumPartitions() > 3


def test_read_csv_matches_schema_columns_by_name(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("survived,note,passenger_id\n1,x,7\n")
    assert_rows_equal(read_csv(spark, str(tmp_path), LABEL_SCHEMA), [(7, 1)])


def test_read_table_supports_csv_and_reports_missing_columns_and_tables(
    spark, tmp_path
):
    (tmp_path / "holdout_labels.csv").write_text("Survived,PassengerId\nNA,7\n")
    (tmp_path / "ports.csv").write_text("port_code\nC\n")
    assert_rows_equal(read_table(spark, str(tmp_path), "holdout_labels"), [(7, None)])
    with pytest.raises(SchemaError, match="lacks port_name"):
        read_table(spark, str(tmp_path), "ports")
    with pytest.raises(
        FileNotFoundError, match="neither events.parquet nor events.csv"
    ):
        read_table(spark, str(tmp_path), "events")


def test_distinct_counts_do_not_reparse_csv_per_column(spark, tmp_path):
    (tmp_path / "passenger_records.csv").write_text(
        f"{CSV_HEADER}\n1{',' * 11}\n2{',' * 11}\n"
    )
    counts_df = distinct_counts(spark, str(tmp_path))
    assert_rows_equal(
        counts_df,
        [(name, 2 if name == "passenger_id" else 1) for name in PASSENGER_SCHEMA.names],
    )
    assert not any(path.endswith(".csv") for path in counts_df.inputFiles())


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


@pytest.fixture
def awkward_files(spark):
    return table(
        spark,
        DELIVERY_SCHEMA,
        [(file_id, "list.csv", text) for file_id, text in enumerate(EDGE_CASE_FILES)],
    )


def test_each_line_gets_first_matching_rejection_reason(awkward_files):
    reasons = {
        4: {2: None, 4: None},
        5: {
            2: "quoting",
            3: "quoting",
            4: "quoting",
            5: "field_count",
            6: "number",
            7: "field_count",
        },
        6: {2: "field_count", 3: "number", 4: "number", 5: "missing_id"},
        7: {2: "number", 3: None, 4: "number", 5: "number"},
        8: {2: None, 3: None, 4: None},
        9: {2: "missing_id"},
        10: {2: "missing_id"},
    }
    expected = [
        (file_id, line_no, reason)
        for file_id, lines in reasons.items()
        for line_no, reason in lines.items()
    ]
    assert_rows_equal(
        intake.parse_raw_files(awkward_files).select("file_id", "line_no", "reason"),
        expected,
    )


def test_accepted_rows_are_cast_to_schema_types(awkward_files):
    assert_rows_equal(
        intake.accepted_rows(intake.parse_raw_files(awkward_files)).filter(
            "passenger_id IN (1, 2, 12)"
        ),
        [
            (4, 2, 1, 1, 3, 'Vale, Mr. "Q"', "male", 10.0, 0, 0, "007", 0.5, "", "S"),
            (4, 4, 2, None, 2, None, "", None, 1, 0, None, 5.0, "", ""),
            (8, 2, 12, 1, *[None] * 10),
        ],
    )


def test_parser_matches_strict_csv_rules_for_all_short_lines(spark):
    lines = [
        "1," + "".join(chars)
        for length in range(8)
        for chars in itertools.product('",a', repeat=length)
    ]
    files_df = table(
        spark,
        DELIVERY_SCHEMA,
        [(1, "all.csv", "\n".join(["PassengerId,Name,Sex", *lines]))],
    )
    accepted_df = (
        intake.parse_raw_files(files_df)
        .filter("reason IS NULL")
        .select("line_text", "full_name", "sex")
    )

    def get_valid_encodings(text: str) -> list[str]:
        return [
            '"' + text.replace('"', '""') + '"',
            *([] if set(text) & set('",') else [text]),
        ]

    expected = []
    for line in lines:
        fields = next(csv.reader([line]))
        if len(fields) == 3 and line in map(
            ",".join, itertools.product(*map(get_valid_encodings, fields))
        ):
            expected.append((line, *fields[1:]))
    assert_rows_equal(accepted_df, expected)


def test_large_file_with_large_field_preserves_line_numbers(spark):
    lines = [f'{k},"Vale, {k}"' for k in range(2, 3 * deliveries.LINES_PER_BLOCK)] + [
        '0,"' + 'a""' * 100_000 + '"'
    ]
    files_df = table(
        spark,
        DELIVERY_SCHEMA,
        [(1, "huge.csv", "\n".join(["PassengerId,Name", *lines]))],
    )
    accepted_df = intake.accepted_rows(intake.parse_raw_files(files_df))
    assert accepted_df.filter(
        "passenger_id = line_no OR length(full_name) = 200000"
    ).count() == len(lines)


def test_types_are_inferred_from_all_valid_lines(spark):
    text = 'a,"b ""x""",c,d\n1,"2",x,NA\n-3,1e3,4,\nbad,line\n'
    inferred_df = deliveries.infer_schemas(
        table(spark, DELIVERY_SCHEMA, [(1, "f.csv", text)])
    ).drop("file_id")
    expected = [
        (1, "a", "integer", 2),
        (2, 'b "x"', "double", 2),
        (3, "c", "text", 2),
        (4, "d", "empty", 0),
    ]
    assert_rows_equal(inferred_df, expected)


def test_schemaless_ingest_infers_names_and_types_and_records_ignored_lines(
    spark, tmp_path
):
    files_df = table(
        spark,
        DELIVERY_SCHEMA,
        [(file_id, "any.csv", text) for file_id, text in enumerate(SCHEMALESS_FILES)],
    )
    columns = [
        ("a", "integer", 1, 7),
        ("a.2", "integer", 2, None),
        ("a.1", "double", 1000.0, 0.5),
        ("A", "empty", None, None),
        ("", "empty", None, None),
        (".1", "text", "x", ""),
        ('x,"y"', "double", 2.0**63, 2.0**63),
        ("a.3", "text", "1", "1 "),
    ]
    expected = [
        (
            0,
            line_no,
            ordinal,
            name,
            dtype,
            *(
                value if dtype == value_type else None
                for value_type in ("integer", "double", "text")
            ),
        )
        for ordinal, (name, dtype, *values) in enumerate(columns, 1)
        for line_no, value in enumerate(values, 2)
    ]
    expected += [
        (1, 2, 1, "", "text", None, None, ""),
        (1, 3, 1, "", "text", None, None, 'a"b'),
    ]
    assert_rows_equal(
        intake.ingest_with_inferred_schema(files_df, str(tmp_path)), expected
    )
    ignored_df = (
        StoredTable(spark, f"{tmp_path}/ignored_lines").read().drop("line_text")
    )
    assert_rows_equal(
        ignored_df,
        [(1, 5, "field_count"), (1, 6, "quoting"), (2, 1, "header"), (2, 2, "header")],
    )


def test_last_line_of_large_file_widens_inferred_type(spark, tmp_path):
    lines = ["n", *map(str, range(2, 3 * deliveries.LINES_PER_BLOCK)), "0.5"]
    (tmp_path / "undeclared_files").mkdir()
    (tmp_path / "undeclared_files" / "huge.csv").write_text("\n".join(lines))
    cells_df = intake.ingest_with_inferred_schema(
        read_table(spark, str(tmp_path), "undeclared_files"), f"{tmp_path}/out"
    )
    assert cells_df.filter("double_value IN (line_no, 0.5)").count() == len(lines) - 1


def test_failed_numeric_casts_become_null_and_are_counted(spark, tmp_path):
    text = "Survived,Age,Fare,Sex,Pclass,Age\n-1.9,1e1,,MALE,10,x\n3e9,1e999,NaN,male,2,x\nNA, 1,.5,,NA,x\n"
    converted_df = intake.convert_types(
        table(spark, DELIVERY_SCHEMA, [(1, "f.csv", text)]), str(tmp_path)
    )
    expected = [
        (1, 2, -1, 10.0, None, 0, "10", 1, "male", 2, None, None),
        (1, 3, None, None, None, 3, "2", 2, "male", 2, None, None),
        (1, 4, None, None, 0.5, 1, None, None, "", 1, None, None),
    ]
    assert_rows_equal(converted_df, expected)
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/failures").read(),
        [("survived", 1), ("age", 2), ("fare", 1)],
    )


def test_directory_ingest_overwrites_passengers_and_quarantine_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "loaded")
    (input_dir / "desk").mkdir(parents=True)
    for text, accepted_id, rejected_line in (
        ("PassengerId\n1\nx\n", 1, "x"),
        ("PassengerId\ny\n2\n", 2, "y"),
    ):
        (input_dir / "desk" / "list.csv").write_text(text)
        intake.ingest_files(
            deliveries.read_deliveries(spark, str(input_dir)), output_dir
        )
        assert_rows_equal(
            StoredTable(spark, f"{output_dir}/passengers")
            .read()
            .select("passenger_id"),
            [(accepted_id,)],
        )
        assert_rows_equal(
            StoredTable(spark, f"{output_dir}/quarantine").read().select("line_text"),
            [(rejected_line,)],
        )


def test_directory_and_table_inputs_yield_same_lines(spark, tmp_path):
    texts = [text for text in (*EDGE_CASE_FILES, *SCHEMALESS_FILES) if text is not None]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    files_df = table(
        spark,
        DELIVERY_SCHEMA,
        [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(texts)],
    )

    def collect_lines_by_file(df):
        lines = sorted(
            undeclared.validate_lines(df).drop("block").collect(),
            key=lambda line: line[:2],
        )
        return sorted(
            repr([line[1:] for line in file_lines])
            for _, file_lines in itertools.groupby(lines, lambda line: line[0])
        )

    assert collect_lines_by_file(
        deliveries.read_deliveries(spark, str(tmp_path))
    ) == collect_lines_by_file(files_df)


def test_large_raw_file_is_read_in_splits_and_preserves_line_numbers(
    spark, settings, tmp_path
):
    input_dir = tmp_path / "undeclared_files"
    line_numbers = range(2, 9000)
    input_dir.mkdir()
    lines = [
        "line,price",
        *("" if line_no % 500 == 0 else f"{line_no},1" for line_no in line_numbers),
        "9000,0.5",
    ]
    (input_dir / "large.csv").write_bytes("\r\n".join(lines).encode())
    settings({"spark.sql.files.maxPartitionBytes": "20000"})

    blocks_df = read_table(spark, str(tmp_path), "undeclared_files")
    block_sizes = [
        size for size, in blocks_df.orderBy("block").selectExpr("size(lines)").collect()
    ]
    assert max(block_sizes) == deliveries.LINES_PER_BLOCK > min(block_sizes[:-1])
    cells = intake.ingest_with_inferred_schema(
        blocks_df, str(tmp_path / "output")
    ).collect()
    line_values = sorted(
        (cell.line_no, cell.integer_value)
        for cell in cells
        if cell.column_name == "line"
    )
    assert line_values == [
        *((line_no, line_no) for line_no in line_numbers if line_no % 500),
        (9000, 9000),
    ]
    assert {cell.inferred_type for cell in cells if cell.column_name == "price"} == {
        "double"
    }


def test_empty_input_directory_yields_no_rows(spark, tmp_path):
    assert_rows_equal(
        intake.parse_raw_files(deliveries.read_deliveries(spark, str(tmp_path))), []
    )


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    output_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output_table.read()
    output_table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        output_table.write(
            spark.range(9, numPartitions=3).selectExpr(
                "if(id = 8, raise_error('stopped'), id) AS id"
            )
        )
    assert_rows_equal(output_table.read(), [(0,), (1,)])

    output_table.write(output_table.read().selectExpr("id + 5 AS id"))
    assert_rows_equal(output_table.read(), [(5,), (6,)])
    assert list(output_table.versions()) == [1, 2]


def test_all_but_last_two_versions_are_superseded(spark, tmp_path):
    output_table = StoredTable(spark, str(tmp_path))
    for _ in range(3):
        assert output_table.superseded() == []
        output_table.write(spark.range(1))
    assert output_table.superseded() == [output_table.folder(1)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), spark.range(0).schema)
    assert append_table.read().isEmpty()
    for batch_id in (0, 1, 2, 2):
        append_table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(append_table.read(), [(0,), (1,), (2,)])
    assert StoredTable(spark, str(tmp_path)).superseded() == []


def test_enforce_schema_reports_all_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="labels: passenger_id is int, not bigint; survived is missing",
    ):
        enforce_schema(table(spark, "passenger_id int", []), LABEL_SCHEMA, "labels")


def test_materialize_keeps_small_results_local_and_preserves_values(spark):
    schema = "at timestamp, day date, amount decimal(5, 2), x double, nested array<struct<a: int, b: string>>"
    row = (
        datetime(2024, 3, 1, 0, 0, 0, 1, UTC),
        date(2024, 3, 1),
        Decimal("1.50"),
        math.nan,
        [(1, "x")],
    )
    df = table(spark, schema, [row, (None,) * 5])
    assert workspace.materialize(df).isLocal()
    assert_rows_equal(workspace.materialize(df), df)
    assert df.selectExpr("max(unix_micros(at))").first()[0] == 1_709_251_200_000_001


def test_materialize_writes_large_results_to_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 1_000_000)
    many_rows_df = spark.range(workspace.SMALL_TABLE_ROWS + 1)
    large_rows_df = spark.range(3).selectExpr("repeat(string(id), 400000) AS text")
    for df in (many_rows_df, large_rows_df):
        materialized_df = workspace.materialize(df)
        assert materialized_df.count() == df.count()
        assert materialized_df.inputFiles() and all(
            workspace.get_shared_dir(spark) in path
            for path in materialized_df.inputFiles()
        )


@pytest.mark.parametrize("groups", [3, workspace.SMALL_TABLE_ROWS + 1])
def test_materialize_computes_aggregate_of_large_input_once(spark, monkeypatch, groups):
    monkeypatch.setattr(workspace, "CHEAP_INPUT_BYTES", 1000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = spark.range(20_000).mapInArrow(count_rows, "id long")
    materialized_df = workspace.materialize(
        source_df.selectExpr(f"id % {groups} AS key").distinct()
    )
    assert (materialized_df.count(), materialized_df.isLocal(), rows_read.value) == (
        groups,
        groups == 3,
        20_000,
    )


def test_collect_if_small_fetches_large_rows_only_within_total_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 1_000_000)
    mixed_size_df = spark.range(3).selectExpr(
        "id", "if(id > 0, repeat('x', 200000 * int(id)), NULL) AS `a.text`", "array(id)"
    )
    assert workspace.collect_if_small(mixed_size_df) == mixed_size_df.collect()

    original_take = type(mixed_size_df).take
    take_results = []

    def spy_take(df, count):
        take_results.append(original_take(df, count))
        return take_results[-1]

    monkeypatch.setattr(type(mixed_size_df), "take", spy_take)
    for value_expr in ("repeat('x', 50000)", "array(binary(repeat('x', 50000)))"):
        assert (
            workspace.collect_if_small(spark.range(100).selectExpr(value_expr)) is None
        )
    assert 0 < len(repr(take_results)) < 10_000


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_release_staged_ignores_source_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    staged_df = workspace.stage(source_df)
    staged_files = [Path(path.removeprefix("file:")) for path in staged_df.inputFiles()]
    for df in (source_df, staged_df.filter("id > 0")):
        workspace.release_staged(df)
    assert source_df.count() == staged_df.count() == 3
    workspace.release_staged(staged_df)
    assert staged_files and not any(map(Path.exists, staged_files))
