"""Tests for a single CSV file with many input splits. Data is synthetic; some values deliberately mimic records or headers."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from purser.queries import intake
from purser.sources import split_csv
from purser.sources.csv_files import read_passenger_csv
from purser.sources.schemas import PASSENGER_SCHEMA, SchemaError
from purser.sources.single_csv import read_single_csv, write_single_csv
from purser.sources.store import StoredTable
from purser.sources.tables import read_input
from tests.support import assert_rows_equal, run_duckdb, statement_of, table

NOTE_SCHEMA = StructType().add("id", "long").add("note", "string")
TEXT_FRAGMENTS = [
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    " ",
    "é",
    "\\",
    "\uffff",
    "#",
    "id,note\n",
    '7,"x"\n',
    "plain " * 9,
]


def read(spark, tmp_path, content: str):
    (tmp_path / "notes.csv").write_bytes(content.encode())
    return read_single_csv(spark, f"{tmp_path}/notes.csv", NOTE_SCHEMA)


@pytest.fixture
def splits(monkeypatch):
    """Capture the splits of the most recent read, each with the number of preceding lines, quotes and records."""
    captured_splits = []
    original_split_starts = split_csv._split_starts

    def spy_split_starts(*args):
        starts_df = original_split_starts(*args)
        captured_splits[:] = starts_df.select(
            "split", "n_lines", "n_quotes", "n_records"
        ).collect()
        return starts_df

    monkeypatch.setattr(split_csv, "_split_starts", spy_split_starts)
    return captured_splits


@pytest.mark.parametrize(
    "split_bytes, line_end", [(97, "\n"), (211, "\r\n"), (2**20, "\n")]
)
def test_result_is_independent_of_split_boundaries(
    spark, settings, tmp_path, splits, split_bytes, line_end
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    rng = random.Random(5)
    content = f'"ex\ntra",id,note{line_end}'
    expected = []
    notes = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5))) for _ in range(70)
    ] + ["across splits\n" * 60]
    for record_no, note in enumerate(rng.sample(notes, len(notes)), 1):
        expected.append((record_no, content.count("\n") + 1, -record_no, note))
        content += f""",{-record_no},"{note.replace('"', '""')}"{line_end * rng.choice([1, 1, 1, 2])}"""
    assert_rows_equal(read(spark, tmp_path, content.rstrip("\r\n")), expected)
    assert (
        split_bytes > len(content)
        or sum(n_quotes % 2 for _, _, n_quotes, _ in splits) >= 3
    )


def test_handles_bom_missing_values_and_header_only_file(spark, tmp_path):
    expected = [(1, 2, None, ""), (2, 3, None, None), (3, 4, 3, None)]
    assert_rows_equal(
        read(spark, tmp_path, '\ufeffnote,id\n,\nNA,NA\n"NA","3"\n'), expected
    )
    assert_rows_equal(read(spark, tmp_path, "id,note"), [])


@pytest.mark.parametrize(
    "content, error, message",
    [
        ("", SchemaError, "lacks id, note"),
        ("id,other\n1,a\n", SchemaError, "lacks note"),
        ('id,note\n1,"cut\nshort', ValueError, "ends inside quotes"),
        ('id,note\n1,a\n2,st"ray\n3,st"ray\n', PySparkException, "record on line 3"),
        ("id,note\n1,a,b\n", PySparkException, "record on line 2"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, content, error, message):
    with pytest.raises(error, match=message):
        read(spark, tmp_path, content).collect()


def test_write_merges_part_files_into_one_sorted_standard_csv(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    rows = sorted(
        [
            (note_id, fragment + "x" * (note_id % 2))
            for note_id, fragment in enumerate(TEXT_FRAGMENTS * 4)
        ]
        + [(0, "\n")] * 30
    )
    df = table(spark, NOTE_SCHEMA, rows[::-1])
    write_single_csv(df, f"{tmp_path}/notes.csv", ["id"])
    assert [path.name for path in tmp_path.iterdir()] == ["notes.csv"]
    content = io.StringIO((tmp_path / "notes.csv").read_bytes().decode(), newline="")
    assert list(csv.reader(content)) == [
        NOTE_SCHEMA.names,
        *([str(note_id), note] for note_id, note in rows),
    ]
    with pytest.raises(FileExistsError):
        write_single_csv(df, f"{tmp_path}/notes.csv", ["id"])


def test_parallel_read_of_exported_csv_matches_single_task_read(
    spark, settings, awkward_data, tmp_path, splits
):
    expected = run_duckdb(
        awkward_data, statement_of(intake.load_multiline_csv)
    ).fetchall()
    intake.load_multiline_csv(spark, awkward_data, str(tmp_path))
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    intake.load_multiline_csv(spark, awkward_data, str(tmp_path))
    assert_rows_equal(StoredTable(spark, f"{tmp_path}/records").read(), expected)
    (path,) = map(
        str,
        Path(
            StoredTable(spark, f"{tmp_path}/file").folder().removeprefix("file:")
        ).glob("*.csv"),
    )
    assert_rows_equal(
        read_input(spark, path, PASSENGER_SCHEMA),
        read_passenger_csv(spark, path, PASSENGER_SCHEMA, line_end="\n"),
    )
    assert len(splits) > 5
