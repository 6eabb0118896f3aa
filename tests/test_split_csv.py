"""Tests for split reads of CSV directories, checked against Python's CSV writer. Data is synthetic and partly malformed."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import substring_index

from purser.sources.schemas import SchemaError
from purser.sources.split_csv import PLACE_COLUMNS, read_split_csv
from purser.sources.tables import read_table
from tests.support import assert_rows_equal
from tests.test_single_csv import NOTE_SCHEMA, TEXT_FRAGMENTS


def read(spark, directory, files: dict[str, str], schema=None):
    for name, content in files.items():
        (directory / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    return read_split_csv(spark, str(directory), schema).withColumn(
        "file", substring_index("file", "/", -1)
    )


@pytest.mark.parametrize("split_bytes, schema", [(193, NOTE_SCHEMA), (2**27, None)])
def test_header_numbering_and_quote_state_are_tracked_per_file(
    spark, settings, tmp_path, split_bytes, schema
):
    # With large splits, a single task reads all files sequentially.
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    rng = random.Random(3)
    files = {"empty.csv": "", "header only.csv": "note,id"}
    expected = []
    for name, columns in {
        "a.csv": ["id", "note"],
        "b é.csv": ["note", "id"],
        "c.csv.gz": ["id", "note"],
    }.items():
        content = io.StringIO()
        writer = csv.DictWriter(content, columns)
        writer.writeheader()
        for record_no in range(1, 41):
            note = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5)))
            expected.append(
                (name, record_no, content.getvalue().count("\n") + 1, -record_no, note)
            )
            writer.writerow({"id": -record_no, "note": note})
        files[name] = content.getvalue()
    assert_rows_equal(read(spark, tmp_path, files, schema), expected)


def test_schema_is_inferred_from_all_values_in_all_files(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 300})
    files = {
        "a.csv": "whole,late,huge,word,none\n"
        + '+7,1,1,"007",NA\n' * 60
        + ',.5,9223372036854775808,"1\n2",\n',
        "b.csv": 'word,word,Word,,file,"say ""hi"""\n,1,2,3,x,NA\n',
    }
    df = read(spark, tmp_path, files)
    names = [
        "whole",
        "late",
        "huge",
        "word",
        "none",
        "word.1",
        "Word.2",
        ".1",
        "file.1",
        'say "hi"',
    ]
    types = [
        "bigint",
        "double",
        "double",
        "string",
        "bigint",
        "bigint",
        "bigint",
        "bigint",
        "string",
        "bigint",
    ]
    assert df.dtypes[len(PLACE_COLUMNS) :] == list(zip(names, types))
    expected = [
        *(
            ("a.csv", record_no, record_no + 1, 7, 1.0, 1.0, "007", *[None] * 6)
            for record_no in range(1, 61)
        ),
        ("a.csv", 61, 62, None, 0.5, 2.0**63, "1\n2", *[None] * 6),
        ("b.csv", 1, 2, None, None, None, "", None, 1, 2, 3, "x", None),
    ]
    assert_rows_equal(df, expected)


@pytest.mark.parametrize(
    "content, error, message",
    [
        ("id\n1\n", SchemaError, r"bad\d.csv: the header lacks note"),
        ('id,no"t"e\n1,a\n', SchemaError, r"bad\d.csv: the header has a stray quote"),
        ('id,note\n1,"cut\n', ValueError, r"bad\d.csv ends inside quotes"),
        ("id,note\n\n1\n", PySparkException, r"bad\d.csv: the record on line 3"),
    ],
)
def test_malformed_files_are_validated_independently_and_named_in_error(
    spark, tmp_path, content, error, message
):
    with pytest.raises(error, match=message):
        read(
            spark,
            tmp_path,
            {"a.csv": "id,note\n1,a\n", "bad1.csv": content, "bad2.csv": content},
            NOTE_SCHEMA,
        ).collect()


def test_blank_files_yield_no_data_columns_or_rows(spark, tmp_path):
    df = read(spark, tmp_path, {"a.csv": "", "b.csv": "\r\n\n"})
    assert (df.columns, df.collect()) == (list(PLACE_COLUMNS), [])


def test_read_table_supports_directory_of_files_with_different_column_order(
    spark, tmp_path
):
    for table_name in ("holdout_labels", "events"):
        (tmp_path / f"{table_name}.csv").mkdir()
        (tmp_path / f"{table_name}.csv" / "first.csv").write_text(
            "PassengerId,Survived\n7,1\n"
        )
        (tmp_path / f"{table_name}.csv" / "second.csv").write_text(
            "Survived,PassengerId\nNA,8\n"
        )
        assert_rows_equal(
            read_table(spark, str(tmp_path), table_name), [(7, 1), (8, None)]
        )
