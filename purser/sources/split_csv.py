"""Read CSV files of any size and number in parallel splits, even when quoted fields contain line breaks.

Spark can split a file only at line boundaries, and a task cannot tell whether its first line starts inside quotes.
However, every quote toggles the quote state, and an escaped (doubled) quote toggles it twice. Each task therefore
numbers its lines and records for both initial states, and a prefix sum over the per-split totals determines each
split's actual state and offsets (based on Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019). As long as the table
of splits is small enough to broadcast, only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    format_string,
    lit,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from purser.operators.joins import lookup_join
from purser.sources.csv_files import NULL_VALUE
from purser.sources.deliveries import (
    type_rank_sql,
    split_fields_sql,
    unescape_quotes_sql,
)
from purser.sources.schemas import SchemaError
from purser.sources.undeclared import UNIQUE_NAMES_SQL
from purser.workspace import all_rows, materialize, stage

# Columns that identify a record's source file and position.
PLACE_COLUMNS = ("file", "record_no", "line_no")

# The Spark SQL type for each of `purser.sources.deliveries.INFERRED_TYPES`.
_COLUMN_TYPES = ("bigint", "bigint", "double", "string")

# Running counts from the start of each split: lines, quotes, and completed records for each initial quote state
# (outside or inside quotes).
_TALLIES = ("lines", "quotes", "ended_if_outside", "ended_if_inside")

# Tag lines with a hash of the file path, since the path may be longer than the line itself.
_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"


def read_split_csv(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a file, directory or glob into `PLACE_COLUMNS` and each record's fields, regardless of split boundaries.

    In each file, records are numbered from 1 after the header. `line_no` is the line on which a record starts; every LF
    ends a line, even inside quotes. Records end in LF or CRLF, empty lines and files are skipped, and quoted text is
    preserved exactly. NA is null, as is an empty field in a non-string column. A stray quote or a wrong field count
    fails the read.

    Every file has its own header, and columns are matched by name. If `schema` is given, each file must contain all its
    columns. Otherwise the result has the union of all files' columns, null where a file lacks one, each inferred as the
    narrowest of bigint, double and string that fits all its values. Duplicate and conflicting names get the suffixes
    .1, .2 and so on.

    The files are read once, eagerly, and their numbered lines are staged in the shared directory.
    """
    raw_lines = spark.read.text(location, lineSep="\n").selectExpr(
        _FILE_ID, "_metadata.file_block_start", "binary(value)"
    )
    counts_ddl = ", ".join(f"{name} long" for name in _TALLIES)
    lines = stage(
        raw_lines.mapInArrow(
            _add_running_counts,
            f"file_id long, split long, line binary, own_quotes long, {counts_ddl}",
        )
    )
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr(_FILE_ID, "path AS file")
    )
    split_offsets = _split_starts(lines, files)
    headers = _read_headers(lines, split_offsets)

    names = (
        _merge_header_names(headers)
        if schema is None
        else _validate_required_columns(schema.names, headers, location)
    )
    column_indexes = transform(
        lit(names).cast("array<string>"), lambda name: array_position("names", name) - 1
    )
    layouts = headers.select(
        "file",
        size("names").alias("width"),
        column_indexes.cast("array<int>").alias("places"),
    )
    records = _assemble_records(
        lines, lookup_join(split_offsets, layouts, ["file"])
    ).filter("record_no > 0")
    error_message = format_string(
        "%s: the record on line %d is not %d well-quoted fields",
        "file",
        "line_no",
        "width",
    )
    validated_fields = when(size("fields") == col("width"), col("fields")).otherwise(
        raise_error(error_message)
    )
    records = records.withColumn("fields", validated_fields)

    fields = [f"get(fields, places[{index}])" for index in range(len(names))]
    types = (
        _infer_column_types(records, fields)
        if schema is None
        else [field.dataType.simpleString() for field in schema]
    )
    typed = records.selectExpr(*PLACE_COLUMNS, *map(_cast_field_sql, fields, types))
    return typed.toDF(*_disambiguate_column_names([*PLACE_COLUMNS, *names]))


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the `_TALLIES` running counts to each line, from the start of its split up to and including that line."""
    current_split, totals = None, None
    for batch in batches:
        file_ids = batch.column(0).to_numpy()
        splits = batch.column(1).to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (splits[1:] != splits[:-1])
            )
            + 1
        )
        for start, end in pairwise(
            [0, *boundaries, len(splits)] if len(splits) else []
        ):
            if (file_ids[start], splits[start]) != current_split:
                current_split = (file_ids[start], splits[start])
                totals = np.zeros((len(_TALLIES), 1), np.int64)
            lines = batch.column(2)[start:end]
            quote_counts = pc.count_substring(lines, '"').to_numpy().astype(np.int64)
            has_content = ~pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
                zero_copy_only=False
            )
            has_odd_quotes = (totals[1] + np.cumsum(quote_counts)) % 2 == 1
            increments = (
                np.ones_like(quote_counts),
                quote_counts,
                has_content & ~has_odd_quotes,
                has_content & has_odd_quotes,
            )
            running_counts = totals + np.cumsum(increments, axis=1)
            totals = running_counts[:, -1:]
            columns = {
                "file_id": file_ids[start:end],
                "split": splits[start:end],
                "line": lines,
                "own_quotes": quote_counts,
            }
            yield pa.record_batch(columns | dict(zip(_TALLIES, running_counts)))


def _split_starts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each split's file path and the number of lines, quotes and records that precede it.

    The window functions run over one row per split rather than one per line.
    """

    def preceding_sum_sql(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY file_id ORDER BY split) - {expr}"

    totals = lines.groupBy("file_id", "split").agg(
        *(F.max(name).alias(name) for name in _TALLIES)
    )
    is_open = "sum(quotes) OVER (PARTITION BY file_id) % 2 = 1 AS is_open"
    counts = totals.selectExpr(
        "*",
        f"{preceding_sum_sql('lines')} AS n_lines",
        f"{preceding_sum_sql('quotes')} AS n_quotes",
        is_open,
    )
    n_records = f"{preceding_sum_sql('if(n_quotes % 2 = 0, ended_if_outside, ended_if_inside)')} AS n_records"
    prefix_sums = counts.selectExpr(
        "file_id", "split", "n_lines", "n_quotes", n_records, "is_open"
    )
    split_offsets = materialize(prefix_sums.join(files, "file_id"))
    if malformed := split_offsets.filter("is_open").first():
        raise ValueError(
            f"{malformed.file} ends inside quotes: it is cut short, or has a stray quote"
        )
    return split_offsets.drop("is_open")


def _assemble_records(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Assemble lines into `(record_no, line_no, fields)` plus the file-level columns of `split_offsets`.

    The header is record 0.
    """
    file_columns = [
        name
        for name in split_offsets.columns
        if name not in ("file_id", "split", "n_lines", "n_quotes", "n_records")
    ]
    numbered = lookup_join(lines, split_offsets, ["file_id", "split"]).selectExpr(
        *file_columns,
        "string(line) AS text",
        "n_lines + lines AS line_no",
        "(n_quotes + quotes) % 2 = 0 AS closes",
        "closes AND own_quotes % 2 = 0 AS is_whole",
        "n_records + if(n_quotes % 2 = 0, ended_if_outside, ended_if_inside) - int(closes) AS record_no",
    )
    single_line = numbered.filter(r"is_whole AND text NOT IN ('', '\r')").select(
        *file_columns, "record_no", "line_no", "text"
    )
    merged_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
    )
    multiline = (
        numbered.filter("NOT is_whole")
        .groupBy(*file_columns, "record_no")
        .agg(F.min("line_no"), merged_text)
    )
    text_without_cr = F.expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    records = single_line.union(multiline).withColumn("text", text_without_cr)
    return records.selectExpr(
        "* EXCEPT (text)", f"explode_outer(array({split_fields_sql('text')})) AS fields"
    )


def _read_headers(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Return `(file, names)` for each file, scanning only as many splits as the longest header spans."""
    last_header_split = (
        split_offsets.filter("n_records = 0").agg(F.max("split")).first()[0] or 0
    )
    header_records = _assemble_records(
        lines.filter(col("split") <= last_header_split), split_offsets
    ).filter("record_no = 0")
    raw_headers = header_records.selectExpr(
        "file", f"transform(fields, name -> {unescape_quotes_sql('name')}) AS names"
    )
    headers = materialize(
        raw_headers.selectExpr("file", f"{UNIQUE_NAMES_SQL} AS names")
    )
    if malformed := headers.filter("names IS NULL").first():
        raise SchemaError(f"{malformed.file}: the header has a stray quote")
    return headers


def _validate_required_columns(
    names: list[str], headers: DataFrame, location: str
) -> list[str]:
    """Return `names` after checking that at least one header exists and that every header contains all of them."""
    missing = headers.select(
        "file", array_except(lit(names), "names").alias("absent")
    ).filter("size(absent) > 0")
    if violation := ((location, names) if headers.isEmpty() else missing.first()):
        raise SchemaError(f"{violation[0]}: the header lacks {', '.join(violation[1])}")
    return names


def _merge_header_names(headers: DataFrame) -> list[str]:
    """Return the distinct column names of all headers in order of first occurrence, with files sorted by path."""
    exploded = headers.selectExpr("file", "posexplode(names) AS (place, name)")
    first_occurrences = (
        exploded.groupBy("name")
        .agg(F.expr("min(struct(file, place)) AS first"))
        .select("first", "name")
    )
    return [
        name
        for _, name in sorted(all_rows(first_occurrences, "the columns of the files"))
    ]


def _infer_column_types(records: DataFrame, fields: Sequence[str]) -> list[str]:
    """Infer each field's type in a single pass, in which each task emits only one type rank per column."""
    fields_array_sql = f"cast(array({', '.join(fields)}) AS array<string>)"
    cells = records.selectExpr(
        "line_no", f"posexplode({fields_array_sql}) AS (number, field)"
    ).dropna()
    max_type_rank = F.max(
        F.expr(type_rank_sql("try_cast(field AS bigint) IS NOT NULL"))
    )
    rank_by_column = dict(cells.groupBy("number").agg(max_type_rank).collect())
    return [_COLUMN_TYPES[rank_by_column.get(index, 0)] for index in range(len(fields))]


def _cast_field_sql(field: str, kind: str) -> str:
    value_sql = f"nullif({field}, '{NULL_VALUE}')"
    return (
        unescape_quotes_sql(value_sql)
        if kind == "string"
        else f"cast(nullif({value_sql}, '') AS {kind})"
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to empty and duplicate names, comparing case-insensitively as Spark does."""
    reserved = {name.lower() for name in names}
    seen = {""}
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                candidate
                for candidate in (f"{name}.{suffix}" for suffix in count(1))
                if candidate.lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
