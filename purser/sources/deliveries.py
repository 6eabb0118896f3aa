"""Parse delivered CSV files line by line, so that a malformed line does not affect other records.

A delivery has one record per line. It is either a table row `(file_id, file_name, csv_text)` or a file loaded by
`read_deliveries`; every function with a `files` parameter accepts both. Spark's CSV reader is unsuitable here: it
expects the same header in all files, tolerates stray quotes and cannot report which line was malformed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from purser.sources.csv_files import NULL_VALUE
from purser.sources.schemas import DELIVERY_SCHEMA, enforce_schema
from purser.workspace import stage

# Files are split into blocks of lines and distributed across the cluster, so a large file does not cause task skew.
LINES_PER_BLOCK = 2_000

# Each block carries its zero-based index within the file and the context needed to parse its lines independently.
BLOCK_COLUMNS = ("file_id", "block", "lines_before", "first_line", "lines")

# A field is either quoted, with its quotes doubled, or free of quotes and commas. The quantifiers are
# possessive so that a long field can neither backtrack nor overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# The types that schema inference can produce, from narrowest to widest.
INFERRED_TYPES = ("empty", "integer", "double", "text")


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Read the files under a directory in the `to_line_blocks` format, deriving each file's ID from its path.

    Spark splits large files across tasks, so no file is ever fully loaded into memory. A task cannot know how many
    lines precede its split, so the blocks are staged first and then numbered using only their sizes.
    """
    lines = spark.read.text(
        directory, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_size",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS arrival",
        "value AS line",
    )
    block_keys = ["file_id", "first_byte", "run"]
    grouped = lines.withColumn("run", expr(f"arrival div {LINES_PER_BLOCK}")).groupBy(
        *block_keys, "file_size"
    )
    aggregated = grouped.agg(
        expr("sort_array(collect_list(struct(arrival, line))).line AS lines"),
        expr("sum(octet_length(line) + 1) AS n_bytes"),
    )
    blocks = stage(
        aggregated.selectExpr("*", "size(lines) AS n_lines", "lines[0] AS opening")
    )

    running_window = (
        "OVER (PARTITION BY file_id ORDER BY first_byte, run ROWS UNBOUNDED PRECEDING)"
    )
    block_offsets = blocks.selectExpr(
        *block_keys,
        f"row_number() {running_window} - 1 AS block",
        f"int(sum(n_lines) {running_window} - n_lines) AS lines_before",
        f"first(opening) {running_window} AS first_line",
        # The byte count exceeds the file size by one when the last line has no trailing newline.
        rf"if(sum(n_bytes) {running_window} = file_size + 1, '', '\n') AS last_end",
    )
    stripped_lines_sql = _split_lines_sql(r"array_join(lines, '\n') || last_end")
    numbered = blocks.join(block_offsets, block_keys).withColumn(
        "lines", expr(f"slice({stripped_lines_sql}, 1, n_lines)")
    )
    return numbered.select(*BLOCK_COLUMNS)


def to_line_blocks(files: DataFrame) -> DataFrame:
    """Split deliveries into blocks of lines and repartition them. Input already in blocks is returned unchanged."""
    if tuple(files.columns) == BLOCK_COLUMNS:
        return files
    size = LINES_PER_BLOCK
    blocks_sql = f"transform(sequence(0, int((size(lines) - 1) / {size})), k -> slice(lines, k * {size} + 1, {size}))"
    return (
        enforce_schema(files, DELIVERY_SCHEMA, "the deliveries")
        .filter("csv_text != ''")
        .selectExpr("file_id", f"{_split_lines_sql('csv_text')} AS lines")
        .selectExpr(
            "file_id",
            "lines[0] AS first_line",
            f"posexplode_outer({blocks_sql}) AS (block, lines)",
        )
        .repartition("file_id", "block")
        .withColumn("lines_before", col("block") * size)
        .select(*BLOCK_COLUMNS)
    )


def _split_lines_sql(text: str) -> str:
    """Build SQL that splits text on CRLF or LF. Any other carriage return stays part of its line."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into fields without their outer quotes; null on an unclosed or stray quote."""
    return f"if({line} RLIKE r'{_WELL_FORMED_LINE}', regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}'), NULL)"


def unescape_quotes_sql(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def _with_columns_evaluated_once(
    df: DataFrame, keep_columns: list[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns via a one-row generator, so Spark does not re-evaluate them in every downstream filter."""
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return df.selectExpr(*keep_columns, f"inline_outer(array(struct({struct_fields})))")


def split_lines(files: DataFrame, header_exprs: Mapping[str, str]) -> DataFrame:
    """Return `(file_id, block, line_no, line_text, fields, *header_exprs)` for each header and non-empty line.

    `header_exprs` maps column names to SQL expressions over `first_line` and its parsed fields, `header`. They are
    evaluated once per block rather than once per line.
    """
    header_sql = f"transform(nvl({split_fields_sql('first_line')}, array()), name -> {unescape_quotes_sql('name')})"
    file_columns = ["file_id", *header_exprs]
    lines = (
        to_line_blocks(files)
        .selectExpr("*", f"{header_sql} AS header")
        .selectExpr(
            "* EXCEPT (first_line, header)",
            *(f"{sql} AS {name}" for name, sql in header_exprs.items()),
        )
        .selectExpr(
            *file_columns,
            "block",
            "lines_before",
            "posexplode_outer(lines) AS (place, line_text)",
        )
        .selectExpr(
            *file_columns, "block", "lines_before + place + 1 AS line_no", "line_text"
        )
        .filter("line_no = 1 OR line_text != ''")
    )
    return _with_columns_evaluated_once(
        lines, lines.columns, {"fields": split_fields_sql("line_text")}
    )


def parse_lines(
    files: DataFrame, schema: StructType, headers: Mapping[str, str], key: str
) -> DataFrame:
    """Parse every non-empty line after the header into `(file_id, line_no, line_text, reason, *schema)`.

    `headers` maps each column to its header name. Column order may vary between files, and missing columns are
    null. `reason` is null for a valid line; otherwise it is the first failed check among 'quoting', 'field_count',
    'number' and 'missing_id', the last meaning that the `key` column is null.
    """
    index_exprs = {
        f"place_{name}": f"int(array_position(header, '{headers[name]}')) - 1"
        for name in schema.names
    }
    line_columns = ["file_id", "line_no", "line_text"]
    raw = (
        split_lines(files, {"width": "size(header)", **index_exprs})
        .filter("line_no > 1")
        .selectExpr(
            *line_columns,
            "CASE WHEN fields IS NULL THEN 'quoting' WHEN size(fields) != width THEN 'field_count' END AS fault",
            *(
                f"nullif(get(fields, place_{name}), '{NULL_VALUE}') AS text_{name}"
                for name in schema.names
            ),
        )
    )
    typed = _with_columns_evaluated_once(
        raw, raw.columns, {field.name: _cast_field_sql(field) for field in schema}
    )
    numeric_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    cast_failed = " OR ".join(
        [
            "false",
            *(f"(text_{name} != '' AND {name} IS NULL)" for name in numeric_columns),
        ]
    )
    reason = f"nvl(fault, CASE WHEN {cast_failed} THEN 'number' WHEN {key} IS NULL THEN 'missing_id' END)"
    return typed.selectExpr(*line_columns, f"{reason} AS reason", *schema.names)


def _cast_field_sql(field: StructField) -> str:
    """Build SQL that strictly casts a column's raw text. A plain cast would accept padding, 'NaN' and '1d' as numeric."""
    text = f"text_{field.name}"
    if isinstance(field.dataType, StringType):
        return unescape_quotes_sql(text)
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS {field.dataType.simpleString()}), NULL)"


def type_rank_sql(integer_condition: str = "true") -> str:
    """Build SQL for the `INFERRED_TYPES` index of the narrowest type that fits `field`.

    A value is classified as an integer only if it also satisfies `integer_condition`.
    """
    return f"""
        CASE WHEN line_no = 1 OR field IN ('', '{NULL_VALUE}') THEN 0
             WHEN field RLIKE r'{INTEGER_PATTERN}' AND {integer_condition} THEN 1
             WHEN field RLIKE r'{DECIMAL_PATTERN}' THEN 2
             ELSE 3 END
    """


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return `(file_id, ordinal, column_name, inferred_type, value_count)` for each header field of each file.

    The type is the narrowest of `INFERRED_TYPES` that fits all the column's values. Lines with invalid quoting or
    the wrong field count are ignored.
    """
    return (
        split_lines(files, {"names": "header"})
        .filter("fields IS NOT NULL AND size(fields) = size(names)")
        .selectExpr(
            "file_id", "line_no", "names", "posexplode_outer(fields) AS (place, field)"
        )
        .selectExpr(
            "file_id",
            "place + 1 AS ordinal",
            "names[place] AS column_name",
            f"{type_rank_sql()} AS breadth",
        )
        .groupBy("file_id", "ordinal", "column_name")
        .agg(
            get(lit(list(INFERRED_TYPES)), F.max("breadth")).alias("inferred_type"),
            expr("count_if(breadth > 0) AS value_count"),
        )
    )
