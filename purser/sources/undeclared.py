"""Parse delivered CSV files with no declared schema, taking column names from each header and inferring the types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from purser.operators.columns import cast_columns
from purser.sources.csv_files import NULL_VALUE
from purser.sources.deliveries import (
    INFERRED_TYPES,
    type_rank_sql,
    split_lines,
    unescape_quotes_sql,
)

_HEADER_WIDTH_SQL = "if(first_line = '', 0, size(header))"

# The reason a line is rejected, or null if it is valid. An empty or incorrectly quoted header has width 0.
_REJECT_REASON_SQL = """
    CASE WHEN width = 0 THEN 'header'
         WHEN fields IS NULL THEN 'quoting'
         WHEN size(fields) != width THEN 'field_count' END
"""

# Give each duplicate in `names` the first suffix .1, .2, ... that collides with no original or generated name.
UNIQUE_NAMES_SQL = """
    aggregate(names, cast(array() AS array<string>), (given, name) -> array_append(given, if(
        array_contains(given, name),
        array_except(transform(sequence(1, size(names)), k -> name || '.' || k), names || given)[0],
        name
    )))
"""


def validate_lines(files: DataFrame) -> DataFrame:
    """Return `(file_id, block, line_no, fields, reason, line_text)` for each header and non-empty line.

    Valid lines have `fields` set. Rejected lines have `line_text` and a `reason` instead: 'header' if the file's
    header cannot be parsed, otherwise 'quoting' or 'field_count'.
    """
    lines = split_lines(files, {"width": _HEADER_WIDTH_SQL}).withColumn(
        "reason", expr(_REJECT_REASON_SQL)
    )
    result_exprs = (
        "nvl2(reason, NULL, fields) AS fields",
        "reason",
        "nvl2(reason, line_text, NULL) AS line_text",
    )
    return lines.selectExpr("file_id", "block", "line_no", *result_exprs)


def to_typed_cells(lines: DataFrame) -> DataFrame:
    """Explode the valid lines from `validate_lines` into one row per field, cast to its column's inferred type.

    Returns `(file_id, line_no, ordinal, column_name, inferred_type, integer_value, double_value, text_value)`, with
    only the value column that matches the type set. Integers beyond 64 bits make a column 'double'. NA is null, as is
    an empty field in a non-text column. Each file's schema is replicated to every block of its lines, so a large file
    does not skew the join. The input is scanned twice.
    """
    valid_lines = lines.filter("reason IS NULL").select(
        "file_id", "block", "line_no", "fields"
    )
    with_schema = valid_lines.filter("line_no > 1").join(
        _infer_columns_by_block(valid_lines), ["file_id", "block"]
    )
    cells = with_schema.selectExpr(
        "file_id", "line_no", "names", "types", "posexplode(fields) AS (place, field)"
    )
    value_sql = unescape_quotes_sql(f"nullif(field, '{NULL_VALUE}')")
    string_cells = cells.selectExpr(
        *(
            "file_id",
            "line_no",
            "place + 1 AS ordinal",
            "names[place] AS column_name",
            "types[place] AS inferred_type",
        ),
        *(
            f"if(types[place] = '{dtype}', nullif({value_sql}, ''), NULL) AS {dtype}_value"
            for dtype in ("integer", "double")
        ),
        f"if(types[place] = 'text', {value_sql}, NULL) AS text_value",
    )
    return cast_columns(
        string_cells, {"integer_value": "bigint", "double_value": "double"}
    )


def select_fields_by_header(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return `(file_id, line_no, *headers)`, with the fields as strings, for every valid line after the header.

    `headers` maps each column to its exact header name; for duplicate names the first occurrence is used. Missing and
    NA fields are null.
    """
    index_exprs = {
        f"place_{name}": f"int(array_position(header, '{header}')) - 1"
        for name, header in headers.items()
    }
    lines = split_lines(files, {"width": _HEADER_WIDTH_SQL, **index_exprs}).filter(
        f"line_no > 1 AND ({_REJECT_REASON_SQL}) IS NULL"
    )
    field_exprs = (
        unescape_quotes_sql(f"nullif(get(fields, place_{name}), '{NULL_VALUE}')")
        + f" AS {name}"
        for name in headers
    )
    return lines.selectExpr("file_id", "line_no", *field_exprs)


def _infer_columns_by_block(valid_lines: DataFrame) -> DataFrame:
    """Infer each file's schema and replicate it to every block of that file, as `(file_id, block, names, types)`."""
    fields = valid_lines.selectExpr(
        "file_id", "block", "line_no", "posexplode(fields) AS (place, field)"
    )
    max_type_rank = F.max(expr(type_rank_sql("try_cast(field AS bigint) IS NOT NULL")))
    column_types = fields.groupBy("file_id", "place").agg(
        get(lit(list(INFERRED_TYPES)), max_type_rank).alias("type"),
        F.max("block").alias("last_block"),
    )
    types_by_file = column_types.groupBy("file_id").agg(
        expr("sort_array(collect_list(struct(place, type))).type AS types"),
        F.max("last_block").alias("last_block"),
    )
    headers = valid_lines.filter("line_no = 1").selectExpr(
        "file_id", f"transform(fields, f -> {unescape_quotes_sql('f')}) AS names"
    )
    file_schemas = headers.selectExpr("file_id", f"{UNIQUE_NAMES_SQL} AS names").join(
        types_by_file, "file_id"
    )
    return file_schemas.selectExpr(
        "file_id", "names", "types", "explode(sequence(0, last_block)) AS block"
    )
