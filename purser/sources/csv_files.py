"""Read and write CSV in a round-trip-safe format: a header row, doubled quotes and NA for missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from purser.functions.sql import quoted
from purser.operators.columns import is_floating
from purser.sources.schemas import CSV_HEADERS, SchemaError

NULL_VALUE = "NA"

MULTI_LINE_CONF_KEY = "purser.csv.multiLine"

# Fields may contain line breaks, so files are not splittable. Limit the file size to keep reads parallel.
ROWS_PER_FILE = 1_000_000

# By default Spark escapes quotes with a backslash, trims whitespace on write, and drops NUL characters near quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV files to a new directory, with headers by default. Null and NaN become NA, empty strings `""`."""
    nan_to_null_exprs = {
        f.name: expr(f"nanvl({quoted(f.name)}, NULL)")
        for f in df.schema
        if is_floating(f)
    }
    writer = df.withColumns(nan_to_null_exprs).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, header=header, nullValue=NULL_VALUE, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that share the same header, using `schema` if given and inferring it otherwise.

    Columns are matched by name. NA is null in every column; an empty field is null in numeric columns and an empty
    string in string columns. A malformed line fails the read; use `purser.sources.deliveries` to quarantine such
    lines instead. If `line_end` is omitted, the line separator is detected per file, and line breaks inside fields
    are read as that file's separator.

    With `multi_line` enabled, fields may contain line breaks, so each file is read by a single task. Otherwise, files
    of any size are splittable. It defaults to the session's `purser.csv.multiLine` setting, or true if that is unset.
    For splittable reads of multiline files, use `purser.sources.split_csv`.
    """
    multi_line = (
        spark.conf.get(MULTI_LINE_CONF_KEY, "true")
        if multi_line is None
        else multi_line
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "lineSep": line_end,
    }
    schema = (
        schema
        or spark.read.csv(
            path, inferSchema=True, nullValue=NULL_VALUE, **options
        ).schema
    )
    raw_df = spark.read.csv(path, **options)
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        raise SchemaError(f"{path}: the header lacks {', '.join(missing_columns)}")
    return raw_df.selectExpr(*map(typed_sql, schema))


def read_passenger_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files that use the `CSV_HEADERS` names and rename the columns to match `schema`."""
    return read_csv(spark, path, to_csv_schema(schema), line_end).toDF(*schema.names)


def to_csv_schema(schema: StructType) -> StructType:
    """Return the schema with passenger columns renamed according to `CSV_HEADERS`."""
    return StructType(
        [
            StructField(CSV_HEADERS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )


def typed_sql(field: StructField) -> str:
    """Build the SQL expression that casts a string column to the type of `field`.

    Spark's CSV reader applies a single `nullValue` to all columns, so fields are read as strings and cast here.
    """
    quoted_name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"nullif(nvl({quoted_name}, ''), '{NULL_VALUE}') AS {quoted_name}"
    return f"cast(nullif({quoted_name}, '{NULL_VALUE}') AS {field.dataType.simpleString()}) AS {quoted_name}"
