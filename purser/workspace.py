"""Materialize intermediate results so that they are computed once and survive executor loss.

Large results are written to the cluster's shared directory, `spark.checkpoint.dir`. Small results are
embedded in the query plan as local relations.
"""

import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from purser.functions.sql import quoted
from purser.sources.filesystem import create_temp_dir, remove_owned_dir

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A table is small enough to broadcast only if it is within both of these limits.
SMALL_TABLE_ROWS = 10_000
SMALL_TABLE_BYTES = 16 * 2**20

# Config key and default for the row limit when collecting a full table, such as a model's category levels.
FETCHED_ROWS_SETTING = "purser.maxFetchedRows"
FETCHED_ROWS = 2_000_000

# Up to this size, rescanning the input is no slower than staging the result and reading it back.
CHEAP_INPUT_BYTES = 64 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="purser-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_location(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs that have no output path configured."""
    return f"{get_shared_dir(spark)}/purser-output-{uuid4().hex}"


def create_shared_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory that all executors can access and that lasts until the application exits."""
    return create_temp_dir(spark, get_shared_dir(spark), "purser-stage")


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that lasts until the application exits.

    Unlike a cache or checkpoint of whole rows, this allows column pruning in later scans.
    """
    staging_dir = create_shared_temp_dir(df.sparkSession)
    df.write.mode("append").parquet(staging_dir)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir)
    staged_df._own_folder = staging_dir
    return staged_df


def release_staged(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `stage`, which must not be read again. No-op for other DataFrames."""
    if staging_dir := vars(df).pop("_own_folder", None):
        remove_owned_dir(df.sparkSession, staging_dir)


def freeze(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows that Spark can evaluate without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(struct_type.names, struct_type.toInternal(tuple(row)))) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if `df` is within the small-table limits, otherwise return None.

    Row sizes are estimated on the executors. Rows that exceed the per-row byte budget are sent to the driver only
    after the sizes confirm that the whole table fits.
    """
    size_sql = f"aggregate(array({', '.join(map(_estimate_bytes_sql, df.schema))}), 0L, (total, part) -> total + part)"
    probe_limit = SMALL_TABLE_ROWS + 1
    row_if_small_sql = (
        f"if({size_sql} <= {SMALL_TABLE_BYTES // probe_limit}, struct(*), NULL)"
    )
    probes = df.selectExpr(f"{size_sql} AS size", f"{row_if_small_sql} AS row").take(
        probe_limit
    )
    if (
        len(probes) > SMALL_TABLE_ROWS
        or sum(probe.size for probe in probes) > SMALL_TABLE_BYTES
    ):
        return None
    rows = [probe.row for probe in probes]
    return df.take(SMALL_TABLE_ROWS) if None in rows else rows


def all_rows(df: DataFrame, what: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError above the row limit. `what` describes them in the error."""
    max_rows = int(df.sparkSession.conf.get(FETCHED_ROWS_SETTING, str(FETCHED_ROWS)))
    if len(rows := df.take(max_rows + 1)) > max_rows:
        raise ValueError(
            f"{what} take over {max_rows} rows; group rare values, or raise {FETCHED_ROWS_SETTING}"
        )
    return rows


def _estimate_bytes_sql(field: StructField) -> str:
    """Return SQL that estimates a value's size in bytes. Nested values are measured by casting them to string."""
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (BinaryType, StringType)
    ):
        return "8"
    return f"8 + nvl(octet_length(string({quoted(field.name)})), 0)"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse: as a local relation if it is small, otherwise as a staged table.

    An expensive DataFrame is staged before its size is checked, so that it is never computed twice.
    """
    is_expensive = _estimate_input_bytes(df) > CHEAP_INPUT_BYTES
    source_df = stage(df) if is_expensive else df
    if (rows := collect_if_small(source_df)) is not None:
        return create_local_df(df.sparkSession, rows, df.schema)
    return source_df if is_expensive else stage(df)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input size of `df` from plan statistics, as in `explain("cost")`. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
