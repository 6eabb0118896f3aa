"""Read and write a single CSV file of any size in parallel, even when quoted fields contain line breaks."""

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from purser.functions.sql import quoted
from purser.operators.ordering import sort_rows
from purser.sources.csv_files import write_csv
from purser.sources.filesystem import (
    concatenate_files,
    create_file,
    get_file_sizes,
    is_file,
    create_temp_dir,
    remove_owned_dir,
)
from purser.sources.split_csv import read_split_csv

_PART_FILE_PATTERN = re.compile(r".*/part-(\d+)-[^/]*-c(\d+)\.csv")


def write_single_csv(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write a single new file in the `write_csv` format, sorted by `sort_columns`.

    The sorted part files are written and merged on the cluster, so the file system must be mounted or support concat;
    see `purser.sources.filesystem.concatenate_files`. The file appears at `path` only once it is complete.
    """
    spark = df.sparkSession
    header_buffer = io.StringIO()
    staging_dir = create_temp_dir(spark, path.rpartition("/")[0] or ".", "_draft")
    try:
        # Use the input partition ID as a tiebreaker, so the sort can spread rows with equal keys across partitions.
        sorted_df = sort_rows(
            df.withColumn("_task", spark_partition_id()),
            [*map(quoted, sort_columns), "_task"],
        )
        write_csv(sorted_df.drop("_task"), f"{staging_dir}/parts", header=False)
        csv.writer(header_buffer, lineterminator="\n").writerow(df.columns)
        create_file(
            spark, f"{staging_dir}/parts/header", header_buffer.getvalue().encode()
        )
        sizes = get_file_sizes(spark, f"{staging_dir}/parts/part-*")
        sorted_parts = sorted(
            sizes,
            key=lambda part: tuple(
                map(int, _PART_FILE_PATTERN.fullmatch(part).groups())
            ),
        )
        concatenate_files(
            spark,
            f"{staging_dir}/parts/header",
            {part: sizes[part] for part in sorted_parts if sizes[part]},
            path,
        )
    finally:
        remove_owned_dir(spark, staging_dir)


def read_single_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one file with `read_split_csv`, returning `(record_no, line_no, *columns)` with `record_no` as a unique key."""
    if not is_file(spark, path):
        raise FileNotFoundError(f"{path} is not a single file")
    return read_split_csv(spark, path, schema).drop("file")
