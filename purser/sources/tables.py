"""Read the input tables. Each is a file or a directory of files, named `<table>.parquet` or `<table>.csv`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.sources import schemas
from purser.sources.csv_files import (
    MULTI_LINE_CONF_KEY,
    to_csv_schema,
    read_csv,
    read_passenger_csv,
)
from purser.sources.deliveries import read_deliveries
from purser.sources.filesystem import glob_paths
from purser.sources.split_csv import PLACE_COLUMNS, read_split_csv

# When false, CSV tables use Spark's built-in reader, which runs one task per file and tolerates stray quotes.
SPLIT_FILES_CONF_KEY = "purser.csv.splitSingleFiles"

TABLE_SCHEMAS = {
    "passenger_records": schemas.PASSENGER_SCHEMA,
    "train_passengers": schemas.PASSENGER_SCHEMA,
    "holdout_passengers": schemas.HOLDOUT_SCHEMA,
    "holdout_labels": schemas.LABEL_SCHEMA,
    "passenger_files": schemas.DELIVERY_SCHEMA,
    "undeclared_files": schemas.DELIVERY_SCHEMA,
    "passenger_updates": schemas.UPDATE_SCHEMA,
    "ports": schemas.PORT_SCHEMA,
}

# The source tables of the combined passenger list.
SOURCE_TABLES = ("train_passengers", "holdout_passengers", "holdout_labels")


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`. Parquet takes precedence over CSV."""
    for suffix in (".parquet", ".csv"):
        location = f"{str(data_dir).rstrip('/')}/{name}{suffix}"
        if glob_paths(spark, location):
            return location
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_input(
    spark: SparkSession, location: str, schema: StructType | None
) -> DataFrame:
    """Read a table as CSV if `location` ends in .csv, otherwise as Parquet, enforcing `schema` if given."""
    if location.rstrip("/").endswith(".csv"):
        return _read_csv_table(spark, location, schema)
    df = spark.read.parquet(location)
    return df if schema is None else schemas.enforce_schema(df, schema, location)


def _read_csv_table(
    spark: SparkSession, location: str, schema: StructType | None
) -> DataFrame:
    if any(
        spark.conf.get(conf_key, "true") != "true"
        for conf_key in (MULTI_LINE_CONF_KEY, SPLIT_FILES_CONF_KEY)
    ):
        return (
            read_csv(spark, location)
            if schema is None
            else read_passenger_csv(spark, location, schema)
        )
    if schema is None:
        return read_split_csv(spark, location).drop(*PLACE_COLUMNS)
    return (
        read_split_csv(spark, location, to_csv_schema(schema))
        .drop(*PLACE_COLUMNS)
        .toDF(*schema.names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, applying its declared schema if it has one.

    A delivery table may also be a directory of raw files, named after the table.
    """
    if TABLE_SCHEMAS.get(name) is schemas.DELIVERY_SCHEMA and glob_paths(
        spark, f"{data_dir}/{name}"
    ):
        return read_deliveries(spark, f"{data_dir}/{name}")
    return read_input(
        spark, resolve_table_location(spark, data_dir, name), TABLE_SCHEMAS.get(name)
    )


def fingerprint(spark: SparkSession, locations: list[str]) -> str:
    """Return a digest that changes when a file under `locations` is added, removed or rewritten. Reads only metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(locations)
    )
    file_count, digest = files.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-{digest}"
