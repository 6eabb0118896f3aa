"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PASSENGER_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("survived", IntegerType()),
        StructField("pclass", IntegerType()),
        StructField("full_name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", IntegerType()),
        StructField("parch", IntegerType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
    ]
)
HOLDOUT_SCHEMA = StructType(
    [field for field in PASSENGER_SCHEMA if field.name != "survived"]
)
LABEL_SCHEMA = StructType(
    [PASSENGER_SCHEMA["passenger_id"], PASSENGER_SCHEMA["survived"]]
)
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("recorded_at", TimestampType()),
        *PASSENGER_SCHEMA,
    ]
)
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_text", StringType()),
    ]
)
PORT_SCHEMA = StructType(
    [StructField("port_code", StringType()), StructField("port_name", StringType())]
)

# Maps each passenger column to its CSV header name.
CSV_HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, description: str) -> DataFrame:
    """Select the columns of `schema` in order. Raises `SchemaError`, listing every mismatch, before any row is read."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{description}: {'; '.join(errors)}")
    return df.selectExpr(*expected_types)
