"""Passenger version history (SCD Type 2) and point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from purser.functions.sql import utc_midnight_sql
from purser.operators.history import join_valid_version, build_version_history
from purser.sources.schemas import PASSENGER_SCHEMA, UPDATE_SCHEMA, enforce_schema
from purser.sources.store import StoredTable


def store_history(records: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with every version of each passenger. Rows from `records` are valid with no start time."""
    snapshot_df = enforce_schema(records, PASSENGER_SCHEMA, "the passenger list")
    versions_df = enforce_schema(updates, UPDATE_SCHEMA, "the updates").unionByName(
        snapshot_df, allowMissingColumns=True
    )
    history_df = build_version_history(
        versions_df, "passenger_id", "recorded_at", "update_id"
    )
    return StoredTable(records.sparkSession, output).write(history_df)


def join_passenger_as_of(
    df: DataFrame, history_df: DataFrame, time_col: str, prefix: str = ""
) -> DataFrame:
    """Join each row on `passenger_id` to the passenger version that was valid at `time_col`."""
    return join_valid_version(df, history_df, "passenger_id", time_col, prefix=prefix)


def daily_revisions(history_df: DataFrame) -> DataFrame:
    """Return the outcome and class before and after each UTC day on which a passenger changed.

    A change reverted on the same day leaves the before and after values equal. New passengers have null before values.
    """
    tracked_cols = ["version_no", "survived", "pclass"]
    changes_df = history_df.filter("valid_from IS NOT NULL")
    grouped_by_day = changes_df.groupBy(
        "passenger_id", expr(f"{utc_midnight_sql('valid_from')} AS midnight")
    )
    end_of_day_df = grouped_by_day.agg(
        count("*").alias("changes"), F.max(struct(*tracked_cols)).alias("last")
    ).selectExpr(
        "passenger_id",
        "timestamp_micros(midnight) AS day_start",
        "timestamp_micros(midnight - 1) AS eve",
        "changes",
        *(f"last.{name} AS after_{name}" for name in tracked_cols),
    )
    return join_valid_version(
        end_of_day_df, history_df, "passenger_id", "eve", tracked_cols, prefix="before_"
    ).drop("eve")
