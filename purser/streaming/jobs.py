"""Structured Streaming jobs for passenger data.

Each job takes its input streams and an output directory, which also holds its checkpoint. Restarting a job with the
same directory resumes from that checkpoint. `every` is the trigger interval; see `purser.streaming.feeds.start`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide
from pyspark.sql.types import LongType, StructField, StructType

from purser.functions.sql import MICROSECONDS_PER_DAY, utc_midnight_sql
from purser.operators.changes import ChangeLog
from purser.operators.columns import is_missing_sql
from purser.operators.profile import blank_sql, violation_sql
from purser.operators.rows import get_latest_versions
from purser.plans import intake, rules
from purser.plans.cleaning import CLEANED_COLUMNS, GroupedCleaner
from purser.plans.traits import age_band
from purser.sources.schemas import DELIVERY_SCHEMA, PASSENGER_SCHEMA
from purser.sources.store import AppendOnlyTable
from purser.streaming.feeds import (
    StreamingJob,
    SnapshotTable,
    append_to_table,
    overwrite_table_per_batch,
    start,
)
from purser.streaming.repeats import deduplicate_stream

RECEIPT_SCHEMA = StructType(
    [
        *DELIVERY_SCHEMA[:2],
        *(
            StructField(name, LongType())
            for name in ("accepted", "rejected", "labelled")
        ),
    ]
)

# Columns whose missing values are counted in the daily data quality table.
MONITORED_COLUMNS = ("age", "fare", "cabin", "embarked")


def load_deliveries(
    files_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Append valid rows to `output_dir`/passengers, invalid lines to /quarantine and a receipt per file to /receipts.

    Writes are idempotent: a replayed micro-batch overwrites its own output in all three tables. Receipts are computed
    from the written rows and are written last, so a file with a receipt is fully loaded.
    """
    spark = files_df.sparkSession
    passengers, quarantine = (
        AppendOnlyTable(spark, f"{output_dir}/{name}")
        for name in ("passengers", "quarantine")
    )
    receipts = AppendOnlyTable(spark, f"{output_dir}/receipts", RECEIPT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intake.parsed_once(batch_df) as parsed_df:
            accepted_df = passengers.append(intake.accepted_rows(parsed_df), batch_id)
            rejected_df = quarantine.append(intake.rejected_lines(parsed_df), batch_id)
        receipts.append(_build_receipts(batch_df, accepted_df, rejected_df), batch_id)

    return StreamingJob(
        start(
            files_df,
            files_df.writeStream.foreachBatch(process_batch),
            output_dir,
            every,
        ),
        receipts.read,
    )


def _build_receipts(
    files_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    accepted_counts = accepted_df.groupBy("file_id").agg(
        count("*").alias("accepted"), count("survived").alias("labelled")
    )
    rejected_counts = rejected_df.groupBy("file_id").agg(count("*").alias("rejected"))
    return (
        files_df.join(accepted_counts, "file_id", "left")
        .join(rejected_counts, "file_id", "left")
        .select(*RECEIPT_SCHEMA.names)
        .fillna(0)
    )


def deduplicate_updates(
    updates_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Append each distinct passenger record once, ignoring message metadata."""
    return append_to_table(
        deduplicate_stream(updates_df.select(*PASSENGER_SCHEMA.names)),
        output_dir,
        every,
    )


def clean_updates(
    updates_df: DataFrame,
    cleaner: GroupedCleaner,
    output_dir: str,
    every: str | None = None,
) -> StreamingJob:
    """Deduplicate updates, clean them with statistics fitted on the static passenger table, and append them."""
    deduplicated_df = deduplicate_stream(
        updates_df.select("update_id", *CLEANED_COLUMNS), ["update_id"]
    )
    return append_to_table(cleaner.apply(deduplicated_df), output_dir, every)


def label_holdout(
    holdout_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingJob:
    """Join the holdout and label streams, appending one row per passenger and distinct label once both arrive.

    Both sides are deduplicated before the join so that duplicates cannot cause fan-out.
    """
    distinct_labels_df = deduplicate_stream(labels_df.filter("survived IS NOT NULL"))
    labelled_df = deduplicate_stream(holdout_df, ["passenger_id"]).join(
        distinct_labels_df, "passenger_id"
    )
    return append_to_table(
        labelled_df.select(*PASSENGER_SCHEMA.names), output_dir, every
    )


def monitor_quality(
    updates_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Maintain counts of missing and invalid values per UTC entry date, deduplicated by update ID."""
    monitored_fields = (PASSENGER_SCHEMA[name] for name in MONITORED_COLUMNS)
    quality_checks = {
        **{
            f"missing_{field.name}": f"{is_missing_sql(field)} OR {blank_sql(field)}"
            for field in monitored_fields
        },
        **{
            f"bad_{name}": violation_sql(name, rule)
            for name, rule in rules.IMPOSSIBLE_VALUES.items()
        },
    }
    midnight_sql = utc_midnight_sql("recorded_at")
    flagged_df = updates_df.selectExpr(
        "update_id",
        f"date_from_unix_date(int({midnight_sql} div {MICROSECONDS_PER_DAY})) AS entry_day",
        *(f"{condition} AS {name}" for name, condition in quality_checks.items()),
    )
    count_exprs = (count_if(name).alias(name) for name in quality_checks)
    daily_df = (
        deduplicate_stream(flagged_df, ["update_id"])
        .groupBy("entry_day")
        .agg(count("*").alias("n"), *count_exprs)
    )
    return overwrite_table_per_batch(daily_df, output_dir, every)


def track_survival_rates(
    updates_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingJob:
    """Maintain survival rates by class and age band over the latest version of each passenger.

    Each micro-batch is deduplicated to one version per passenger and compared with the stored versions. Superseded
    versions are retracted from the previous batch's totals and new versions are added. Versions are stored sorted by
    ID, so a batch reads only the Parquet pages that cover its IDs.
    """
    spark = updates_df.sparkSession
    key = "passenger_id"
    order_by = intake.VERSION_COLUMNS
    projected_df = updates_df.select(
        key, *order_by, "pclass", age_band().alias("age_group"), "survived"
    )
    segments = SnapshotTable(spark, f"{output_dir}/versions", projected_df.schema)
    rates_table = SnapshotTable(
        spark,
        f"{output_dir}/table",
        _compute_survival_rates(_to_signed_counts(projected_df, 1)).schema,
    )
    change_log = ChangeLog(segments, key, order_by, is_sorted=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Caching gives Spark the batch's size, so it can broadcast the IDs of a small batch.
        incoming_df = get_latest_versions(batch_df, key, order_by).persist()
        try:
            change_log.append(incoming_df, batch_id + 1)
            existing_df = change_log.latest_of(incoming_df, batch_id)
            counts_df = _to_signed_counts(
                get_latest_versions(existing_df.union(incoming_df), key, order_by), 1
            ).union(_to_signed_counts(existing_df, -1))
            if batch_id > 0:
                counts_df = counts_df.union(
                    rates_table.read(batch_id - 1).select(*counts_df.columns)
                )
            rates_table.write(_compute_survival_rates(counts_df), batch_id)
        finally:
            incoming_df.unpersist()
        rates_table.retire_all_but({batch_id - 1, batch_id})
        segments.retire_all_but(
            change_log.live(batch_id) | change_log.live(batch_id + 1)
        )

    query = start(
        projected_df,
        projected_df.writeStream.foreachBatch(process_batch),
        output_dir,
        every,
    )
    return StreamingJob(query, lambda: rates_table.read_or_empty().drop("survivors"))


def _to_signed_counts(versions_df: DataFrame, sign: int) -> DataFrame:
    count_exprs = (
        f"{sign}L AS n",
        f"nvl2(survived, {sign}L, 0) AS labelled",
        f"{sign}L * nvl(survived, 0) AS survivors",
    )
    return versions_df.selectExpr("pclass", "age_group", *count_exprs)


def _compute_survival_rates(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n", "labelled", "survivors"))
    non_empty_groups_df = (
        counts_df.groupBy("pclass", "age_group").agg(*sum_exprs).filter("n > 0")
    )
    return non_empty_groups_df.withColumn(
        "survival_rate", try_divide("survivors", "labelled")
    )
