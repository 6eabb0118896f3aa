"""Ingestion and export: raw file parsing, the combined dataset, and upserts into the passenger table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from purser.functions.text import is_present
from purser.operators.changes import ChangeLog
from purser.operators.columns import cast_columns, project_as
from purser.operators.encoding import with_codes
from purser.operators.joins import consensus_values, enrich_by_key
from purser.operators.reshape import aggregate_per_column
from purser.operators.rows import (
    append_rows,
    check_same_columns,
    deduplicate,
    get_latest_versions,
)
from purser.parallel import run_concurrently
from purser.plans.cleaning import normalize
from purser.sources import undeclared
from purser.sources.csv_files import to_csv_schema
from purser.sources.deliveries import DECIMAL_PATTERN, parse_lines
from purser.sources.exports import PassengerCsv
from purser.sources.schemas import (
    CSV_HEADERS,
    LABEL_SCHEMA,
    PASSENGER_SCHEMA,
    UPDATE_SCHEMA,
    enforce_schema,
)
from purser.sources.single_csv import read_single_csv, write_single_csv
from purser.sources.store import StoredTable
from purser.workspace import stage

log = logging.getLogger(__name__)

# Columns that order the versions of a passenger record; the greatest is the latest.
VERSION_COLUMNS = ("recorded_at", "update_id")

# Label quality checks per id, as SQL predicates on the rows of `_label_coverage`.
LABEL_CHECKS = {
    "labelled": "in_holdout AND survived IS NOT NULL",
    "conflicting": "in_holdout AND survived_conflicts",
    "unlabelled": "in_holdout AND survived IS NULL AND survived_conflicts IS NOT TRUE",
    "also_in_training": "in_holdout AND in_training",
    "label_without_passenger": "row_count > 0 AND in_holdout IS NULL",
    "label_repeated": "row_count > 1",
}


def parse_raw_files(files: DataFrame) -> DataFrame:
    """Parse each line of the raw files into passenger columns or a rejection reason."""
    return parse_lines(files, PASSENGER_SCHEMA, CSV_HEADERS, key="passenger_id")


@contextmanager
def parsed_once(files: DataFrame) -> Iterator[DataFrame]:
    """Cache the result of `parse_raw_files` for reuse across writes. Only rejected lines keep their raw text."""
    parsed_df = (
        parse_raw_files(files)
        .withColumn("line_text", expr("nvl2(reason, line_text, NULL)"))
        .persist()
    )
    try:
        yield parsed_df
    finally:
        parsed_df.unpersist()


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, with their file id and line number."""
    return parsed_df.filter("reason IS NULL").select(
        "file_id", "line_no", *PASSENGER_SCHEMA.names
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of the invalid lines, with their file id, line number and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def ingest_files(files: DataFrame, output: str) -> DataFrame:
    """Write valid rows to `output`/passengers and rejected lines to `output`/quarantine. Return the valid rows."""
    with parsed_once(files) as parsed_df:
        StoredTable(files.sparkSession, f"{output}/quarantine").write(
            rejected_lines(parsed_df)
        )
        return StoredTable(files.sparkSession, f"{output}/passengers").write(
            accepted_rows(parsed_df)
        )


def ingest_with_inferred_schema(files: DataFrame, output: str) -> DataFrame:
    """Every value of files without a schema, in its inferred type. Ignored lines go to `output`/ignored_lines."""
    lines_df = stage(undeclared.validate_lines(files))
    ignored_df = StoredTable(files.sparkSession, f"{output}/ignored_lines").write(
        rejected_lines(lines_df)
    )
    bad_headers, bad_lines = ignored_df.selectExpr(
        "count_if(line_no = 1)", "count_if(line_no > 1)"
    ).first()
    if bad_headers or bad_lines:
        log.warning(
            "%d unreadable headers and %d ignored lines; see %s/ignored_lines",
            bad_headers,
            bad_lines,
            output,
        )
    return undeclared.to_typed_cells(lines_df)


def convert_types(files: DataFrame, output: str) -> DataFrame:
    """Cast the outcome, age and fare of raw lines to numeric types, and encode the categorical columns.

    A value that cannot be parsed, or does not fit its type, becomes null and is counted in the row's `failed` column.
    Failure counts per column are written to `output`/failures.
    """
    numeric_cols = ("survived", "age", "fare")
    categorical_cols = ("pclass", "sex", "embarked")
    headers = {name: CSV_HEADERS[name] for name in (*numeric_cols, *categorical_cols)}
    raw_df = undeclared.select_fields_by_header(files, headers)
    flagged_df = raw_df.withColumns(
        {f"{name}_given": is_present(col(name)) for name in numeric_cols}
    )
    validated_df = flagged_df.withColumns(
        {
            name: when(col(name).rlike(DECIMAL_PATTERN), col(name))
            for name in numeric_cols
        }
    )
    normalized_df = normalize(
        cast_columns(validated_df, dict.fromkeys(numeric_cols, "double"))
    )
    typed_df = stage(cast_columns(normalized_df, {"survived": "int"}))

    failure_conditions = {
        name: f"({name}_given AND {name} IS NULL)" for name in numeric_cols
    }
    counts_df = aggregate_per_column(
        typed_df,
        {
            name: {"failed": f"count_if({sql})"}
            for name, sql in failure_conditions.items()
        },
    )
    for name, count in (
        StoredTable(files.sparkSession, f"{output}/failures")
        .write(counts_df.drop("ordinal"))
        .collect()
    ):
        log.log(
            logging.WARNING if count else logging.INFO,
            "%d values of %s could not be converted",
            count,
            name,
        )
    failure_count_sql = " + ".join(f"int{sql}" for sql in failure_conditions.values())
    encoded_cols = (
        column for name in categorical_cols for column in (name, f"{name}_code")
    )
    return with_codes(typed_df, categorical_cols).selectExpr(
        "file_id",
        "line_no",
        *numeric_cols,
        f"{failure_count_sql} AS failed",
        *encoded_cols,
    )


def _ids(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("passenger_id").distinct().withColumn(flag_col, lit(True))


def _label_coverage(holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per id in either table. Both sides are reduced to one row per id before the full outer join."""
    return _ids(holdout, "in_holdout").join(
        consensus_values(labels, "passenger_id", ["survived"]), "passenger_id", "full"
    )


def audit_labels(
    training: DataFrame, holdout: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return `(finding, id_count)` for each check in `LABEL_CHECKS`."""
    coverage_df = _label_coverage(holdout, labels).join(
        _ids(training, "in_training"), "passenger_id", "left"
    )
    aggregations = {
        check: {"id_count": f"count_if({condition})"}
        for check, condition in LABEL_CHECKS.items()
    }
    return aggregate_per_column(coverage_df, aggregations).selectExpr(
        "column_name AS finding", "id_count"
    )


def label_problems(holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `(passenger_id, finding)` for holdout passengers with missing or conflicting labels."""
    when_clauses = " ".join(
        f"WHEN {LABEL_CHECKS[name]} THEN '{name}'"
        for name in ("conflicting", "unlabelled")
    )
    return (
        _label_coverage(holdout, labels)
        .selectExpr("passenger_id", f"CASE {when_clauses} END AS finding")
        .dropna()
    )


def combine(training: DataFrame, holdout: DataFrame, labels: DataFrame) -> DataFrame:
    """Union the training and labelled holdout rows. Labels are joined on id because their order is not guaranteed."""
    check_same_columns(training.drop("survived"), holdout)
    labelled_df = enrich_by_key(
        holdout,
        enforce_schema(labels, LABEL_SCHEMA, "the labels"),
        "passenger_id",
        ["survived"],
    )
    return enforce_schema(
        append_rows(training, labelled_df), PASSENGER_SCHEMA, "the combined list"
    )


def combine_datasets(
    training: DataFrame, holdout: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Write the combined dataset as CSV to `output`/combined and return it as read back from there.

    Holdout passengers left without a label are written to `output`/label_problems.
    """
    spark = training.sparkSession
    combined_df = combine(training, holdout, labels)
    problems_df = StoredTable(spark, f"{output}/label_problems").write(
        label_problems(holdout, labels)
    )
    for finding, count in problems_df.groupBy("finding").count().collect():
        log.warning(
            "%d hold-out passengers are %s; see %s/label_problems",
            count,
            finding,
            output,
        )
    return PassengerCsv(spark, f"{output}/combined").write(combined_df)


def export_single_file(passengers: DataFrame, location: str) -> str:
    """Write passengers to a single CSV file sorted by id, as a new version at `location`. Return the file path."""
    export_df = project_as(
        enforce_schema(passengers, PASSENGER_SCHEMA, "the passenger list"), CSV_HEADERS
    )
    file_name = "passengers.csv"
    table = StoredTable(passengers.sparkSession, location)
    folder = table.add_version(
        lambda path: write_single_csv(
            export_df, f"{path}/{file_name}", [CSV_HEADERS["passenger_id"]]
        )
    )
    return f"{folder}/{file_name}"


def load_single_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Overwrite the table at `output` with the typed records of one CSV file, including record and line numbers."""
    records = read_single_csv(spark, path, to_csv_schema(PASSENGER_SCHEMA)).toDF(
        "record_no", "line_no", *PASSENGER_SCHEMA.names
    )
    return StoredTable(spark, output).write(records)


def merge_updates(
    updates: DataFrame, location: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert into the passenger table at `location`, seeded from `initial`, and return the updated table.

    The base is written once, to `location`/base, and a merge only appends to the change log. Each change carries
    its version, so stale or replayed updates have no effect and the result does not depend on how the feed is
    batched. Run `compact_passenger_table` once the change log has grown large.
    """
    spark = updates.sparkSession
    base, changelog = get_base_and_changelog(spark, location)
    validated_df = enforce_schema(updates, UPDATE_SCHEMA, "the updates")
    last_batch = max(changelog.segments.versions(), default=0)
    writes = [partial(changelog.append, validated_df, last_batch + 1)]
    if initial is not None and not base.folder():
        writes.append(
            partial(
                base.write,
                deduplicate(
                    enforce_schema(initial, PASSENGER_SCHEMA, "the initial list")
                ),
            )
        )
    run_concurrently(spark, *writes)
    return read_current_passengers(spark, location)


def read_current_passengers(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `merge_updates`. Each row has its source `update_id`, or null if never updated.

    Spark knows the stored size of the change log; as long as it can broadcast the changed ids, the base is not shuffled.
    """
    return _current_versions(*get_base_and_changelog(spark, location)).select(
        *PASSENGER_SCHEMA.names, "update_id"
    )


def compact_passenger_table(spark: SparkSession, location: str) -> DataFrame:
    """Compact the change log into a new base, so reads are a plain scan again, and return the unchanged rows.

    The base keeps each row's version, so a late-arriving update cannot overwrite a newer compacted one. Each base
    has its own change log: both switch atomically when the new base is complete, so an interrupted run has no effect.
    """
    base, changelog = get_base_and_changelog(spark, location)
    base.write(_current_versions(base, changelog), _base_generation(base) + 1)
    return read_current_passengers(spark, location)


def get_base_and_changelog(
    spark: SparkSession, location: str
) -> tuple[StoredTable, ChangeLog]:
    """Return the base table (the initial or last compacted snapshot) and the log of changes made since."""
    base = StoredTable(spark, f"{location}/base", UPDATE_SCHEMA)
    generation = _base_generation(base)
    segments = StoredTable(
        spark,
        f"{location}/changes{'' if generation == 1 else f'-{generation}'}",
        UPDATE_SCHEMA,
    )
    return base, ChangeLog(segments, "passenger_id", VERSION_COLUMNS)


def _base_generation(base: StoredTable) -> int:
    """Return the base generation: 1 for the initial snapshot, written or not, plus one for each compaction."""
    return max(base.versions(), default=1)


def _current_versions(base: StoredTable, changelog: ChangeLog) -> DataFrame:
    """Return the latest version of each passenger. Initial rows are unversioned, so any change supersedes them."""
    base_df = base.read_or_empty()
    last_batch = max(changelog.segments.versions(), default=0)
    if not last_batch:
        return base_df
    candidates_df = changes_df = changelog.rows(last_batch)
    if _base_generation(base) > 1:
        candidates_df = changes_df.unionByName(
            base_df.filter("update_id IS NOT NULL").join(
                changes_df, "passenger_id", "semi"
            )
        )
    latest_df = get_latest_versions(candidates_df, "passenger_id", VERSION_COLUMNS)
    return latest_df.unionByName(base_df.join(changes_df, "passenger_id", "anti"))
