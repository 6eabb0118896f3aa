"""Test that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from purser.operators import joins, pruning
from purser.operators.changes import ChangeLog
from purser.parallel import run_concurrently
from purser.queries import streams, streams_sql
from purser.queries.intake_sql import LOAD_PASSENGER_FILES, REJECTED_CSV_LINES
from purser.sources.schemas import UPDATE_SCHEMA
from purser.sources.store import AppendOnlyTable, StoredTable
from purser.streaming import jobs
from purser.streaming.feeds import STATE_STORE_CONF, append_to_table, read_file_stream
from purser.streaming.repeats import deduplicate_within_batches
from purser.workspace import SMALL_TABLE_ROWS
from tests.made_up import generate_edge_case_tables, update, write_rows, write_tables
from tests.support import assert_rows_equal, run_duckdb, count_scanned_rows, table

STREAM_TABLES = (
    "passenger_updates",
    "passenger_files",
    "holdout_passengers",
    "holdout_labels",
)
QUERIES = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_results_match_batch_sql_after_late_data_restarts_and_replays(
    spark, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    tables = generate_edge_case_tables(seed=7, size=120)
    data_dir = write_tables(
        tmp_path / "data", {"passenger_records": tables["passenger_records"]}
    )

    def run_and_compare(name: str, replay: bool):
        if replay:
            remove_last_commit(tmp_path / name)
        result = getattr(streams, name)(spark, data_dir, str(tmp_path / name))
        assert_rows_equal(
            result, run_duckdb(data_dir, getattr(streams_sql, name.upper())).fetchall()
        )

    for batch_index in range(3):
        for table_name in STREAM_TABLES:
            path = Path(
                data_dir, f"{table_name}.parquet", f"arrival-{batch_index}.parquet"
            )
            write_rows(path, table_name, tables[table_name][batch_index::3])
            if batch_index == 2:
                os.utime(path, (1e9, 1e9))
        run_concurrently(
            spark,
            *(
                partial(run_and_compare, name, replay=batch_index == 2)
                for name in QUERIES
            ),
        )

    for name, sql in {
        "passengers": LOAD_PASSENGER_FILES,
        "quarantine": REJECTED_CSV_LINES,
    }.items():
        output_df = AppendOnlyTable(
            spark, f"{tmp_path}/stream_load_files/{name}"
        ).read()
        assert_rows_equal(output_df, run_duckdb(data_dir, sql).fetchall())


def test_running_job_applies_corrections_and_ignores_stale_updates(spark, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    updates_df = read_file_stream(spark, str(source_dir), UPDATE_SCHEMA)
    job = jobs.track_survival_rates(
        updates_df, str(tmp_path / "out"), every="50 milliseconds"
    )
    steps = [
        (update(1, 5, 7, pclass=3, age=10.0, survived=0), [(3, "Child", 1, 1, 0.0)]),
        (update(2, 5, 7, pclass=1, age=None, survived=None), [(1, None, 1, 0, None)]),
        (update(3, 1, 7, pclass=2, age=70.0, survived=1), [(1, None, 1, 0, None)]),
    ]
    try:
        assert job.read().isEmpty()
        for message, expected in steps:
            # Stage the file, then hard-link it into the source directory so the stream never reads a partial write.
            write_rows(
                tmp_path / f"{message['update_id']}.parquet",
                "passenger_updates",
                [message],
            )
            (source_dir / f"{message['update_id']}.parquet").hardlink_to(
                tmp_path / f"{message['update_id']}.parquet"
            )
            job.query.processAllAvailable()
            assert_rows_equal(job.read(), expected)
    finally:
        job.query.stop()


def test_snapshot_count_is_bounded_and_last_batch_can_be_replayed(spark, tmp_path):
    for i in range(12):
        message = update(i, i, (i % 5) << 40, survived=int(i > 8))
        write_rows(tmp_path / "feed" / f"{i}.parquet", "passenger_updates", [message])
    updates_df = read_file_stream(
        spark, f"{tmp_path}/feed", UPDATE_SCHEMA, files_per_batch=1
    )
    quality_job = jobs.monitor_quality(updates_df, f"{tmp_path}/quality")
    expected = [(3, "YoungAdult", 5, 5, 0.6)]
    assert_rows_equal(
        jobs.track_survival_rates(updates_df, f"{tmp_path}/rates").result(), expected
    )
    assert_rows_equal(quality_job.result().select("n"), [(12,)])
    retained_counts = [
        len(list((tmp_path / name).iterdir()))
        for name in ("quality/table", "rates/table", "rates/versions")
    ]
    assert retained_counts == [2, 2, 4]
    remove_last_commit(tmp_path / "rates")
    assert_rows_equal(
        jobs.track_survival_rates(updates_df, f"{tmp_path}/rates").result(), expected
    )


@pytest.mark.parametrize("history", [5_000, 500_000])
def test_small_batch_io_is_bounded_regardless_of_history_size(
    spark, settings, tmp_path, history
):
    template_df = table(spark, UPDATE_SCHEMA, [update(0, 0, 0)], 1).drop("passenger_id")
    id_expr = f"explode(sequence(0L, {7 * history - 1}, 7)) AS passenger_id"
    template_df.selectExpr("*", id_expr).write.parquet(f"{tmp_path}/feed")
    updates_df = read_file_stream(spark, f"{tmp_path}/feed", UPDATE_SCHEMA)
    jobs.track_survival_rates(updates_df, f"{tmp_path}/out").result()
    corrections = [
        update(k, 1, 7 * (history * k // 4), survived=1) for k in range(1, 5)
    ]
    write_rows(tmp_path / "feed" / "small.parquet", "passenger_updates", corrections)
    rates_df = jobs.track_survival_rates(updates_df, f"{tmp_path}/out").result()
    assert_rows_equal(
        rates_df.select("n", "survival_rate"), [(history + 1, 4 / (history + 1))]
    )

    versions_table = StoredTable(spark, f"{tmp_path}/out/versions")
    change_log = ChangeLog(
        replace(versions_table, schema=versions_table.read().schema),
        "passenger_id",
        ["recorded_at", "update_id"],
    )
    assert change_log.live(2) == {2: 4, 1: history}
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        3
        <= count_scanned_rows(
            change_log.latest_of(table(spark, UPDATE_SCHEMA, corrections), 1)
        )
        <= 3 * pruning.PAGE_ROWS
    )


def test_pruning_finds_all_keys_when_range_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "KEY_CELLS", 16)
    monkeypatch.setattr(pruning, "KEY_RANGES", 3)
    rows = [
        (key, 1) for key in (-(2**63), *(k**7 for k in range(-400, 400)), 2**63 - 1)
    ]
    versions_df = table(spark, "key long, version int", rows)
    change_log = ChangeLog(
        StoredTable(spark, str(tmp_path), versions_df.schema),
        "key",
        ["version"],
        is_sorted=True,
    )
    change_log.append(versions_df, 1)
    for lookup_rows in (rows[::3], rows[::200], []):
        assert_rows_equal(
            change_log.latest_of(table(spark, versions_df.schema, lookup_rows), 1),
            lookup_rows,
        )


@pytest.mark.parametrize("salts", [1, joins.STREAM_SALTS])
def test_salting_distributes_hot_key_in_large_stream_static_join(
    spark, settings, tmp_path, monkeypatch, salts
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(joins, "STREAM_SALTS", salts)
    num_rows = 3 * SMALL_TABLE_ROWS
    skewed_df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS payload"
    )
    skewed_df.write.parquet(f"{tmp_path}/feed")
    lookup_df = spark.range(num_rows - 1).selectExpr("id AS k", "id * 2 AS twice")
    joined_df = joins.lookup_join(
        read_file_stream(spark, f"{tmp_path}/feed", skewed_df.schema), lookup_df, ["k"]
    )
    output_df = append_to_table(joined_df, f"{tmp_path}/out").result()
    assert output_df.columns == ["k", "payload", "twice"]
    assert_rows_equal(
        output_df.selectExpr("count(*)", "count_if(twice = 2 * k)"),
        [(num_rows, num_rows - 1)],
    )
    max_file_rows = max(
        row_count
        for _, row_count in output_df.groupBy("_metadata.file_name").count().collect()
    )
    assert max_file_rows < num_rows / 8 if salts > 1 else max_file_rows >= num_rows / 3


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, small_data, tmp_path
):
    job = jobs.deduplicate_updates(
        read_file_stream(
            spark, f"{small_data}/passenger_updates.parquet", UPDATE_SCHEMA
        ),
        str(tmp_path),
    )
    job.result()
    assert any(
        "rocksdb" in name
        for name in job.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_hot_key_is_deduplicated_within_batches_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS version"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"], ["version"])
    assert tuple(
        deduplicated_df.filter("key = -1")
        .selectExpr("count(*)", "max(version)")
        .first()
    ) == (9, 89_997)
    assert deduplicated_df.filter("key >= 0").count() == 60_000
