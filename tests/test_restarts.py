"""Check that streaming results are unaffected by batch boundaries, restarts and mid-batch failures."""

import json
import os
import threading
import time
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, instant
from rowtide.model import TOPICS
from rowtide.operators.decoding import landed_rows
from rowtide.plans.catalog import jobs, result_sql
from rowtide.plans.ingestion import landing
from rowtide.session import default_settings
from rowtide.sources import folders, tables
from rowtide.sources.dataset import LOG_NAMES
from rowtide.sources.lake import Lake, scan_lake
from rowtide.sources.messages import Archive, dataset_archive
from rowtide.sources.registry import Registry, read_registry
from rowtide.streaming.ingest import caught_up, ingest_continuously, ingest_tables
from rowtide.streaming.keyed import KeyedTable
from rowtide.streaming.progress import ProgressLog, progress_row, with_archive_backlog
from rowtide.streaming.quarantine import ingest_with_quarantine
from tests.support import shop
from tests.support.messages import read_decoded_messages, position, replica_rows
from tests.support.tables import assert_same_rows, collect_rows, run_sql, stored_rows

CUSTOMERS, PRODUCTS, ORDERS = TOPICS
STREAM_JOBS = sorted(name for name in result_sql() if name.startswith("stream_"))


def deliveries(source_dir, target_dir, num_parts):
    """Populate a data directory incrementally, yielding after each random subset of the logs and messages."""
    for name in ("schema_versions", "db_customers", "db_products"):
        shop.write_table(
            target_dir / f"{name}.parquet", name, stored_rows(source_dir, name)
        )
    rows_by_table = {
        name: stored_rows(source_dir, name)
        for name in [*LOG_NAMES.values(), "topic_messages"]
    }
    for rows in rows_by_table.values():
        Random(0).shuffle(rows)
    for part in range(num_parts):
        for name, rows in rows_by_table.items():
            shop.write_table(
                target_dir / f"{name}.parquet" / f"_{part}", name, rows[part::num_parts]
            )
            (target_dir / f"{name}.parquet" / f"_{part}").rename(
                target_dir / f"{name}.parquet" / f"{part}.parquet"
            )
        yield part


def remove_last_batch_commit(output_dir: Path):
    """Delete each checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@contextmanager
def dying_after_first_write():
    """Inject a failure after a job commits one table's rows for a batch, and expect the query to raise."""
    original_move = folders.move

    def move_then_fail(spark, source, target):
        original_move(spark, source, target)
        if "/_batches/" in target:
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(folders, "move", move_then_fail)
        yield


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_matches_sql_across_batches_crashes_and_replays(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 2)
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    job = jobs()[name]
    run_job = partial(
        job,
        spark,
        data_dir,
        str(output_dir),
        **{"buckets": 4} if "buckets" in job.__annotations__ else {},
    )
    for part in deliveries(odd_dir, Path(data_dir), 3):
        if part == 1 and list(output_dir.glob("*/_batches")):
            with dying_after_first_write():
                run_job()
        if part == 2:
            remove_last_batch_commit(output_dir)
        assert_same_rows(run_job(), run_sql(data_dir, result_sql()[name]).to_pylist())


@pytest.mark.parametrize(
    "name", [name for name in STREAM_JOBS if "buckets" in jobs()[name].__annotations__]
)
def test_small_batch_scans_only_a_fraction_of_stored_rows(
    spark, given_dir, tmp_path, monkeypatch, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    incremental_rows = {}
    for log in LOG_NAMES.values():
        rows = sorted(
            stored_rows(given_dir, log), key=lambda row: (row["id"] != 1, row["seq"])
        )
        shop.write_table(data_dir / f"{log}.parquet" / "0.parquet", log, rows[:-10])
        incremental_rows[log] = rows[-10:]
    jobs()[name](spark, str(data_dir), str(output_dir))
    file_row_counts = {
        file: pq.read_metadata(file).num_rows
        for file in output_dir.glob("*/**/batch-*.parquet")
    }

    original_read = tables.read_parquet
    scanned_files = []

    def read_and_track_files(*args):
        df = original_read(*args)
        if threading.current_thread() is not threading.main_thread():
            scanned_files.extend(
                Path(unquote(urlparse(file).path)) for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(tables, "read_parquet", read_and_track_files)
    for log, rows in incremental_rows.items():
        shop.write_table(data_dir / f"{log}.parquet" / "1.parquet", log, rows)
    result_df = jobs()[name](spark, str(data_dir), str(output_dir))
    assert (
        0
        < sum(file_row_counts.get(file, 0) for file in scanned_files)
        < sum(file_row_counts.values()) / 5
    )
    assert_same_rows(result_df, run_sql(str(data_dir), result_sql()[name]).to_pylist())


def test_deduplication_keeps_first_delivery_regardless_of_lateness(spark, tmp_path):
    start = instant("2025-09-01")
    deliveries_by_day = {1: [1, 1, 2], 300: [3], 301: [2, 3], 0: [4, 1]}
    for day, ids in deliveries_by_day.items():
        change = {
            "lsn": 5,
            "op": "c",
            "commit_ts": start,
            "captured_ts": start + day * DAY,
        }
        rows = [
            {**change, "id": key, "seq": 10 * day + index}
            for index, key in enumerate(ids)
        ]
        shop.write_table(
            tmp_path / "order_log.parquet" / f"{day}.parquet", "order_log", rows
        )
        changes_df = jobs()["stream_drop_redeliveries"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted(row.id for row in changes_df.collect()) == [1, 2, 3, 4]


def test_ingestion_replay_is_idempotent_and_preserves_existing_files(
    spark, odd_dir, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "lake"
    previous_files = set()
    for _ in deliveries(odd_dir, data_dir, 2):
        ingested_df = landing.ingest_all_tables(spark, str(data_dir), str(output_dir))
        assert previous_files < set(ingested_df.inputFiles())
        previous_files = set(ingested_df.inputFiles())
        remove_last_batch_commit(output_dir)
    expected = [
        {"topic": message["topic"], **message["after"]}
        for message in read_decoded_messages(odd_dir)
    ]
    assert_same_rows(
        landing.ingest_all_tables(spark, str(data_dir), str(output_dir)).drop(
            "ingestion_ts"
        ),
        expected,
    )


def test_new_file_with_old_modification_time_is_ingested(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    for part in deliveries(odd_dir, data_dir, 2):
        if part:
            os.utime(
                data_dir / "topic_messages.parquet" / f"{part}.parquet",
                (86_400, 86_400),
            )
        ingested_df = landing.ingest_all_tables(
            spark, str(data_dir), str(tmp_path / "lake")
        )
    assert ingested_df.count() == len(read_decoded_messages(odd_dir))


def test_replica_is_consistent_across_batches_and_replays(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "lake"
    for _ in deliveries(odd_dir, data_dir, 3):
        replica_df = landing.replica_from_messages(
            spark, str(data_dir), str(output_dir)
        )
        remove_last_batch_commit(output_dir)
    assert_same_rows(replica_df, replica_rows(read_decoded_messages(odd_dir)))


def test_ingestion_is_exactly_once_when_schema_is_registered_after_partial_write(
    spark, odd_dir, tmp_path
):
    source = dataset_archive(odd_dir)
    lake = Lake(str(tmp_path))
    registry = read_registry(spark, odd_dir)
    initial_registry = Registry.of(
        version for version in registry.versions if version.version_no == 1
    )
    with dying_after_first_write():
        ingest_with_quarantine(spark, source, initial_registry, lake, [CUSTOMERS])
    expected = [
        position(message) | message["after"]
        for message in read_decoded_messages(odd_dir, [CUSTOMERS])
        if message["after"]
    ]
    for _ in range(2):
        ingested_tables = ingest_with_quarantine(
            spark, source, registry, lake, [CUSTOMERS]
        )
        assert_same_rows(ingested_tables[CUSTOMERS].drop("ingestion_ts"), expected)


def test_stream_failure_stops_all_running_streams(spark, odd_dir, tmp_path):
    def fail_on_orders(messages_df, registry, topic):
        return landed_rows(messages_df, registry, topic).filter(
            F.assert_true(F.lit(topic != ORDERS), "made-up").isNull()
        )

    args = (
        dataset_archive(odd_dir),
        read_registry(spark, odd_dir),
        Lake(str(tmp_path)),
        TOPICS,
    )
    with pytest.raises(StreamingQueryException, match="made-up"):
        ingest_tables(spark, *args, shape=fail_on_orders, interval="1 second")
    assert spark.streams.active == []


def test_continuous_ingestion_discovers_new_topics_and_schema_versions(
    spark, odd_dir, tmp_path
):
    full_registry, lake = read_registry(spark, odd_dir), Lake(str(tmp_path / "lake"))
    first_version = full_registry.history(f"{CUSTOMERS}-value")[0]
    registry = Registry.of([])
    messages = read_decoded_messages(odd_dir, [CUSTOMERS, PRODUCTS])
    old_messages = [
        message
        for message in messages
        if message["msg_value"][1:5] == first_version.schema_id.to_bytes(4, "big")
    ]
    shop.write_table(tmp_path / "inbox" / "old.parquet", "topic_messages", old_messages)
    new_messages = [message for message in messages if message not in old_messages]
    shop.write_table(tmp_path / "new.parquet", "topic_messages", new_messages)
    call_counter = count()

    def advance_and_check_done(streams):
        nonlocal registry
        caught_up(streams)
        call_index = next(call_counter)
        assert list(streams.queries) == [CUSTOMERS, PRODUCTS][:call_index]
        registry = full_registry if call_index else Registry.of([first_version])
        if call_index == 1:
            (tmp_path / "new.parquet").rename(tmp_path / "inbox" / "new.parquet")
        return call_index == 2

    source = Archive(str(tmp_path / "inbox"))
    topics = [CUSTOMERS, PRODUCTS]
    ingest_continuously(
        spark,
        source,
        lambda _: registry,
        lake,
        topics,
        "0 seconds",
        advance_and_check_done,
        watch_seconds=0.1,
    )
    for topic in (CUSTOMERS, PRODUCTS):
        expected = [
            message["after"] for message in read_decoded_messages(odd_dir, [topic])
        ]
        assert_same_rows(scan_lake(spark, lake, topic).drop("ingestion_ts"), expected)


def test_progress_log_records_every_batch_and_tracks_backlog_to_zero(
    spark, odd_dir, tmp_path
):
    list(deliveries(odd_dir, tmp_path, 12))
    archive = Archive(str(tmp_path / "topic_messages.parquet"), batch_bytes=1)
    lake = Lake(str(tmp_path / "lake"))
    progress = ProgressLog(spark, lake.progress())
    start = time.time()
    with default_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "5"}):
        ingest_tables(
            spark,
            archive,
            read_registry(spark, odd_dir),
            lake,
            [ORDERS],
            progress=progress,
        )

    backlog = len(read_decoded_messages(odd_dir, [ORDERS], tombstones=True))
    batches = collect_rows(
        with_archive_backlog(progress.read(), archive.read(spark, [ORDERS])).orderBy(
            "batch_id"
        )
    )
    for batch in batches:
        backlog -= batch["input_rows"]
        assert batch["backlog_rows"] == backlog
        assert (
            batch["rows_per_second"] > 0
            and start <= batch["started_ts"].timestamp() <= time.time()
        )
    assert (len(batches), backlog) == (12, 0)


def test_kafka_backlog_is_computed_from_offsets():
    # Synthetic progress report in the format Spark emits for a Kafka source.
    report = json.loads(
        """{"batchId": 4, "timestamp": "2025-09-01T00:00:00.000Z", "durationMs": {"triggerExecution": 500},
            "observedMetrics": {"messages": {"input_rows": 10, "tombstones": 1, "input_bytes": 900}},
            "sources": [{"endOffset": {"t": {"0": 7}}, "latestOffset": {"t": {"0": 10, "1": 2}}}]}"""
    )
    row = progress_row("t", report)
    assert (row["backlog_rows"], row["rows_per_second"]) == (5, 20)
