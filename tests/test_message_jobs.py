"""Compare message decoding and encoding jobs with row-by-row reference implementations."""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from rowtide.model import TABLES, TOPICS, topic_name
from rowtide.plans.ingestion import landing, publishing, restarts
from rowtide.plans.lake.completeness import lake_completeness
from rowtide.plans.topics import inspection
from rowtide.sources.dataset import LOG_NAMES
from rowtide.sources.lake import Lake, scan_lake
from tests.support.messages import (
    all_decoded,
    read_decoded_messages,
    load_frame_codec,
    position,
    replica_rows,
)
from tests.support.shop import envelope
from tests.support.tables import assert_same_rows, comparable, collect_rows, stored_rows

CUSTOMERS, PRODUCTS, ORDERS = TOPICS
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)


def run_and_check_timestamps(job, *args):
    """Run a job, assert that each ingestion_ts falls within the run, and return the rows without that column."""
    start = datetime.now(UTC) - MILLISECOND
    rows = collect_rows(job(*args))
    assert all(start <= row.pop("ingestion_ts") <= datetime.now(UTC) for row in rows)
    return rows


def test_ingest_all_tables(spark, data_dir, tmp_path):
    actual = run_and_check_timestamps(
        landing.ingest_all_tables, spark, data_dir, str(tmp_path)
    )
    assert_same_rows(
        actual,
        [
            {"topic": message["topic"], **message["after"]}
            for message in read_decoded_messages(data_dir)
        ],
    )
    assert {
        directory.name for directory in (tmp_path / "checkpoints").iterdir()
    } == set(TOPICS)
    assert scan_lake(spark, Lake(str(tmp_path)), PRODUCTS).columns == [
        "id",
        "name",
        "price",
        "ingestion_ts",
    ]


def test_ingest_live_broker(spark, data_dir):
    actual = run_and_check_timestamps(landing.ingest_live_broker, spark, data_dir)
    assert_same_rows(
        actual,
        [
            {"topic": message["topic"], **message["after"]}
            for message in read_decoded_messages(data_dir)
        ],
    )


def test_ingest_added_table(spark, data_dir):
    actual = run_and_check_timestamps(landing.ingest_added_table, spark, data_dir)
    assert_same_rows(
        actual,
        [
            message["after"]
            for message in read_decoded_messages(data_dir, [topic_name("reviews")])
        ],
    )


def test_ingest_progress_metrics(spark, data_dir):
    batches = collect_rows(
        landing.ingest_progress_metrics(spark, data_dir).orderBy("batch_id")
    )
    for topic in TOPICS:
        messages, topic_batches = read_decoded_messages(
            data_dir, [topic], tombstones=True
        ), [row for row in batches if row["topic"] == topic]
        assert sum(row["input_rows"] for row in topic_batches) == len(messages)
        assert sum(row["input_bytes"] for row in topic_batches) == sum(
            len(message["msg_value"] or b"") for message in messages
        )
        assert topic_batches[-1]["backlog_rows"] == 0


def test_backfill_overwrites_previous_output(spark, data_dir, tmp_path):
    expected = [
        {**message["after"], "ingestion_ts": message["msg_ts"]}
        for message in read_decoded_messages(data_dir, [ORDERS])
    ]
    for _ in range(2):
        assert_same_rows(
            landing.backfill_orders_lake(spark, data_dir, str(tmp_path)), expected
        )
    assert_same_rows(scan_lake(spark, Lake(str(tmp_path)), ORDERS), expected)
    assert_same_rows(pq.read_table(tmp_path / "output" / ORDERS).to_pylist(), expected)


def test_backfill_then_stream(spark, data_dir, tmp_path):
    last_offsets = defaultdict(lambda: -math.inf)
    for message in read_decoded_messages(data_dir, tombstones=True):
        topic_partition = message["topic"], message["partition_no"]
        if message["msg_ts"] < landing.HANDOVER_AT:
            last_offsets[topic_partition] = max(
                last_offsets[topic_partition], message["msg_offset"]
            )

    def build_expected_row(message):
        is_backfilled = (
            message["msg_offset"]
            <= last_offsets[message["topic"], message["partition_no"]]
        )
        return {
            **position(message, "topic"),
            **message["after"],
            "landed_by": "backfill" if is_backfilled else "stream",
        }

    actual = run_and_check_timestamps(
        landing.backfill_then_stream, spark, data_dir, str(tmp_path)
    )
    assert_same_rows(actual, map(build_expected_row, read_decoded_messages(data_dir)))
    arrow_table = pq.read_table(tmp_path / "output" / PRODUCTS)
    assert arrow_table.column_names == [
        "partition_no",
        "msg_offset",
        "id",
        "name",
        "price",
        "ingestion_ts",
        "landed_by",
    ]
    assert arrow_table.num_rows == len(read_decoded_messages(data_dir, [PRODUCTS]))


def test_lake_completeness(spark, data_dir, tmp_path):
    destinations_by_position = defaultdict(list)
    findings = []
    for row in stored_rows(data_dir, "lake_positions"):
        destinations_by_position[
            row["topic"], row["partition_no"], row["msg_offset"]
        ].append(row["destination"])
    count_columns = [
        "messages",
        "exempt",
        "landed_once",
        "missing",
        "doubled",
        "misplaced",
        "stray_rows",
    ]
    counts_by_partition = defaultdict(lambda: Counter(dict.fromkeys(count_columns, 0)))
    for message in all_decoded(data_dir):
        msg_position = message["topic"], message["partition_no"], message["msg_offset"]
        finding = "exempt"
        if expected_destination := (
            "quarantine" if message["value_error"] else message["after"] and "lake"
        ):
            destinations = destinations_by_position.pop(msg_position, [])
            finding = (
                "landed_once"
                if destinations == [expected_destination]
                else ["missing", "misplaced", "doubled"][min(len(destinations), 2)]
            )
        counts_by_partition[msg_position[:2]].update(["messages", finding])
        findings += [(*msg_position, finding)] * (finding in count_columns[3:])
    for msg_position, destinations in destinations_by_position.items():
        counts_by_partition[msg_position[:2]]["stray_rows"] += len(destinations)
        findings.append((*msg_position, "stray"))

    expected = [
        {
            "topic": topic,
            "partition_no": partition_no,
            **counts,
            "complete": not any(counts[name] for name in count_columns[3:]),
        }
        for (topic, partition_no), counts in counts_by_partition.items()
    ]
    assert_same_rows(lake_completeness(spark, data_dir, str(tmp_path)), expected)
    findings_df = spark.read.parquet(str(tmp_path / "findings")).select(
        "topic", "partition_no", "msg_offset", "finding"
    )
    assert sorted(findings_df.collect()) == sorted(findings)


def test_ingest_change_feed(spark, data_dir):
    expected = [
        {
            **position(message),
            "id": message["before"].get("id"),
            **message["after"],
            "op": message["value"]["op"],
            "lsn": message["source"]["lsn"],
            "tx_id": message["source"]["txId"],
            "commit_ts": message["source"]["ts_ms"],
            "captured_ts": message["value"]["ts_ms"],
        }
        for message in read_decoded_messages(data_dir, [ORDERS])
        if message["value"]
    ]
    millis_exprs = [
        "unix_millis(commit_ts) AS commit_ts",
        "unix_millis(captured_ts) AS captured_ts",
    ]
    feed_df = landing.ingest_change_feed(spark, data_dir).selectExpr(
        "* EXCEPT (commit_ts, captured_ts)", *millis_exprs
    )
    assert_same_rows(feed_df, expected)


def test_ingest_with_quarantine(spark, data_dir):
    expected = []
    for message in read_decoded_messages(data_dir):
        if message["value_error"]:
            error_fields = {
                "reason": message["value_error"],
                "value_hex": message["msg_value"].hex(),
            }
            expected.append(
                {
                    **position(message, "topic"),
                    "destination": "quarantine",
                    **error_fields,
                }
            )
        elif message["after"]:
            expected.append(
                {
                    **position(message, "topic"),
                    "destination": "lake",
                    "id": message["after"]["id"],
                }
            )
    assert_same_rows(landing.ingest_with_quarantine(spark, data_dir), expected)


def test_replica_from_messages(spark, data_dir):
    assert_same_rows(
        landing.replica_from_messages(spark, data_dir),
        replica_rows(read_decoded_messages(data_dir)),
    )


def test_replay_from_timestamp(spark, data_dir):
    start_offsets, expected = {}, []
    for message in sorted(
        read_decoded_messages(data_dir, [ORDERS], tombstones=True),
        key=lambda message: message["msg_offset"],
    ):
        if message["msg_ts"] >= landing.REPLAY_START:
            start_offsets.setdefault(message["partition_no"], message["msg_offset"])
        if (
            message["partition_no"] in start_offsets
            and message["msg_value"] is not None
        ):
            expected.append(
                {
                    **position(message),
                    "start_offset": start_offsets[message["partition_no"]],
                    **message["after"],
                }
            )
    assert_same_rows(landing.replay_from_timestamp(spark, data_dir), expected)


def test_ingest_resume_after_stop(spark, data_dir):
    expected = []
    for run_no in (1, 2, 3):
        for topic in TOPICS:
            consumed = [
                row
                for row in read_decoded_messages(data_dir, [topic])
                if run_no == 3 or row["msg_ts"] < restarts.STOP_AT
            ]
            ids = [message["after"]["id"] for message in consumed if message["after"]]
            counts = {
                "landed_rows": len(consumed),
                "empty_rows": len(consumed) - len(ids),
                "distinct_ids": len(set(ids)),
            }
            expected.append(
                {"run_no": run_no, "topic": topic, **counts, "id_sum": sum(ids)}
            )
    assert_same_rows(restarts.ingest_resume_after_stop(spark, data_dir), expected)


def test_ingest_schema_upgrade(spark, data_dir):
    first_schema_id = (
        load_frame_codec(data_dir)
        .ids(f"{CUSTOMERS}-value")[0]
        .to_bytes(4, "big", signed=True)
    )

    def get_run_no(message):
        return (
            1
            if message["msg_value"][1:5] == first_schema_id
            and message["msg_ts"] < restarts.UPGRADE_AT
            else 2
        )

    upserts = [
        message
        for message in read_decoded_messages(data_dir, [CUSTOMERS])
        if message["after"]
    ]
    expected = [
        {**position(message), **message["after"], "run_no": get_run_no(message)}
        for message in upserts
    ]
    assert_same_rows(restarts.ingest_schema_upgrade(spark, data_dir), expected)


def test_inspect_change_messages(spark, data_dir):
    expected = [
        {
            **position(message, "topic", "key_error", "value_error"),
            "key_id": (message["key"] or {}).get("id"),
            "op": (message["value"] or {}).get("op"),
            "lsn": message["source"].get("lsn"),
            "before_id": message["before"].get("id"),
            "after_id": message["after"].get("id"),
            "envelope_json": message["value"],
        }
        for message in read_decoded_messages(data_dir, tombstones=True)
    ]
    actual = collect_rows(inspection.inspect_change_messages(spark, data_dir))
    for row in actual:
        row["envelope_json"] = json.loads(
            row["envelope_json"] or "null", parse_float=Decimal
        )
    assert_same_rows(actual, expected)


def test_decode_with_latest_schema(spark, data_dir):
    frame_codec = load_frame_codec(data_dir)
    subject = f"{PRODUCTS}-value"
    expected = []
    for message in read_decoded_messages(data_dir, [PRODUCTS]):
        value = frame_codec.codecs[subject, frame_codec.ids(subject)[-1]].read(
            message["msg_value"][5:]
        )
        decoded_fields = {"op": value["op"], **(value["after"] or {})} if value else {}
        expected.append(
            {**position(message), "malformed": value is None, **decoded_fields}
        )
    assert_same_rows(inspection.decode_with_latest_schema(spark, data_dir), expected)


def test_latest_schema_misreads(spark, data_dir):
    frame_codec = load_frame_codec(data_dir)
    counts_by_version = defaultdict(
        lambda: Counter(read_right=0, rejected=0, misread=0)
    )
    for message in read_decoded_messages(data_dir, [*TOPICS, topic_name("reviews")]):
        subject = f"{message['topic']}-value"
        writer_schema_id = int.from_bytes(message["msg_value"][1:5], signed=True)
        *older_ids, latest_id = frame_codec.ids(subject)
        if message["value"] and writer_schema_id in older_ids:
            decoded = frame_codec.codecs[subject, latest_id].read(
                message["msg_value"][5:]
            )
            outcome = (
                "read_right"
                if comparable(decoded) == comparable(message["value"])
                else "misread"
            )
            counts = counts_by_version[
                message["topic"], older_ids.index(writer_schema_id) + 1
            ]
            counts.update(["messages", "rejected" if decoded is None else outcome])
    expected = [
        {"topic": topic, "version_no": version_no, **counts}
        for (topic, version_no), counts in counts_by_version.items()
    ]
    assert_same_rows(inspection.latest_schema_misreads(spark, data_dir), expected)


def test_tombstone_audit(spark, data_dir):
    latest_by_key, expected = {}, []
    for message in sorted(
        read_decoded_messages(data_dir, tombstones=True),
        key=lambda message: message["msg_offset"],
    ):
        group_key = message["topic"], message["partition_no"], message["msg_key"]
        previous = latest_by_key.get(group_key, {})
        if message["msg_value"] is None:
            audit_fields = {
                "key_id": (message["key"] or {}).get("id"),
                "previous_offset": previous.get("msg_offset"),
                "follows_delete": (previous.get("value") or {}).get("op") == "d",
            }
            expected.append({**position(message, "topic"), **audit_fields})
        if message["msg_key"] is not None:
            latest_by_key[group_key] = message
    assert_same_rows(inspection.tombstone_audit(spark, data_dir), expected)


def build_hex_message(frame_codec, table, key, change):
    topic = topic_name(table)
    value_hex = change and frame_codec.write(f"{topic}-value", change).hex()
    return {
        "topic": topic,
        "key_hex": frame_codec.write(f"{topic}-key", {"id": key}).hex(),
        "value_hex": value_hex,
    }


def test_publish_initial_snapshot(spark, data_dir, tmp_path):
    frame_codec = load_frame_codec(data_dir)
    snapshot_ms = 1764115200000
    expected = []
    for table in TABLES:
        for row in stored_rows(data_dir, f"db_{table}"):
            change = envelope(
                "r",
                after=row,
                ts_ms=snapshot_ms,
                commit_ms=snapshot_ms,
                snapshot="true",
                table=table,
            )
            expected.append(
                {
                    "id": row["id"],
                    **build_hex_message(frame_codec, table, row["id"], change),
                }
            )
    archive_path = str(tmp_path / "archive")
    assert_same_rows(
        publishing.publish_initial_snapshot(spark, data_dir, archive_path), expected
    )
    positions_df = spark.read.schema(
        "partition_no int, msg_offset bigint, topic string"
    ).parquet(archive_path)
    assert positions_df.distinct().count() == len(expected)


def test_publish_change_log(spark, data_dir):
    frame_codec = load_frame_codec(data_dir)
    expected = []
    for table, log in LOG_NAMES.items():
        for row in stored_rows(data_dir, log):
            change = envelope(
                row["op"],
                **{"before": {"id": row["id"]}} if row["op"] == "d" else {"after": row},
                ts_ms=(row["captured_ts"] - EPOCH) // MILLISECOND,
                commit_ms=(row["commit_ts"] - EPOCH) // MILLISECOND,
                snapshot=str(row["op"] == "r").lower(),
                table=table,
                txId=row["tx_id"],
                lsn=row["lsn"],
            )
            expected.append(
                {
                    "seq": row["seq"],
                    "tombstone": False,
                    **build_hex_message(frame_codec, table, row["id"], change),
                }
            )
            if row["op"] == "d":
                expected.append(
                    {
                        "seq": row["seq"],
                        "tombstone": True,
                        **build_hex_message(frame_codec, table, row["id"], None),
                    }
                )
    assert_same_rows(publishing.publish_change_log(spark, data_dir), expected)


def test_published_offsets_preserve_per_key_order(spark, odd_dir, tmp_path):
    archive_path = str(tmp_path / "archive")
    publishing.publish_change_log(spark, odd_dir, archive_path)
    offsets_by_partition, partition_by_key = {}, {}
    for message in collect_rows(
        spark.read.parquet(archive_path).orderBy("seq", "tombstone")
    ):
        offsets = offsets_by_partition.setdefault(
            (message["topic"], message["partition_no"]), [-1]
        )
        assert (
            message["msg_offset"] == offsets[-1] + 1
            if message["tombstone"]
            else message["msg_offset"] > offsets[-1]
        )
        offsets.append(message["msg_offset"])
        assert (
            partition_by_key.setdefault(message["msg_key"], message["partition_no"])
            == message["partition_no"]
        )


def test_replicate_products_end_to_end(spark, data_dir):
    log = stored_rows(data_dir, "product_log")
    expected = [
        (
            {}
            if row["op"] == "d"
            else {name: row[name] for name in ("id", "name", "price")}
        )
        for row in log
    ]
    assert_same_rows(
        run_and_check_timestamps(
            publishing.replicate_products_end_to_end, spark, data_dir
        ),
        expected,
    )
