"""Topics that start from a dump, and topics with other keys than an id, against working through the logs."""

import json
from collections import defaultdict
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from rowtide.model import MESSAGE_SCHEMA, ROW_SCHEMAS, topic_name
from rowtide.operators.topics import inspect_changes
from rowtide.plans.ingestion.publishing import (
    publish_composite_keys,
    snapshot_then_changes,
)
from rowtide.sources.dataset import LOG_NAMES
from rowtide.sources.registry import open_registry
from tests.support import shop
from tests.support.plain_avro import write_long
from tests.support.tables import assert_same_rows, collect_rows, stored_rows

CUSTOMERS_TOPIC = topic_name("customers")


def deduplicate_keep_first(rows):
    firsts = {
        (row["lsn"], row["id"]): row
        for row in sorted(rows, key=itemgetter("seq"), reverse=True)
    }
    return [firsts[change] for change in sorted(firsts)]


def assert_ordered_per_key(rows, *key):
    assert len(
        {(row.get("topic"), row["partition_no"], row["msg_offset"]) for row in rows}
    ) == len(rows)
    by_key = defaultdict(list)
    for row in sorted(rows, key=itemgetter("msg_offset")):
        by_key[itemgetter(*key)(row)].append(row)
    for own in by_key.values():
        assert len({row["partition_no"] for row in own}) == 1
        assert all(
            one <= other
            for one, other in pairwise(
                row["lsn"] for row in own if row["lsn"] is not None
            )
        )


def clear_partition_and_offset(rows):
    return [row | {"partition_no": None, "msg_offset": None} for row in rows]


def expected_snapshot_handover_rows(data_dir):
    dumped = stored_rows(data_dir, "snap_rows")
    for start in stored_rows(data_dir, "snap_positions"):
        table, lsn = start["table_name"], start["lsn"]
        dump = [
            row | {"op": "r", "lsn": lsn}
            for row in dumped
            if row["table_name"] == table
        ]
        changes = deduplicate_keep_first(
            dump
            + [
                row
                for row in stored_rows(data_dir, LOG_NAMES[table])
                if row["lsn"] > lsn
            ]
        )
        last = {change["id"]: change for change in changes}
        for change in changes:
            fields = (
                ["id"]
                if change["op"] == "d"
                else shop.arrow_schema(ROW_SCHEMAS[table]).names
            )
            held = {
                "topic": topic_name(table),
                "in_replica": last[change["id"]] is change and change["op"] != "d",
            }
            yield held | {name: change[name] for name in [*fields, "lsn", "op"]}


def test_snapshot_then_changes(spark, data_dir, tmp_path):
    found = collect_rows(snapshot_then_changes(spark, data_dir, str(tmp_path)))
    expected = list(expected_snapshot_handover_rows(data_dir))
    assert_same_rows(clear_partition_and_offset(found), expected)
    assert_ordered_per_key(found, "topic", "id")

    archive = spark.read.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "archive"))
    tombstones = (
        archive.filter("msg_value IS NULL")
        .selectExpr("topic", "partition_no", "msg_offset - 1")
        .collect()
    )
    deletes = [
        (row["topic"], row["partition_no"], row["msg_offset"])
        for row in found
        if row["op"] == "d"
    ]
    assert sorted(tombstones) == sorted(deletes)
    for topic in {row["topic"] for row in expected}:
        current = [
            row for row in expected if row["topic"] == topic and row["in_replica"]
        ]
        replica = (
            pq.read_table(tmp_path / "replica" / topic)
            .drop_columns("commit_ts")
            .to_pylist()
        )
        assert_same_rows(
            replica,
            [row | dict.fromkeys(["topic", "op", "in_replica"]) for row in current],
        )


def test_a_rerun_publishes_only_what_the_logs_have_gained(spark, tmp_path):
    tables = shop.generate_edge_case_tables(seed=2)
    out = str(tmp_path / "out")
    early = {
        log: [row for row in tables[log] if row["lsn"] < 2200]
        for log in LOG_NAMES.values()
    }
    snapshot_then_changes(
        spark, shop.write_data_dir(tmp_path / "early", tables | early), out
    )
    data_dir = shop.write_data_dir(tmp_path / "all", tables)
    found = collect_rows(snapshot_then_changes(spark, data_dir, out))
    assert_same_rows(
        clear_partition_and_offset(found), expected_snapshot_handover_rows(data_dir)
    )
    assert_ordered_per_key(found, "topic", "id")


def test_a_composite_text_key_is_published_and_inspected_whole(
    spark, data_dir, tmp_path
):
    def message(key, **content):
        parts = b"".join(write_long(len(part.encode())) + part.encode() for part in key)
        return {
            "key_name": key[0],
            "key_email": key[1],
            "key_hex": parts.hex(),
            **content,
        }

    keys, expected = {}, []
    for row in deduplicate_keep_first(stored_rows(data_dir, "customer_log")):
        old = keys.get(row["id"])
        new = (row["name"], row["email"])
        keys[row["id"]] = new = None if None in new or row["op"] == "d" else new
        if old and old != new:
            expected += [message(old, op="d", lsn=row["lsn"]), message(old)]
        if new:
            op = "u" if old == new else "r" if row["op"] == "r" else "c"
            expected.append(message(new, op=op, lsn=row["lsn"], after_id=row["id"]))
    found = collect_rows(publish_composite_keys(spark, data_dir, str(tmp_path)))
    assert_same_rows(clear_partition_and_offset(found), expected)
    assert_ordered_per_key(found, "key_hex")

    archive = spark.read.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "archive"))
    shown = inspect_changes(
        archive,
        open_registry(spark, str(tmp_path / "registry"), [CUSTOMERS_TOPIC]),
        [CUSTOMERS_TOPIC],
    )
    whole_keys = [
        {"name": row["key_name"], "email": row["key_email"]} for row in expected
    ]
    assert_same_rows(
        [json.loads(row["key_json"]) for row in collect_rows(shown)], whole_keys
    )
