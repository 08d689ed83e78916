"""Test schema evolution with synthetic messages: archive upgrades and column type changes."""

import json
from datetime import UTC, datetime
from decimal import Decimal

from rowtide.model import MESSAGE_SCHEMA, TOPICS
from rowtide.operators.topics import inspect_changes
from rowtide.plans.topics.upkeep import upgrade_message_archive
from rowtide.sources.lake import Lake
from rowtide.sources.messages import dataset_archive
from rowtide.sources.registry import read_registry
from rowtide.streaming.quarantine import ingest_with_quarantine, read_quarantine
from tests.support import shop
from tests.support.messages import all_decoded, load_frame_codec, position
from tests.support.plain_avro import FrameCodec
from tests.support.tables import assert_same_rows, collect_rows

CUSTOMERS, PRODUCTS, ORDERS = TOPICS
DECIMAL_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}


def version(topic, number, schema):
    ids = {"schema_id": 10 * TOPICS.index(topic) + number, "version_no": number}
    return {**ids, "subject": f"{topic}-value", "schema_json": json.dumps(schema)}


def build_message(writer_version, record):
    value = FrameCodec([writer_version]).write(writer_version["subject"], record)
    metadata = {
        "partition_no": 0,
        "msg_offset": writer_version["version_no"],
        "msg_ts": datetime.now(UTC),
        "ts_type": 0,
    }
    return {
        "topic": writer_version["subject"].removesuffix("-value"),
        "msg_value": value,
        **metadata,
    }


def test_upgrade_rewrites_only_valid_values_with_older_schemas(
    spark, data_dir, tmp_path
):
    frame_codec = load_frame_codec(data_dir)
    expected = []
    expected_archive = []
    for message in all_decoded(data_dir):
        subject = f"{message['topic']}-value"
        value = message["msg_value"]
        from_version = None
        if (
            message["value"]
            and (writer_schema_id := int.from_bytes(value[1:5], signed=True))
            != frame_codec.ids(subject)[-1]
        ):
            value = frame_codec.write(subject, message["value"])
            from_version = frame_codec.ids(subject).index(writer_schema_id) + 1
        value_hex = None if value is None else value.hex()
        expected.append(
            {
                **position(message, "topic"),
                "from_version": from_version,
                "value_hex": value_hex,
            }
        )
        expected_archive.append(
            {
                **position(message, "topic", "msg_key", "msg_ts", "ts_type"),
                "msg_value": value,
            }
        )

    output_dir = str(tmp_path / "topic_messages.parquet")
    assert_same_rows(upgrade_message_archive(spark, data_dir, output_dir), expected)
    assert_same_rows(
        spark.read.schema(MESSAGE_SCHEMA).parquet(output_dir), expected_archive
    )
    shop.write_table(
        tmp_path / "schema_versions.parquet", "schema_versions", frame_codec.versions
    )
    assert_same_rows(
        upgrade_message_archive(spark, str(tmp_path)),
        [row | {"from_version": None} for row in expected],
    )


def test_upgrade_applies_defaults_to_new_nested_fields(spark, tmp_path):
    def build_schema(*added_fields):
        item_schema = shop.record("Item", {"n": "int"})
        item_schema["fields"] += [
            {"name": name, "type": avro_type, "default": default}
            for name, avro_type, default in added_fields
        ]
        return shop.record(
            "Envelope",
            {
                "after": ["null", item_schema],
                "more": {"type": "array", "items": "Item"},
            },
        )

    added_fields = [
        ("text", ["string", "null"], "é"),
        ("price", DECIMAL_TYPE, "ÿ"),
        ("count", "long", 7),
        ("on", "boolean", True),
    ]
    versions = [
        version(ORDERS, 1, build_schema()),
        version(ORDERS, 2, build_schema(*added_fields)),
    ]
    message = build_message(versions[0], {"after": {"n": 1}, "more": [{"n": 2}]})
    data_dir = shop.write_data_dir(
        tmp_path, {"schema_versions": versions, "topic_messages": [message]}
    )
    defaults = {"text": "é", "price": Decimal("-0.01"), "count": 7, "on": True}
    expected = build_message(
        versions[1], {"after": {"n": 1, **defaults}, "more": [{"n": 2, **defaults}]}
    )
    assert (
        upgrade_message_archive(spark, data_dir).first().value_hex
        == expected["msg_value"].hex()
    )


def test_type_change_widens_column_or_quarantines_only_incompatible_version(
    spark, tmp_path
):
    steps = [
        (ORDERS, "int", 3),
        (ORDERS, DECIMAL_TYPE, Decimal("1.50")),
        (ORDERS, "string", "many"),
        (PRODUCTS, "int", 9),
    ]
    lake = Lake(str(tmp_path / "lake"))
    archive = dataset_archive(str(tmp_path))
    versions = []
    for version_no, (topic, avro_type, quantity) in enumerate(steps, start=1):
        versions.append(
            version(topic, version_no, shop.envelope_schema({"quantity": avro_type}))
        )
        message = build_message(
            versions[-1],
            shop.envelope("c", after={"id": version_no, "quantity": quantity}),
        )
        shop.write_table(
            tmp_path / "topic_messages.parquet" / f"{version_no}.parquet",
            "topic_messages",
            [message],
        )
        if version_no in (1, 4):
            shop.write_table(
                tmp_path / "schema_versions.parquet", "schema_versions", versions
            )
            registry = read_registry(spark, str(tmp_path))
            tables = ingest_with_quarantine(
                spark, archive, registry, lake, [ORDERS, PRODUCTS]
            )

    assert sorted(tables[ORDERS].select("id", "quantity").collect()) == [
        (1, Decimal("3.00")),
        (2, Decimal("1.50")),
    ]
    assert tables[PRODUCTS].select("id", "quantity").collect() == [(4, 9)]
    assert read_quarantine(spark, lake, ORDERS).select(
        "msg_offset", "reason"
    ).collect() == [(3, "clash")]
    inspected_rows = collect_rows(
        inspect_changes(archive.read(spark, TOPICS), registry, TOPICS).orderBy(
            "msg_offset"
        )
    )
    assert [
        json.loads(row["envelope_json"])["after"]["quantity"] for row in inspected_rows
    ] == [3, 1.5, "many", 9]
