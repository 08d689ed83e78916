"""Tests for the schema registry, Kafka options and database snapshot. All hosts and credentials are fictitious."""

import io
import json
import uuid
from unittest.mock import MagicMock
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from rowtide.model import MESSAGE_SCHEMA, TOPICS
from rowtide.operators.decoding import group_compatible_topics
from rowtide.operators.shapes import empty_table
from rowtide.operators.topics import inspect_changes
from rowtide.plans.ingestion import landing, publishing, restarts
from rowtide.plans.source.loading import load_source_tables
from rowtide.plans.topics import inspection
from rowtide.session import storage_settings
from rowtide.sources import registry
from rowtide.sources.lake import Lake
from rowtide.sources.messages import (
    Archive,
    Broker,
    dataset_archive,
    rename_broker_columns,
    open_source,
)
from rowtide.streaming.ingest import caught_up, ingest_continuously
from tests.support import shop
from tests.support.plain_avro import FrameCodec
from tests.support.tables import assert_same_rows, collect_rows, stored_rows

CUSTOMERS, PRODUCTS, ORDERS = TOPICS


def make_fake_urlopen(responses, error_status):
    def urlopen(url, timeout):
        if url not in responses:
            raise HTTPError(url, error_status, "made up", {}, None)
        return io.BytesIO(json.dumps(responses[url]).encode())

    return urlopen


def test_registry_client_fetches_all_versions_and_ignores_only_unknown_subjects(
    spark, monkeypatch
):
    endpoint = "http://registry.example/subjects/a-value/versions"
    schema = json.dumps(shop.record("A", {}))
    responses = {
        endpoint: [1, 3],
        f"{endpoint}/1": {"id": 9, "schema": schema},
        f"{endpoint}/3": {"id": 4, "schema": schema},
    }
    monkeypatch.setattr(registry, "urlopen", make_fake_urlopen(responses, 404))
    schema_registry = registry.open_registry(
        spark, "http://registry.example/", ["a", "b"]
    )
    assert (
        list(schema_registry.schemas("a-value")),
        schema_registry.latest("a-value").schema_id,
    ) == ([9, 4], 4)
    assert schema_registry.bound_topics(["a", "b"]) == ["a"]

    monkeypatch.setattr(registry, "urlopen", make_fake_urlopen(responses, 503))
    with pytest.raises(HTTPError):
        registry.open_registry(spark, "http://registry.example", ["a"])


def test_kafka_stream_reads_backlog_in_bounded_batches(spark):
    mock_spark = MagicMock()
    open_source("kafka://broker.example:9092").stream(mock_spark, [ORDERS])
    expected = {
        "maxOffsetsPerTrigger": str(Broker.batch_messages),
        "startingOffsets": "earliest",
    }
    assert mock_spark.readStream.load.call_args.kwargs.items() >= expected.items()


def test_storage_settings_configure_delta_and_s3a():
    assert storage_settings("parquet") == {}
    assert storage_settings("delta", "http://store.example:9000") == {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def test_delta_append_sets_idempotent_transaction_options(
    spark, odd_dir, tmp_path, monkeypatch
):
    mock_save = MagicMock()
    lake = Lake(str(tmp_path), "delta")
    schemas = registry.read_registry(spark, odd_dir)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    ingest_continuously(
        spark,
        dataset_archive(odd_dir),
        lambda _: schemas,
        lake,
        [ORDERS],
        "0 seconds",
        caught_up,
    )
    txn_options = {"txnAppId": lake.checkpoint(ORDERS), "txnVersion": 0}
    mock_save.assert_called_once_with(
        lake.table(ORDERS), "delta", "append", mergeSchema=True, **txn_options
    )


def test_topic_without_schema_is_skipped_with_warning(spark, tmp_path, caplog):
    tables = shop.generate_edge_case_tables(seed=2)
    tables["schema_versions"] = [
        row
        for row in tables["schema_versions"]
        if row["subject"] != f"{PRODUCTS}-value"
    ]
    data_dir = shop.write_data_dir(tmp_path, tables)
    for job in (
        landing.ingest_all_tables,
        publishing.publish_initial_snapshot,
        publishing.publish_change_log,
    ):
        caplog.clear()
        assert {
            row.topic for row in job(spark, data_dir).select("topic").collect()
        } == {CUSTOMERS, ORDERS}
        assert PRODUCTS in caplog.text
    assert inspection.decode_with_latest_schema(spark, data_dir).isEmpty()
    assert publishing.replicate_products_end_to_end(spark, data_dir).isEmpty()
    runs = collect_rows(restarts.ingest_resume_after_stop(spark, data_dir))
    assert [row["landed_rows"] for row in runs if row["topic"] == PRODUCTS] == [0, 0, 0]


def test_invalid_schema_marks_messages_malformed_without_failing(spark, tmp_path):
    tables = shop.generate_edge_case_tables(seed=2)
    for version in tables["schema_versions"]:
        if version["subject"].startswith(PRODUCTS):
            version["schema_json"] = "{ cut off"
    data_dir = shop.write_data_dir(tmp_path, tables)
    inspected_df = inspection.inspect_change_messages(spark, data_dir).filter(
        f"topic = '{PRODUCTS}'"
    )
    assert {row.value_error for row in inspected_df.collect()} == {
        None,
        "short",
        "magic",
        "schema",
    }
    assert {
        row.malformed
        for row in inspection.decode_with_latest_schema(spark, data_dir).collect()
    } == {True}
    ingested_df = landing.ingest_all_tables(spark, data_dir).filter(
        f"topic = '{PRODUCTS}'"
    )
    assert [row.id for row in ingested_df.collect()] == [None] * inspected_df.filter(
        "value_error IS NOT NULL"
    ).count()


def test_topics_with_conflicting_field_types_are_decoded_separately(spark):
    field_types = {"a": "int", "b": "int", "c": "string"}
    values = {"a": 1, "b": 2, "c": "three"}
    versions = [
        registry.SchemaVersion(
            f"{topic}-value",
            1,
            schema_id,
            json.dumps(shop.envelope_schema({"size": field_type})),
        )
        for schema_id, (topic, field_type) in enumerate(field_types.items())
    ]
    schema_registry = registry.Registry.of(versions)
    codec = FrameCodec(map(vars, versions))
    changes = {
        topic: shop.envelope("c", after={"id": 1, "size": size})
        for topic, size in values.items()
    }
    rows = [
        {"topic": topic, "msg_value": codec.write(f"{topic}-value", change)}
        for topic, change in changes.items()
    ]
    messages_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, shop.arrow_schema(MESSAGE_SCHEMA))
    )

    assert group_compatible_topics(schema_registry, list(field_types)) == [
        ["a", "b"],
        ["c"],
    ]
    inspected_rows = inspect_changes(
        messages_df, schema_registry, list(field_types)
    ).collect()
    assert {
        row.topic: json.loads(row.envelope_json)["after"]["size"]
        for row in inspected_rows
    } == values


def test_kafka_reader_options_and_message_schema(spark):
    broker = open_source(
        "kafka://one.example:9092,two.example:9092", {"maxOffsetsPerTrigger": "1000"}
    )
    assert broker.reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert open_source("s3a://bucket/archive") == Archive("s3a://bucket/archive")
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_schema += ", timestampType int"
    assert (
        rename_broker_columns(empty_table(spark, kafka_schema)).dtypes
        == empty_table(spark, MESSAGE_SCHEMA).dtypes
    )


def test_kafka_min_partitions_matches_default_parallelism(spark):
    mock_spark = MagicMock(**{"sparkContext.defaultParallelism": 4000})
    open_source("kafka://one.example:9092").stream(mock_spark, ["a"])
    assert (
        mock_spark.readStream.load.call_args.kwargs.items()
        >= {"format": "kafka", "minPartitions": "4000"}.items()
    )


def test_load_creates_missing_tables_and_preserves_existing_rows(
    spark, odd_dir, tmp_path
):
    for name in ("pending_inserts", "db_products"):
        shop.write_table(tmp_path / f"{name}.parquet", name, stored_rows(odd_dir, name))
    outcomes = collect_rows(
        load_source_tables(spark, str(tmp_path), str(tmp_path / "out")).filter(
            "outcome = 'inserted'"
        )
    )
    pending_by_seq = {
        row["seq"]: row for row in stored_rows(odd_dir, "pending_inserts")
    }
    for table, existing in {
        "customers": [],
        "products": stored_rows(odd_dir, "db_products"),
        "orders": [],
    }.items():
        output_df = spark.read.parquet(str(tmp_path / "out" / table))
        accepted = [row for row in outcomes if row["table_name"] == table]
        inserted = [
            {**pending_by_seq[row["seq"]], **row, "id": row["new_id"]}
            for row in accepted
        ]
        assert (
            min(row["id"] for row in inserted)
            == max((row["id"] for row in existing), default=0) + 1
        )
        assert_same_rows(
            output_df,
            [
                {name: row[name] for name in output_df.columns}
                for row in existing + inserted
            ],
        )


@pytest.fixture
def url(spark):
    """Return a JDBC URL for an in-memory database using Spark's bundled Derby; no server is required."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex}"
