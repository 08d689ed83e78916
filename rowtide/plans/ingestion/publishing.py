"""Publish database rows and changes as framed messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.frames import lower_hex, payload
from rowtide.functions.times import instant
from rowtide.model import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    ROW_SCHEMAS,
    TABLES,
    topic_name,
)
from rowtide.operators.capture import TOPIC_PARTITIONS, Publisher, rekey_log
from rowtide.operators.changelog import is_delete, row_fields
from rowtide.operators.decoding import change_feed, decode_by_schema_id, decode_key
from rowtide.operators.handover import Dump, publish_from_dumps
from rowtide.operators.shapes import (
    as_struct_type,
    top_row_per_key,
    conform_to_schema,
    union_with_schema,
)
from rowtide.operators.skew import skew_join
from rowtide.sources.dataset import LOG_NAMES, read_dumps, read_table
from rowtide.sources.folders import materialize, new_folder
from rowtide.sources.lake import Lake
from rowtide.sources.messages import Archive
from rowtide.sources.registry import Registry, read_registry
from rowtide.sources.tables import replace_table
from rowtide.streaming.ingest import ingest_tables

SNAPSHOT_TIME = instant("2025-11-26")


def _hex_encode_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    key = lower_hex("msg_key").alias("key_hex")
    value = lower_hex("msg_value").alias("value_hex")
    return messages.select("topic", *extra_columns, key, value)


def publish_initial_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    taken_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Bootstrap the three topics from the table dumps, so that consumers also receive rows that never change.

    Each row is written to a message archive as a snapshot envelope timestamped ``taken_at``, using the latest
    schemas. Returns each message's hex-encoded key and value.
    """
    messages = Publisher(read_registry(spark, data_dir)).snapshot_messages(
        read_dumps(spark, data_dir), taken_at
    )
    return _hex_encode_messages(
        Archive(out or new_folder(spark, "snapshot")).create(messages), "id"
    )


def publish_change_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish the three change logs to a message archive in the same format as the connector's topics.

    Each log row produces a message, and a delete also produces a tombstone at the next offset. Returns each
    message's hex-encoded key and value, with the ``seq`` of its source row.
    """
    logs = {
        table: read_table(spark, data_dir, log_name)
        for table, log_name in LOG_NAMES.items()
    }
    messages = Publisher(
        read_registry(spark, data_dir), partitions=partitions
    ).change_messages(logs)
    return _hex_encode_messages(
        Archive(out or new_folder(spark, "changes")).create(messages),
        "seq",
        "tombstone",
    )


def replicate_products_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and ingest the product changes as an end-to-end check of the pipeline.

    Returns the lake table: one row per log row, with the logged values, or nulls for a delete.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    archive = Archive(f"{lake.root}/archive")
    registry = read_registry(spark, data_dir)
    logs = {"products": read_table(spark, data_dir, "product_log")}
    archive.create(Publisher(registry).change_messages(logs))
    tables = ingest_tables(spark, archive, registry, lake, [topic_name("products")])
    return union_with_schema(
        spark, tables.values(), f"{ROW_SCHEMAS['products']}, ingestion_ts timestamp"
    )


def snapshot_then_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bootstrap each topic from a snapshot taken at a known LSN, then publish the changes after that LSN.

    Both phases write to one archive, which is used to build a replica of each table. A rerun publishes only what is
    missing from the archive. Returns the archived changes; ``in_replica`` flags those present in the replica.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    archive = Archive(f"{lake.root}/archive")
    publisher = Publisher(read_registry(spark, data_dir))
    snapshots = read_table(spark, data_dir, "snap_rows")
    positions = read_table(spark, data_dir, "snap_positions").filter(
        F.col("table_name").isin(*TABLES)
    )
    dumps = {}
    for table, lsn, taken_at in zip(*positions.toArrow().to_pydict().values()):
        rows = snapshots.filter(F.col("table_name") == table).select(
            "seq", *as_struct_type(ROW_SCHEMAS[table]).names
        )
        dumps[table] = Dump(
            rows, lsn, taken_at, read_table(spark, data_dir, LOG_NAMES[table])
        )

    topic_dfs = []
    for topic in publish_from_dumps(spark, publisher, dumps, archive):
        changes = materialize(
            change_feed(archive.read(spark, [topic]), publisher.registry, topic)
        )
        current = top_row_per_key(changes, ["id"], F.col("lsn")).filter(~is_delete())
        replica = replace_table(
            current.drop("op", "tx_id", "captured_ts", *POSITION_COLUMNS),
            lake.replica(topic),
        )
        joined = skew_join(
            changes, replica.select("id", F.col("lsn").alias("replica_lsn")), ["id"]
        )
        in_replica = F.col("lsn").eqNullSafe(F.col("replica_lsn"))
        topic_dfs.append(
            joined.withColumns({"topic": F.lit(topic), "in_replica": in_replica})
        )
    fields = "name string, email string, price decimal(10,2), customer_id bigint, product_id bigint, quantity int"
    metadata = "partition_no int, msg_offset bigint, in_replica boolean"
    return union_with_schema(
        spark,
        topic_dfs,
        f"topic string, id bigint, lsn bigint, op string, {fields}, {metadata}",
    )


def publish_composite_keys(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table: str = "customers",
    keys: Sequence[str] = ("name", "email"),
) -> DataFrame:
    """Publish a table's changes keyed by arbitrary columns, with schemas derived from the table.

    A key change emits a delete, a tombstone and an insert, so log compaction removes the old key. Returns the
    decoded archive: each message's key, as ``key_<column>`` and in hex, along with its change details.
    """
    out = out or new_folder(spark, "rekeyed")
    topic = topic_name(table)
    log = read_table(spark, data_dir, LOG_NAMES[table])
    derived_registry = Registry.derived(
        topic, log.select("id", *row_fields(log)).schema, keys
    )
    registry = Registry.from_table(
        replace_table(derived_registry.to_table(spark), f"{out}/registry")
    )
    messages = Publisher(registry).change_messages(
        {table: materialize(rekey_log(log, keys))}, ["lsn", "id"]
    )
    archived = Archive(f"{out}/archive").create(
        conform_to_schema(messages, MESSAGE_SCHEMA)
    )
    return decode_by_schema_id(
        decode_key(archived, registry, topic), registry, topic
    ).select(
        *[F.col("key")[name].alias(f"key_{name}") for name in keys],
        lower_hex(payload(F.col("msg_key"))).alias("key_hex"),
        "envelope.op",
        "envelope.source.lsn",
        F.col("envelope.after.id").alias("after_id"),
        *POSITION_COLUMNS,
    )
