"""Ingest change messages into the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.frames import lower_hex
from rowtide.functions.times import instant
from rowtide.model import (
    UNIFIED_ROW_SCHEMA,
    POSITION_COLUMNS,
    ROW_SCHEMAS,
    TOPICS,
    topic_name,
)
from rowtide.operators.decoding import (
    select_after_image,
    change_feed,
    decode_by_schema_id,
    drop_tombstones,
    landed_rows,
    decode_rows_with_offsets,
)
from rowtide.operators.partitions import seek_to_timestamp
from rowtide.operators.shapes import conform_to_schema, union_with_schema
from rowtide.sources.dataset import table_path
from rowtide.sources.folders import escape_glob, exists, new_folder
from rowtide.sources.lake import Lake, has_table, scan_lake
from rowtide.sources.messages import dataset_archive, open_source
from rowtide.sources.registry import Registry, open_registry, read_registry
from rowtide.streaming import quarantine
from rowtide.streaming.ingest import (
    backfill_for_stream,
    backfill_table,
    caught_up,
    ingest_continuously,
    ingest_tables,
)
from rowtide.streaming.progress import ProgressLog, with_archive_backlog
from rowtide.streaming.replica import replicate_topics

REPLAY_START = instant("2025-10-09 12:00")
HANDOVER_AT = instant("2025-10-13")
REVIEW_COLUMNS = "id bigint, product_id bigint, stars bigint, remark string, lang string, tip decimal(10,2)"

_ORDERS_TOPIC = topic_name("orders")
_POSITION_SCHEMA = "partition_no int, msg_offset bigint"
_LANDED_SCHEMA = f"{UNIFIED_ROW_SCHEMA}, ingestion_ts timestamp"


def _union_by_topic(
    spark: SparkSession, tables: Mapping[str, DataFrame], schema: str
) -> DataFrame:
    topic_dfs = [df.withColumn("topic", F.lit(topic)) for topic, df in tables.items()]
    return union_with_schema(spark, topic_dfs, f"topic string, {schema}")


def ingest_all_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest customer, product and order change messages into the lake, with one stream and table per topic.

    Each message with a value is written once, as its after image plus the processing time ``ingestion_ts``.
    Deletes and malformed values have no after image and produce a row of nulls; tombstones are dropped. Returns
    the union of the three tables, with a ``topic`` column.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    tables = ingest_tables(
        spark, dataset_archive(data_dir), read_registry(spark, data_dir), lake, TOPICS
    )
    return _union_by_topic(spark, tables, _LANDED_SCHEMA)


def ingest_added_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table: str = "reviews",
    shown: str = REVIEW_COLUMNS,
) -> DataFrame:
    """Ingest a newly captured ``table`` without any table-specific code.

    The lake table merges the fields of all registered schema versions, using the widest type for each. Fields
    missing from a message's version are null. ``shown`` only selects the columns of the returned DataFrame.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    topics = [topic_name(table)]
    tables = ingest_tables(
        spark, dataset_archive(data_dir), read_registry(spark, data_dir), lake, topics
    )
    return union_with_schema(spark, tables.values(), f"{shown}, ingestion_ts timestamp")


def ingest_change_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest orders as a change feed, from which their history and current state can be rebuilt.

    Each valid message produces a row with its partition, offset, ``op``, ``lsn``, transaction id and timestamps.
    Unlike in the regular lake table, deletes retain their id.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    registry = read_registry(spark, data_dir)
    tables = ingest_tables(
        spark,
        dataset_archive(data_dir),
        registry,
        lake,
        [_ORDERS_TOPIC],
        shape=change_feed,
    )
    metadata_schema = "op string, lsn bigint, tx_id bigint, commit_ts timestamp, captured_ts timestamp"
    return union_with_schema(
        spark,
        tables.values(),
        f"{_POSITION_SCHEMA}, {metadata_schema}, {ROW_SCHEMAS['orders']}",
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest only non-null after images into the lake, and quarantine malformed messages for inspection.

    Returns each message's ``destination``: ``lake`` with the row's id, or ``quarantine`` with the
    ``reason`` and the hex-encoded value. Deletes and tombstones are written to neither.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    registry = read_registry(spark, data_dir)
    tables = quarantine.ingest_with_quarantine(
        spark, dataset_archive(data_dir), registry, lake, TOPICS
    )

    def get_destinations(topic: str) -> DataFrame:
        ingested = tables[topic].select(
            *POSITION_COLUMNS, F.lit("lake").alias("destination"), "id"
        )
        quarantined = quarantine.read_quarantine(spark, lake, topic)
        return ingested.unionByName(
            quarantined.select(
                *POSITION_COLUMNS,
                F.lit("quarantine").alias("destination"),
                "reason",
                lower_hex("msg_value").alias("value_hex"),
            ),
            allowMissingColumns=True,
        )

    schema = f"{_POSITION_SCHEMA}, destination string, id bigint, reason string, value_hex string"
    return _union_by_topic(
        spark, {topic: get_destinations(topic) for topic in tables}, schema
    )


def ingest_live_broker(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    source: str | None = None,
    registry: str | None = None,
    lake_format: str = "parquet",
) -> DataFrame:
    """Run the continuous ingestion service until it has caught up, and return the ingested rows.

    ``source`` accepts a ``kafka://`` address and ``registry`` a schema registry URL; they default to the data
    directory's archive and registry export. ``rowtide ingest --mode continuous`` runs the same service indefinitely.
    """
    lake = Lake(out or new_folder(spark, "lake"), lake_format)
    message_source = open_source(source or table_path(data_dir, "topic_messages"))

    def load_registry(topics: Sequence[str]) -> Registry:
        return open_registry(
            spark, registry or table_path(data_dir, "schema_versions"), topics
        )

    ingest_continuously(
        spark, message_source, load_registry, lake, TOPICS, "0 seconds", until=caught_up
    )
    tables = {
        topic: scan_lake(spark, lake, topic)
        for topic in TOPICS
        if has_table(spark, lake, topic)
    }
    return _union_by_topic(spark, tables, _LANDED_SCHEMA)


def ingest_progress_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the three tables and log per-batch metrics for monitoring throughput and backlog.

    Returns one row per topic and batch. ``backlog_rows`` is the number of messages still unread at the end of the
    batch.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    archive = dataset_archive(data_dir)
    progress = ProgressLog(spark, lake.progress())
    ingest_tables(
        spark, archive, read_registry(spark, data_dir), lake, TOPICS, progress=progress
    )
    return with_archive_backlog(progress.read(), archive.read(spark, TOPICS))


def replica_from_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the current state of the three source tables into the lake from their raw messages.

    Each row uses its change with the highest ``lsn``, regardless of arrival order, with ties broken by lowest
    partition and offset. If that change has no after image, the row is deleted. Malformed messages are quarantined.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    tables = replicate_topics(
        spark, dataset_archive(data_dir), read_registry(spark, data_dir), lake, TOPICS
    )
    return _union_by_topic(spark, tables, f"{UNIFIED_ROW_SCHEMA}, lsn bigint")


def backfill_orders_lake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Rebuild the orders lake table from the message archive in a single idempotent batch.

    Produces the same rows as streaming ingestion. A rerun replaces the table atomically. ``clock`` supplies
    ``ingestion_ts`` and defaults to the message timestamp, which makes the output deterministic.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    decode = partial(landed_rows, clock=F.col("msg_ts") if clock is None else clock)
    df = backfill_table(
        spark,
        dataset_archive(data_dir),
        read_registry(spark, data_dir),
        lake,
        _ORDERS_TOPIC,
        decode,
    )
    return conform_to_schema(df, f"{ROW_SCHEMAS['orders']}, ingestion_ts timestamp")


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    hand_over_at: datetime = HANDOVER_AT,
) -> DataFrame:
    """Backfill the three lake tables in batch, then stream into the same tables from where the backfill ended.

    The backfill reads each partition up to its last message sent before ``hand_over_at``. It runs twice to show
    that it is idempotent until a stream has started. Each message with a value produces one row, with its partition,
    offset and ingestion mode (``landed_by``). Returns the tables read back as plain Parquet.
    """
    lake = Lake(out or new_folder(spark, "lake"))
    archive = dataset_archive(data_dir)
    registry = read_registry(spark, data_dir)

    def decode_backfill(
        messages: DataFrame, schema_registry: Registry, topic: str
    ) -> DataFrame:
        return decode_rows_with_offsets(messages, schema_registry, topic).withColumn(
            "landed_by", F.lit("backfill")
        )

    def decode_stream(
        messages: DataFrame, schema_registry: Registry, topic: str
    ) -> DataFrame:
        return decode_rows_with_offsets(messages, schema_registry, topic).withColumn(
            "landed_by", F.lit("stream")
        )

    topics = registry.bound_topics(TOPICS)
    new_topics = [
        topic for topic in topics if not exists(spark, lake.checkpoint(topic))
    ]
    for _ in range(2):
        backfill_for_stream(
            spark,
            archive,
            registry,
            lake,
            new_topics,
            decode_backfill,
            F.col("msg_ts") < hand_over_at,
        )
    ingest_continuously(
        spark,
        archive,
        lambda _: registry,
        lake,
        topics,
        "0 seconds",
        caught_up,
        shape=decode_stream,
    )
    tables = {
        topic: spark.read.parquet(escape_glob(lake.table(topic))) for topic in topics
    }
    return _union_by_topic(
        spark,
        tables,
        f"{_POSITION_SCHEMA}, {UNIFIED_ROW_SCHEMA}, landed_by string, ingestion_ts timestamp",
    )


def replay_from_timestamp(
    spark: SparkSession, data_dir: str, start: datetime = REPLAY_START
) -> DataFrame:
    """Replay and decode the orders topic from ``start``, for example after a consumer failure.

    Each partition is read from ``start_offset``, its first message sent at or after ``start``. From there, each
    message with a value produces a row, whose data columns are null for a delete or a malformed value.
    """
    replayed = seek_to_timestamp(
        dataset_archive(data_dir).read(spark, [_ORDERS_TOPIC]), start
    )
    changes = decode_by_schema_id(
        drop_tombstones(replayed),
        read_registry(spark, data_dir),
        _ORDERS_TOPIC,
        ["after"],
    )
    after_images = select_after_image(changes, [*POSITION_COLUMNS, "start_offset"])
    return conform_to_schema(
        after_images,
        f"{_POSITION_SCHEMA}, start_offset bigint, {ROW_SCHEMAS['orders']}",
    )
