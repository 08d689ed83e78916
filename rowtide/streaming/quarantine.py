"""Ingestion that quarantines invalid messages and replays them once their schema is registered.

Each batch is decoded once and written to two tables under its batch ID, so retrying a batch
after a failure creates no duplicates in either.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions import frames
from rowtide.model import MESSAGE_SCHEMA, POSITION_COLUMNS
from rowtide.operators.decoding import (
    select_after_image,
    decode_by_schema_id,
    drop_tombstones,
    with_ingestion_timestamp,
)
from rowtide.operators.shapes import conform_to_schema
from rowtide.sources import folders, tables
from rowtide.sources.lake import Lake, claim_table, record_schema, scan_lake
from rowtide.sources.messages import Archive, MessageSource
from rowtide.sources.registry import Registry, value_subject
from rowtide.streaming.runner import Streams, cached, for_each_batch

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"


def read_quarantine(spark: SparkSession, lake: Lake, topic: str) -> DataFrame:
    """Read a topic's quarantined messages, each unmodified and with the ``reason`` it was rejected."""
    return tables.read_parquet(spark, lake.quarantine(topic), QUARANTINE_SCHEMA)


def ingest_with_quarantine(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topics: Sequence[str],
    tags: Mapping[str, Column] | None = None,
    interval: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest the non-empty after images of ``topics`` with their position and any ``tags``, and return the tables.

    Invalid messages go to each topic's quarantine table, as do all messages of a topic without a schema and those
    whose schema version has types incompatible with earlier versions. New versions can add columns and widen types
    without rewriting existing rows.
    """

    def to_after_images(changes: DataFrame) -> DataFrame:
        return with_ingestion_timestamp(
            select_after_image(changes, POSITION_COLUMNS, keep_empty=False)
        ).withColumns(dict(tags or {}))

    def start_query(topic: str) -> StreamingQuery:
        def write_batch(rows: DataFrame, batch_id: int) -> None:
            tables.append_once(rows, lake.table(topic), batch_id)

        changes = decoded_stream(spark, source, registry, lake, topic, ["after"])
        record_schema(spark, lake, topic, to_after_images(changes).schema)
        return write_with_quarantine(
            changes, lake, topic, to_after_images, write_batch, interval
        )

    for topic in topics:
        claim_table(spark, lake, topic, "ingestion with quarantine")
    with Streams() as streams:
        for topic in topics:
            streams.add(topic, start_query(topic))
        streams.wait()
    return {topic: scan_lake(spark, lake, topic) for topic in topics}


def decoded_stream(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topic: str,
    fields: Sequence[str],
) -> DataFrame:
    """Stream a topic's decoded values, including quarantined messages whose schema is now registered."""
    replay_quarantined_messages(spark, registry, lake, topic)
    messages = source.stream(spark, [topic]).unionByName(
        Archive(lake.replay(topic)).stream(spark, [topic])
    )
    return decode_by_schema_id(drop_tombstones(messages), registry, topic, fields)


def replay_quarantined_messages(
    spark: SparkSession, registry: Registry, lake: Lake, topic: str
) -> None:
    """Copy quarantined messages whose missing schema is now registered to the topic's replay directory.

    Messages already there are skipped, so this is idempotent and safe to interrupt.
    """
    folders.make_folder(spark, lake.replay(topic))
    if not (next_batch_id := tables.next_batch(spark, lake.quarantine(topic))):
        return
    tables.finalize_batch(spark, lake.quarantine(topic), next_batch_id - 1)
    has_known_schema = frames.schema_id(F.col("msg_value")).isin(
        *registry.schemas(value_subject(topic))
    )
    replayable = read_quarantine(spark, lake, topic).filter(
        (F.col("reason") == frames.UNKNOWN_SCHEMA) & has_known_schema
    )
    pending = replayable.drop("reason").join(
        Archive(lake.replay(topic)).read(spark, [topic]), list(POSITION_COLUMNS), "anti"
    )
    if not pending.isEmpty():
        folders.write_parquet(pending, lake.replay(topic), mode="append")


def write_with_quarantine(
    changes: DataFrame,
    lake: Lake,
    topic: str,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Quarantine a decoded stream's invalid messages and pass the rest through ``transform`` to ``write_batch``."""
    spark = changes.sparkSession
    quarantine_path = lake.quarantine(topic)
    is_invalid = F.isnotnull("value_error")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid, is_retry = batch.filter(~is_invalid), tables.has_batch(
                spark, quarantine_path, batch_id
            )
            invalid = conform_to_schema(
                batch.filter(is_invalid).withColumnRenamed("value_error", "reason"),
                QUARANTINE_SCHEMA,
            )
            tables.append_once(invalid.hint("rebalance"), quarantine_path, batch_id)
            if is_retry:
                # The first attempt may have had fewer schemas. Skip the messages it quarantined; they will be replayed.
                quarantined = tables.read_batch(
                    spark, quarantine_path, QUARANTINE_SCHEMA, batch_id
                )
                valid = valid.join(quarantined, list(POSITION_COLUMNS), "anti")
            write_batch(transform(valid), batch_id)

    # Only invalid messages still need their raw bytes; dropping the rest halves the cached data.
    pruned = changes.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")}
    )
    return for_each_batch(pruned, process_batch, lake.checkpoint(topic), interval)
