"""Current-state replicas of source tables, maintained from change streams.

A batch is merged without reading the stored table: it is deduplicated by key and appended. Versions are resolved by
log position on read, so stale and duplicate changes are ignored, and deletes are retained as tombstones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.model import POSITION_COLUMNS
from rowtide.operators.changelog import is_delete, recency
from rowtide.operators.decoding import after_fields, changed_id
from rowtide.operators.shapes import reverse_order
from rowtide.sources.lake import Lake
from rowtide.sources.messages import MessageSource
from rowtide.sources.registry import Registry
from rowtide.streaming.keyed import KeyedTable
from rowtide.streaming.quarantine import decoded_stream, write_with_quarantine
from rowtide.streaming.runner import MaintainedTable, Streams, for_each_batch


def state_table(
    spark: SparkSession, path: str, log_schema: StructType, bucket: Column | None = None
) -> KeyedTable:
    """Open a current-state table into which a change log is merged."""
    return KeyedTable(
        spark,
        path,
        log_schema,
        ["id"],
        precedence=recency(),
        live=~is_delete(),
        bucket=bucket,
    )


def maintain_state(
    log: DataFrame, base_path: str, interval: str | None = None
) -> MaintainedTable:
    """Maintain a current-state table from a streaming change log."""
    table = state_table(log.sparkSession, f"{base_path}/state", log.schema)
    return MaintainedTable(
        for_each_batch(log, table.merge, f"{base_path}/checkpoint", interval),
        table.read,
    )


def replicate_topics(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topics: Sequence[str],
    interval: str | None = None,
) -> dict[str, DataFrame]:
    """Replicate each topic's table from its raw messages, and return the replicas with each row's ``lsn``.

    Invalid messages are quarantined, and those that only lacked a schema are replayed once it is registered.
    Replicas have separate checkpoints and quarantine tables, so any other ingestion mode can share the lake.
    """
    precedence = F.struct(
        "lsn", *[reverse_order(name).alias(name) for name in POSITION_COLUMNS]
    )
    tables, replica_lake = {}, lake.replication()
    with Streams() as streams:
        for topic in topics:
            changes = decoded_stream(
                spark,
                source,
                registry,
                replica_lake,
                topic,
                ["before.id", "after", "source.lsn"],
            )
            schema = _row_changes(changes).schema
            tables[topic] = KeyedTable(
                spark,
                lake.replica(topic),
                schema,
                ["id"],
                precedence,
                F.col("has_image"),
            )
            streams.add(
                topic,
                write_with_quarantine(
                    changes,
                    replica_lake,
                    topic,
                    _row_changes,
                    tables[topic].merge,
                    interval,
                ),
            )
        streams.wait()
    return {
        topic: table.read().drop("has_image", *POSITION_COLUMNS)
        for topic, table in tables.items()
    }


def _row_changes(changes: DataFrame) -> DataFrame:
    has_image = F.isnotnull("envelope.after").alias("has_image")
    rows = changes.select(
        changed_id().alias("id"),
        *after_fields(changes),
        "envelope.source.lsn",
        has_image,
        *POSITION_COLUMNS,
    )
    return rows.filter(F.isnotnull("id"))
