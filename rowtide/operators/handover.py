"""Cutover from a table's snapshot to its change log, without missing or duplicating changes in the topic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import MESSAGE_SCHEMA
from rowtide.operators.capture import Publisher
from rowtide.operators.changelog import deduplicate_changes
from rowtide.operators.decoding import change_feed
from rowtide.operators.shapes import union_with_schema
from rowtide.sources.folders import exists, materialize
from rowtide.sources.messages import Archive

_CHANGE_KEY = ["id", "lsn"]


@dataclass(frozen=True)
class Dump:
    """A table snapshot (``rows``, with their ``seq``) as of ``lsn`` inclusive, and the table's change ``log``."""

    rows: DataFrame
    lsn: int
    taken_at: datetime
    log: DataFrame


def publish_from_dumps(
    spark: SparkSession,
    publisher: Publisher,
    dumps: Mapping[str, Dump],
    archive: Archive,
) -> list[str]:
    """Append each table's snapshot to ``archive``, then its subsequent changes in log order. Return the topics.

    Redeliveries and changes already in the archive are dropped. This makes the operation idempotent: it is safe
    to rerun after an interruption or after the logs have grown.
    """
    tables = list(
        publisher.publishable({table: dump.rows for table, dump in dumps.items()})
    )
    published_keys = {}
    for table in tables if exists(spark, archive.path) else []:
        topic = publisher.topic(table)
        published_keys[table] = materialize(
            change_feed(archive.read(spark, [topic]), publisher.registry, topic)[
                _CHANGE_KEY
            ]
        )

    def filter_unpublished(table: str, changes: DataFrame) -> DataFrame:
        changes = deduplicate_changes(changes)
        return (
            changes.join(published_keys[table], _CHANGE_KEY, "anti")
            if table in published_keys
            else changes
        )

    def build_snapshot_messages(table: str) -> DataFrame:
        dump = dumps[table]
        rows = filter_unpublished(
            table, dump.rows.withColumn("lsn", F.lit(dump.lsn))
        ).drop("seq", "lsn")
        return publisher.snapshot_messages({table: rows}, dump.taken_at, dump.lsn)

    def build_change_messages(table: str) -> DataFrame:
        changes = filter_unpublished(
            table, dumps[table].log.filter(F.col("lsn") > dumps[table].lsn)
        )
        return publisher.change_messages({table: changes}, ["lsn", "id"])

    for build_messages in (build_snapshot_messages, build_change_messages):
        publisher = publisher.continuing(spark, archive)
        archive.append(
            union_with_schema(spark, map(build_messages, tables), MESSAGE_SCHEMA)
        )
    return list(map(publisher.topic, tables))
