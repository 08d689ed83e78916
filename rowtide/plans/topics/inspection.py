"""Jobs that inspect message contents and schema usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import POSITION_COLUMNS, ROW_SCHEMAS, TABLES, TOPICS, topic_name
from rowtide.operators import topics
from rowtide.operators.decoding import (
    select_after_image,
    decode_permissive,
    drop_tombstones,
)
from rowtide.operators.shapes import conform_to_schema
from rowtide.sources.dataset import read_table
from rowtide.sources.messages import dataset_archive
from rowtide.sources.registry import read_registry, value_subject


def inspect_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the three topics for querying, returning one row per message with its key and its envelope as JSON.

    Keys and values are decoded independently. ``key_error`` and ``value_error`` report the first error found in
    each: ``short``, ``magic``, ``schema`` or ``body``. Tombstones are included.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    return topics.inspect_changes(
        messages, read_registry(spark, data_dir), TOPICS
    ).drop("key_json")


def bind_latest_schema(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*TABLES, "orders_archive"),
) -> DataFrame:
    """Report how ingestion of ``tables`` would handle each topic, as a pre-deployment dry run.

    A requested topic is ``bound`` to its latest schema version, or ``skipped`` with a warning if it has none. Any
    other topic in the archive is ``ignored``. ``messages`` is the topic's total message count.
    """
    requested_topics = [topic_name(table) for table in tables]
    read_registry(spark, data_dir).bound_topics(requested_topics)
    messages, versions = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "schema_versions")
    )
    return topics.bind_latest_schema(messages, versions, requested_topics)


def decode_with_latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the products topic like a consumer that always uses the latest schema and ignores the header.

    Returns one row per non-tombstone message. If no valid record follows the five-byte header, the row is flagged
    ``malformed`` and its decoded fields are null.
    """
    topic = topic_name("products")
    registry = read_registry(spark, data_dir)
    messages = dataset_archive(data_dir).read(
        spark, [topic] if registry.latest(value_subject(topic)) else []
    )
    changes = decode_permissive(
        drop_tombstones(messages), registry, topic, ["op", "after"]
    )
    after_images = select_after_image(
        changes, [*POSITION_COLUMNS, "malformed", "envelope.op"]
    )
    metadata_schema = (
        "partition_no int, msg_offset bigint, malformed boolean, op string"
    )
    return conform_to_schema(
        after_images, f"{metadata_schema}, {ROW_SCHEMAS['products']}"
    )


def latest_schema_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of decoding every message with the latest schema instead of its writer schema.

    Returns one row per topic and older schema version in use. Valid messages are counted as ``read_right``,
    ``rejected`` or, in the worst case, silently ``misread``.
    """
    return topics.latest_schema_misreads(
        read_table(spark, data_dir, "topic_messages"), read_registry(spark, data_dir)
    )


def frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic's value headers to track schema rollouts and detect malformed messages.

    Returns one row per topic, magic byte and schema id, with counts and first and last seen times. Values too short
    for a header are grouped under nulls; ``version_no`` is null if the id is not registered for the topic.
    """
    messages, versions = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "schema_versions")
    )
    return topics.frame_census(messages, versions)


def tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tombstone follows a decodable delete event; otherwise consumers missed that delete.

    Returns one row per tombstone in the three topics, with the id from its key and the offset of the previous
    message with the same key bytes in its partition.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    return topics.audit_tombstones(messages, read_registry(spark, data_dir), TOPICS)
