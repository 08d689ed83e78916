"""Topic partition diagnostics and message archive maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.frames import lower_hex
from rowtide.model import MESSAGE_SCHEMA, POSITION_COLUMNS
from rowtide.operators import partitions
from rowtide.operators.shapes import conform_to_schema
from rowtide.operators.upgrading import upgrade_messages
from rowtide.sources.dataset import read_table
from rowtide.sources.folders import materialize, new_folder
from rowtide.sources.messages import Archive
from rowtide.sources.registry import read_registry


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, where messages were lost or never archived.

    Each row has the gap's first and last offset, its size, and the timestamps of the messages on either side.
    """
    return partitions.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def compact_message_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a compacted archive so that new consumers can bootstrap the current state with minimal reads.

    Retains the latest message per partition and key, dropping keys whose latest message is a tombstone. Messages
    with a null key are always retained. Returns the retained messages and how many messages each ``superseded``.
    """
    compacted = materialize(
        partitions.compact_messages(read_table(spark, data_dir, "topic_messages"))
    )
    sorted_messages = conform_to_schema(compacted, MESSAGE_SCHEMA).sortWithinPartitions(
        "topic", *POSITION_COLUMNS
    )
    Archive(out or new_folder(spark, "compacted")).create(sorted_messages)
    return compacted.select(
        "topic",
        *POSITION_COLUMNS,
        lower_hex("msg_key").alias("key_hex"),
        F.length("msg_value").cast("bigint").alias("value_bytes"),
        "superseded",
    )


def upgrade_message_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a copy of the archive with all valid values encoded in their topic's latest schema.

    Jobs that use only that schema can then decode them correctly. Keys, positions, timestamps and all other values are
    preserved byte for byte. Returns each output value in hex, with its original ``from_version`` if it was rewritten.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    upgraded = materialize(upgrade_messages(messages, read_registry(spark, data_dir)))
    archived = Archive(out or new_folder(spark, "upgraded")).create(
        conform_to_schema(upgraded, MESSAGE_SCHEMA)
    )
    join_keys = ["topic", *POSITION_COLUMNS]
    rewritten = upgraded.filter(F.isnotnull("from_version")).select(
        *join_keys, "from_version"
    )
    value_hex = lower_hex("msg_value").alias("value_hex")
    return archived.join(rewritten, join_keys, "left").select(
        *join_keys, "from_version", value_hex
    )


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    epsilon: float = 0.0002,
) -> DataFrame:
    """Find hot keys that account for at least ``min_share`` of their topic, as these cause skew in every consumer.

    Counts are estimated from sketches, with an error of at most ``epsilon`` times the topic's keyed message count.
    """
    return partitions.frequent_keys(
        read_table(spark, data_dir, "topic_messages"), min_share, epsilon
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys produced to multiple partitions, whose changes can reach consumers out of order.

    These keys also remain duplicated after compaction. Each row identifies the partition with the most messages
    for the key; ``strays`` counts its messages in other partitions.
    """
    return partitions.find_multi_partition_keys(
        read_table(spark, data_dir, "topic_messages")
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew in each topic and whether a single hot key causes it.

    Returns one row per non-empty partition. ``load`` is relative to the topic mean, so 1 is average.
    """
    return partitions.partition_loads(read_table(spark, data_dir, "topic_messages"))
