"""Offsets, compaction and key distribution in topic partitions. Keys are compared as bytes; nothing is decoded."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.frames import lower_hex
from rowtide.functions.sums import total
from rowtide.model import PARTITION_COLUMNS
from rowtide.operators.decoding import drop_tombstones
from rowtide.operators.sequences import Sequences, previous
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

# A frequent-items sketch that tracks m items has a count error of at most this factor times the total count over m.
_SKETCH_ERROR = 3.5
_SKETCH_MERGE_GROUPS = 256


def seek_to_timestamp(messages: DataFrame, start: datetime) -> DataFrame:
    """Seek as a broker does: read each partition starting from its first message at or after ``start``.

    Later offsets are kept even if their timestamps are earlier. ``start_offset`` is the offset the seek resolved to.
    """
    recent = messages.filter(F.col("msg_ts") >= start)
    # Materializing gives the start offsets a known size, so they can be broadcast to avoid shuffling the messages.
    start_offsets = materialize(
        recent.groupBy(*PARTITION_COLUMNS).agg(
            F.min("msg_offset").alias("start_offset")
        )
    )
    return skew_join(messages, start_offsets, PARTITION_COLUMNS, "inner").filter(
        F.col("msg_offset") >= F.col("start_offset")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition."""
    ranges = materialize(_contiguous_offset_ranges(messages))
    window = Sequences(ranges, PARTITION_COLUMNS, ["first_offset"])
    with_previous = window.annotate(
        ranges, before_offset=previous("last_offset"), before_ts=previous("last_ts")
    )
    first_missing = F.col("before_offset") + 1
    after_offset = F.col("first_offset")
    return with_previous.filter(first_missing < after_offset).select(
        *PARTITION_COLUMNS,
        first_missing.alias("first_missing"),
        (after_offset - 1).alias("last_missing"),
        (after_offset - first_missing).alias("missing"),
        "before_ts",
        F.col("first_ts").alias("after_ts"),
    )


def _contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Collapse each partition into contiguous offset ranges, leaving fewer rows to shuffle and sort.

    Each task pre-aggregates its messages into one bitmap per block of 64 offsets. A block with no internal gap
    becomes one range; in any other block, each message becomes its own range.
    """
    block_keys = ["block_no", *PARTITION_COLUMNS]
    offsets = messages.select(
        F.shiftright("msg_offset", 6).alias("block_no"),
        *PARTITION_COLUMNS,
        "msg_offset",
        "msg_ts",
    )
    bounds = {
        "first_offset": F.min("msg_offset"),
        "first_ts": F.min_by("msg_ts", "msg_offset"),
        "last_offset": F.max("msg_offset"),
        "last_ts": F.max_by("msg_ts", "msg_offset"),
    }
    offset_count = F.expr("bit_count(bit_or(shiftleft(1L, int(msg_offset & 63))))")
    has_gap = (offset_count <= bounds["last_offset"] - bounds["first_offset"]).alias(
        "has_hole"
    )
    blocks = materialize(
        offsets.groupBy(*block_keys).agg(
            has_gap, *[bound.alias(name) for name, bound in bounds.items()]
        )
    )

    sparse_offsets = offsets.join(
        blocks.filter("has_hole").select(*block_keys), block_keys, "semi"
    )
    singleton_ranges = sparse_offsets.select(
        *PARTITION_COLUMNS, "msg_offset", "msg_ts", "msg_offset", "msg_ts"
    )
    return (
        blocks.filter(~F.col("has_hole"))
        .select(*PARTITION_COLUMNS, *bounds)
        .union(singleton_ranges)
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Apply log compaction: keep the latest message per key and partition, unless it is a tombstone.

    ``superseded`` counts the earlier messages it replaced. Messages with a null key never replace one another.
    """
    group_keys = ["msg_key", *PARTITION_COLUMNS]
    value_cols = [name for name in messages.columns if name not in group_keys]
    by_key = messages.filter(F.isnotnull("msg_key")).groupBy(*group_keys)
    latest = by_key.agg(
        F.max_by(F.struct(*value_cols), "msg_offset").alias("last"),
        (F.count("*") - 1).alias("superseded"),
    )
    keyless = messages.filter(F.isnull("msg_key")).withColumn("superseded", F.lit(0))
    return drop_tombstones(
        keyless.unionByName(latest.select(*group_keys, "last.*", "superseded"))
    )


def frequent_keys(messages: DataFrame, share: float, error: float) -> DataFrame:
    """Estimate the message count of each key with at least ``share`` of its topic's keyed messages.

    Estimates are within ``error`` times that total, and no key below ``share - error`` is reported. Only
    fixed-size sketches are shuffled, and they are merged in two stages so that no single task merges them all.
    """
    sketch_size = math.ceil(2 * _SKETCH_ERROR / error)
    top_k = math.ceil(1 / (share - error))
    merge_group = (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("part")
    keyed = messages.filter(F.isnotnull("msg_key")).select(
        "topic", lower_hex("msg_key").alias("key_hex"), merge_group
    )
    sketches = keyed.groupBy("topic", "part").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(key_hex, {sketch_size})").alias("sketch"),
    )
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
    )
    estimates = (
        sketches.groupBy("topic")
        .agg(F.sum("total").alias("total"), top_keys.alias("top"))
        .select("*", F.inline("top"))
    )
    frequent = estimates.filter(F.col("count") >= (share - error / 2) * F.col("total"))
    return frequent.select(
        "topic", F.col("item").alias("key_hex"), F.col("count").alias("messages")
    )


def _aggregate_by_key(messages: DataFrame) -> DataFrame:
    by_key = messages.groupBy("msg_key", *PARTITION_COLUMNS)
    return by_key.agg(
        F.count("*").alias("messages"),
        total(F.length("msg_value")).alias("value_bytes"),
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic, and so have no ordering guarantee.

    ``home_partition`` holds the most messages for the key (lowest partition on a tie); ``strays`` counts the rest.
    """
    key_counts = _aggregate_by_key(messages.filter(F.isnotnull("msg_key")))
    key_stats = key_counts.groupBy("msg_key", "topic").agg(
        F.count("*").alias("partitions"),
        F.sum("messages").alias("messages"),
        F.min_by("partition_no", F.struct(-F.col("messages"), "partition_no")).alias(
            "home_partition"
        ),
        (F.sum("messages") - F.max("messages")).alias("strays"),
    )
    multi_partition_keys = key_stats.filter(F.col("partitions") > 1).withColumn(
        "key_hex", lower_hex("msg_key")
    )
    return multi_partition_keys.select(
        "topic", "key_hex", "partitions", "messages", "home_partition", "strays"
    )


def partition_loads(messages: DataFrame) -> DataFrame:
    """Count each partition's messages, bytes and keys. ``load`` is its message count divided by the topic's mean.

    If ``top_key_messages`` is close to ``messages``, one hot key causes the load and more partitions won't help.
    """
    keyed_messages = F.when(F.isnotnull("msg_key"), F.col("messages")).otherwise(0)
    partitions = (
        _aggregate_by_key(messages)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.count("msg_key").alias("distinct_keys"),
            F.max(keyed_messages).alias("top_key_messages"),
        )
    )
    partitions = materialize(partitions)
    means = partitions.groupBy("topic").agg(F.avg("messages").alias("mean"))
    return (
        skew_join(partitions, means, ["topic"])
        .withColumn("load", F.col("messages") / F.col("mean"))
        .drop("mean")
    )
