"""Inspect the schemas, decoded messages and tombstones of broker topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import frames
from rowtide.model import DELETE, PARTITION_COLUMNS, POSITION_COLUMNS
from rowtide.operators.decoding import (
    group_compatible_topics,
    decode_by_schema_id,
    decode_incompatible_versions,
    decode_key,
    decode_permissive,
    drop_tombstones,
)
from rowtide.operators.sequences import Sequences, previous
from rowtide.operators.shapes import top_row_per_key, union_all, union_with_schema
from rowtide.sources.folders import materialize
from rowtide.sources.messages import filter_topics
from rowtide.sources.registry import Registry, value_subject


def _value_versions(schema_versions: DataFrame) -> DataFrame:
    """Extract the ``topic``, ``version_no`` and ``schema_id`` of each value schema from the registry table."""
    suffix = value_subject("")
    topic = F.left("subject", F.char_length("subject") - len(suffix)).alias("topic")
    return schema_versions.filter(F.col("subject").endswith(suffix)).select(
        topic, "version_no", "schema_id"
    )


def bind_latest_schema(
    messages: DataFrame, schema_versions: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Join each topic to its latest value schema.

    A topic in ``topics`` has status ``bound``, or ``skipped`` if it has no schema; any other topic is ``ignored``.
    """
    requested = messages.sparkSession.range(1).select(
        F.explode(F.lit(list(topics))).alias("topic")
    )
    combined = union_all(
        [requested, messages.select("topic", F.lit(True).alias("is_message"))]
    )
    counts = combined.groupBy("topic").agg(F.count("is_message").alias("messages"))
    latest = top_row_per_key(
        _value_versions(schema_versions), ["topic"], F.struct("version_no", "schema_id")
    )
    status = (
        F.when(~F.col("topic").isin(*topics), "ignored")
        .when(F.isnull("version_no"), "skipped")
        .otherwise("bound")
    )
    joined = counts.join(latest, "topic", "left")
    return joined.select(
        "topic", status.alias("status"), "version_no", "schema_id", "messages"
    )


def frame_census(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count message values by topic and header without decoding them, and look up each header's schema version."""
    value = F.col("msg_value")
    metrics = {
        "messages": F.count("*"),
        "payload_bytes": F.sum(
            F.greatest(F.length(value) - frames.HEADER_BYTES, F.lit(0))
        ),
        "first_ts": F.min("msg_ts"),
        "last_ts": F.max("msg_ts"),
    }
    by_header = drop_tombstones(messages).groupBy(
        "topic", frames.extract_header(value).alias("header")
    )
    header_stats = by_header.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    header_fields = frames.split_frame(F.col("header"))
    parsed = header_stats.withColumns(
        {"magic": header_fields["magic"], "schema_id": header_fields["schema_id"]}
    )
    with_versions = parsed.join(
        _value_versions(schema_versions), ["topic", "schema_id"], "left"
    )
    return with_versions.select("topic", "magic", "schema_id", "version_no", *metrics)


def inspect_changes(
    messages: DataFrame, registry: Registry, topics: Sequence[str]
) -> DataFrame:
    """Return each message's full key and envelope as JSON, regardless of schema, along with any decoding errors."""

    def inspect_group(group: Sequence[str]) -> DataFrame:
        group_messages = filter_topics(messages, group)
        decoded = decode_by_schema_id(group_messages, registry, group)
        incompatible = [
            df
            for topic in group
            for df in decode_incompatible_versions(group_messages, registry, topic)
        ]
        if incompatible:
            decoded = decoded.filter(
                ~F.col("value_error").eqNullSafe(frames.SCHEMA_CONFLICT)
            )
        return union_all(
            select_output(decode_key(df, registry, group))
            for df in [decoded, *incompatible]
        )

    def select_output(decoded: DataFrame) -> DataFrame:
        return decoded.select(
            "topic",
            *POSITION_COLUMNS,
            _key_id(),
            "key_error",
            "value_error",
            "envelope.op",
            "envelope.source.lsn",
            F.col("envelope.before.id").try_cast("bigint").alias("before_id"),
            F.col("envelope.after.id").try_cast("bigint").alias("after_id"),
            F.to_json("key", {"timeZone": "UTC"}).alias("key_json"),
            F.to_json("envelope", {"timeZone": "UTC"}).alias("envelope_json"),
        )

    return union_all(map(inspect_group, group_compatible_topics(registry, topics)))


def _key_id() -> Column:
    return F.col("key.id").try_cast("bigint").alias("key_id")


def latest_schema_misreads(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count the outcomes of decoding each older version's valid values using only the topic's latest schema.

    A value is ``read_right``, ``rejected`` as malformed, or ``misread`` (decoded as a different, valid record).
    """

    def compare_decodings(topic: str) -> DataFrame:
        old_versions = frames.index_schemas_by_header(
            {
                old.schema_id: old.version_no
                for old in registry.history(value_subject(topic))[:-1]
            }
        )
        version_map = F.create_map(
            *[F.lit(part) for entry in old_versions.items() for part in entry]
        )
        version_no = F.try_element_at(
            version_map, frames.extract_header(F.col("msg_value"))
        )
        outdated = (
            filter_topics(messages, [topic])
            .withColumn("version_no", version_no)
            .filter(F.isnotnull("version_no"))
        )
        valid = decode_by_schema_id(outdated, registry, topic).filter(
            F.isnotnull("envelope")
        )
        comparison = decode_permissive(
            valid.withColumnRenamed("envelope", "written"), registry, topic
        )
        return comparison.withColumn(
            "is_right", F.to_json("envelope") == F.to_json("written")
        )

    evolved_topics = [
        topic
        for topic in registry.topics()
        if len(registry.history(value_subject(topic))) > 1
    ]
    schema = "topic string, version_no int, is_right boolean"
    return (
        union_with_schema(
            messages.sparkSession, map(compare_decodings, evolved_topics), schema
        )
        .groupBy("topic", "version_no")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_right").alias("read_right"),
            F.count_if(F.isnull("is_right")).alias("rejected"),
            F.count_if(~F.col("is_right")).alias("misread"),
        )
    )


def audit_tombstones(
    messages: DataFrame, registry: Registry, topics: Sequence[str]
) -> DataFrame:
    """Return each tombstone's decoded key and whether the previous message for that key is a decodable delete.

    Values are decoded map-side and reduced to a delete flag, so only keys, positions and flags are shuffled.
    """
    decoded = decode_by_schema_id(
        filter_topics(messages, topics), registry, topics, ["op"]
    )
    is_delete = F.col("envelope.op").eqNullSafe(DELETE)
    is_tombstone = F.isnull("msg_value")
    flagged = decoded.withColumns(
        {"is_delete": is_delete, "is_tombstone": is_tombstone}
    )
    flags = materialize(
        flagged.select(
            "topic", *POSITION_COLUMNS, "msg_key", "is_delete", "is_tombstone"
        )
    )

    has_key = F.isnotnull("msg_key")
    with_previous = Sequences(
        flags, ["msg_key", *PARTITION_COLUMNS], ["msg_offset"]
    ).annotate(
        flags,
        previous_offset=previous(F.when(has_key, F.col("msg_offset"))),
        follows_delete=previous(has_key & F.col("is_delete")),
    )
    tombstones = with_previous.filter("is_tombstone").fillna({"follows_delete": False})

    def decode_tombstone_keys(group: Sequence[str]) -> DataFrame:
        keyed = decode_key(filter_topics(tombstones, group), registry, group)
        return keyed.select(
            "topic", *POSITION_COLUMNS, _key_id(), "previous_offset", "follows_delete"
        )

    return union_all(
        map(decode_tombstone_keys, group_compatible_topics(registry, topics))
    )
