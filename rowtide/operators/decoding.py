"""Decode framed messages into envelopes and row images. Every step supports batch and streaming, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from rowtide.functions import frames
from rowtide.functions.avro_decode import decode_avro
from rowtide.functions.avro_schema import (
    AvroType,
    field_types,
    select_fields,
    widest_type,
)
from rowtide.model import POSITION_COLUMNS
from rowtide.sources.registry import Registry, key_subject, value_subject

# Fields that jobs can rely on in every key or envelope. They are null if no registered schema defines them.
_ROW_SCHEMA = StructType().add("id", LongType())
_SOURCE_SCHEMA = (
    StructType().add("ts_ms", LongType()).add("txId", LongType()).add("lsn", LongType())
)
_ENVELOPE_SCHEMA = (
    StructType()
    .add("before", _ROW_SCHEMA)
    .add("after", _ROW_SCHEMA)
    .add("source", _SOURCE_SCHEMA)
    .add("op", StringType())
    .add("ts_ms", LongType())
)

# Each record carries the fields of all topics decoded in the same pass. Above this limit, a second pass is cheaper.
_MAX_SHARED_FIELDS = 64


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop tombstones: the null-valued messages that follow deletes so log compaction can remove their keys."""
    return messages.filter(F.col("msg_value").isNotNull())


def decode_by_schema_id(
    messages: DataFrame,
    registry: Registry,
    topics: str | Sequence[str],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the message values of ``topics`` by the schema id in each header, adding ``envelope`` and ``value_error``.

    The envelope has the fields of all registered versions, each in its widest type, or only the dotted paths in
    ``fields``. It is null for tombstones and for undecodable values, where ``value_error`` gives the reason. A schema
    version whose types cannot be merged with earlier ones is excluded, and its values get the error ``clash``.
    """
    subjects = _subjects_by_topic(topics, value_subject)
    result_types = [
        _result_type(registry.schemas(subject).values(), _ENVELOPE_SCHEMA, fields)
        for subject in subjects.values()
    ]
    return _decode_frames(
        messages,
        "value",
        registry,
        subjects,
        reduce(widest_type, result_types),
        "envelope",
    )


def decode_incompatible_versions(
    messages: DataFrame, registry: Registry, topic: str
) -> list[DataFrame]:
    """Return one decoded DataFrame per schema version incompatible with the topic's table, in that version's types."""
    decoded_dfs = []
    for header in frames.index_schemas_by_header(
        registry.clashing_schemas(value_subject(topic))
    ):
        version_registry = Registry.of(
            version
            for version in registry.versions
            if frames.header(version.schema_id) == header
        )
        version_messages = messages.filter(
            (F.col("topic") == topic)
            & (frames.extract_header(F.col("msg_value")) == F.lit(header))
        )
        decoded_dfs.append(
            decode_by_schema_id(version_messages, version_registry, topic)
        )
    return decoded_dfs


def decode_key(
    messages: DataFrame, registry: Registry, topics: str | Sequence[str]
) -> DataFrame:
    """Decode the message keys of ``topics`` by the schema id in each header, adding ``key`` and ``key_error``."""
    subjects = _subjects_by_topic(topics, key_subject)
    result_types = [
        _result_type(registry.schemas(subject).values(), _ROW_SCHEMA)
        for subject in subjects.values()
    ]
    return _decode_frames(
        messages, "key", registry, subjects, reduce(widest_type, result_types), "key"
    )


def group_compatible_topics(
    registry: Registry, topics: Sequence[str]
) -> list[list[str]]:
    """Group topics whose shared fields have the same types, so each group can be decoded in one pass."""
    groups: list[list[str]] = []
    group_fields: dict[str, DataType] = {}
    for topic in topics:
        key_schemas, value_schemas = (
            registry.schemas(subject_fn(topic)).values()
            for subject_fn in (key_subject, value_subject)
        )
        topic_fields = field_types(
            _result_type(key_schemas, _ROW_SCHEMA), "key"
        ) | field_types(_result_type(value_schemas, _ENVELOPE_SCHEMA), "value")
        is_compatible = all(
            group_fields.get(path, data_type) == data_type
            for path, data_type in topic_fields.items()
        )
        if not (
            groups
            and is_compatible
            and len(group_fields | topic_fields) <= _MAX_SHARED_FIELDS
        ):
            groups.append([])
            group_fields = {}
        groups[-1].append(topic)
        group_fields |= topic_fields
    return groups


def decode_permissive(
    messages: DataFrame,
    registry: Registry,
    topic: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode every value with the topic's latest schema, ignoring its header, and add ``envelope`` and ``malformed``.

    This recovers messages with a corrupt header, but may misread those written with another schema version.
    If there is no usable schema, every value is marked as malformed.
    """
    latest_schema = registry.latest_schema(value_subject(topic))
    compatible_schemas = registry.schemas(value_subject(topic)).values()
    result_type = _result_type(
        (
            [latest_schema]
            if latest_schema and latest_schema not in compatible_schemas
            else compatible_schemas
        ),
        _ENVELOPE_SCHEMA,
        fields,
    )
    value = F.col("msg_value")
    envelope = decode_avro(
        frames.payload(value),
        {b"": latest_schema} if latest_schema else {},
        result_type,
    )
    return messages.withColumn("envelope", envelope).withColumn(
        "malformed", value.isNotNull() & F.isnull("envelope")
    )


def select_after_image(
    changes: DataFrame, keep: Sequence[str] = (), keep_empty: bool = True
) -> DataFrame:
    """Select the ``keep`` columns and the flattened after image from decoded messages.

    Deletes and undecodable values have no after image. They yield null fields, or are dropped if ``keep_empty`` is false.
    """
    if not keep_empty:
        changes = changes.filter(F.col("envelope.after").isNotNull())
    return changes.select(*keep, "envelope.after.*")


def with_ingestion_timestamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingestion_ts`` from ``clock``, defaulting to the processing time, which is constant within a micro-batch."""
    return df.withColumn(
        "ingestion_ts", F.current_timestamp() if clock is None else clock
    )


def landed_rows(
    messages: DataFrame, registry: Registry, topic: str, clock: Column | None = None
) -> DataFrame:
    """Convert a topic's messages to lake table rows: one after image with ``ingestion_ts`` per non-tombstone message.

    ``clock`` may reference message columns, such as ``msg_ts``.
    """
    changes = decode_by_schema_id(drop_tombstones(messages), registry, topic, ["after"])
    return with_ingestion_timestamp(changes, clock).select(
        "envelope.after.*", "ingestion_ts"
    )


def decode_rows_with_offsets(
    messages: DataFrame, registry: Registry, topic: str
) -> DataFrame:
    """Decode a topic's messages like :func:`landed_rows`, including each message's partition and offset."""
    changes = decode_by_schema_id(drop_tombstones(messages), registry, topic, ["after"])
    return with_ingestion_timestamp(select_after_image(changes, POSITION_COLUMNS))


def change_feed(messages: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Convert a topic's valid messages to a change feed that preserves deletes and change ordering."""
    fields = [
        "before.id",
        "after",
        "source.lsn",
        "source.txId",
        "source.ts_ms",
        "op",
        "ts_ms",
    ]
    changes = decode_by_schema_id(drop_tombstones(messages), registry, topic, fields)
    return changes.filter(F.col("envelope").isNotNull()).select(
        "partition_no",
        "msg_offset",
        "envelope.op",
        "envelope.source.lsn",
        F.col("envelope.source.txId").alias("tx_id"),
        _from_epoch_millis(F.col("envelope.source.ts_ms")).alias("commit_ts"),
        _from_epoch_millis(F.col("envelope.ts_ms")).alias("captured_ts"),
        changed_id().alias("id"),
        *after_fields(changes),
    )


def changed_id() -> Column:
    """Return the changed row's id from the after image, or from the before image if there is no after image."""
    after = F.col("envelope.after")
    return F.when(after.isNotNull(), after["id"]).otherwise(F.col("envelope.before.id"))


def after_fields(changes: DataFrame) -> list[Column]:
    """Return the after image fields of decoded messages as columns, excluding the id."""
    field_names = changes.schema["envelope"].dataType["after"].dataType.names
    return [
        F.col("envelope.after")[name].alias(name)
        for name in field_names
        if name != "id"
    ]


def _from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow so one bad message can't fail a stream."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def _result_type(
    schemas: Iterable[AvroType],
    base_schema: StructType,
    fields: Sequence[str] | None = None,
) -> StructType:
    merged_schema = reduce(
        widest_type, [schema.spark_type for schema in schemas], StructType()
    )
    full_schema = StructType(
        [
            *merged_schema,
            *[field for field in base_schema if field.name not in merged_schema.names],
        ]
    )
    return full_schema if fields is None else select_fields(full_schema, fields)


def _subjects_by_topic(
    topics: str | Sequence[str], subject_fn: Callable[[str], str]
) -> dict[str, str]:
    return {
        topic: subject_fn(topic)
        for topic in ([topics] if isinstance(topics, str) else topics)
    }


def _decode_frames(
    messages: DataFrame,
    message_part: str,
    registry: Registry,
    subjects: Mapping[str, str],
    result_type: StructType,
    output_col: str,
) -> DataFrame:
    """Decode message keys or values. A frame with another topic's schema id must not reach the decoder."""
    frame = F.col(f"msg_{message_part}")
    compatible_schemas = {
        topic: frames.index_schemas_by_header(registry.schemas(subject))
        for topic, subject in subjects.items()
    }
    incompatible_schemas = {
        topic: frames.index_schemas_by_header(registry.clashing_schemas(subject))
        for topic, subject in subjects.items()
    }
    header_errors = [
        F.when(
            F.col("topic") == name,
            frames.get_header_error(
                frame, compatible_schemas[name], incompatible_schemas[name]
            ),
        )
        for name in compatible_schemas
    ]
    decoder_input = (
        frame
        if len(compatible_schemas) == 1
        else F.when(F.coalesce(*header_errors).isNull(), frame)
    )
    decoded = messages.withColumn(
        output_col,
        decode_avro(
            decoder_input, reduce(or_, compatible_schemas.values()), result_type
        ),
    )
    error = F.coalesce(*header_errors, F.lit(frames.BAD_BODY))
    return decoded.withColumn(
        f"{message_part}_error", F.when(frame.isNotNull() & F.isnull(output_col), error)
    )
