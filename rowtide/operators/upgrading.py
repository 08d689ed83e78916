"""Re-encode messages with their topic's latest schema, following Avro schema resolution rules."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions import frames
from rowtide.functions.avro_decode import decode_avro
from rowtide.functions.avro_encode import with_avro
from rowtide.functions.avro_schema import AvroType
from rowtide.operators.shapes import union_all
from rowtide.sources.registry import Registry, value_subject


def upgrade_messages(messages: DataFrame, registry: Registry) -> DataFrame:
    """Re-encode valid values from older schema versions with the latest, storing the old version in ``from_version``.

    Fields are matched by name: added fields get their default and removed fields are dropped. All other messages pass
    through with a null ``from_version``. Only messages whose header references an older version reach the decoder.
    """
    value = F.col("msg_value")
    branches = []
    is_outdated = F.lit(False)
    for topic in registry.topics():
        schemas = registry.all_schemas(value_subject(topic))
        *older, latest = registry.history(value_subject(topic))
        upgradable = {
            old.schema_id: old
            for old in older
            if {old.schema_id, latest.schema_id} <= schemas.keys()
        }
        for header, old in frames.index_schemas_by_header(upgradable).items():
            writer = schemas[old.schema_id]
            reader = schemas[latest.schema_id]
            matches_version = (F.col("topic") == topic) & frames.extract_header(
                value
            ).eqNullSafe(F.lit(header))
            record = decode_avro(value, {header: writer}, writer.spark_type)
            decoded = messages.filter(matches_version).withColumn("record", record)
            is_valid = F.isnotnull("record")
            fields = _resolve_fields(F.col("record"), writer, reader)
            encoded = with_avro(
                decoded,
                "upgraded",
                fields,
                reader,
                frames.header(latest.schema_id),
                where=is_valid,
            )
            updates = {
                "msg_value": F.coalesce("upgraded", value),
                "from_version": F.when(is_valid, old.version_no),
            }
            branches.append(encoded.withColumns(updates).drop("record", "upgraded"))
            is_outdated |= matches_version
    return union_all(
        [
            messages.filter(~is_outdated).withColumn(
                "from_version", F.lit(None).cast("int")
            ),
            *branches,
        ]
    )


def _resolve_fields(
    record: Column, writer: AvroType, reader: AvroType
) -> dict[str, Column]:
    old_types = dict(zip(writer.names, writer.children))
    return {
        name: (
            _resolve_value(record[name], old_types[name], field)
            if name in old_types
            else _parse_default(field, default)
        )
        for name, field, default in zip(reader.names, reader.children, reader.defaults)
    }


def _resolve_value(value: Column, writer: AvroType, reader: AvroType) -> Column:
    """Recursively resolve a value to the reader schema. Numeric type promotion is left to the encoder."""
    writer, reader = _unwrap_nullable(writer), _unwrap_nullable(reader)
    if writer.spark_type == reader.spark_type or writer.kind != reader.kind:
        return value
    if reader.kind == "record":
        fields = [
            field.alias(name)
            for name, field in _resolve_fields(value, writer, reader).items()
        ]
        return F.when(value.isNotNull(), F.struct(*fields))

    def resolve_element(element: Column) -> Column:
        return _resolve_value(element, writer.children[0], reader.children[0])

    if reader.kind == "map":
        return F.map_from_entries(F.transform(F.map_entries(value), resolve_element))
    return F.transform(value, resolve_element) if reader.kind == "array" else value


def _unwrap_nullable(avro_type: AvroType) -> AvroType:
    non_null_types = [branch for branch in avro_type.children if branch.kind != "null"]
    return (
        non_null_types[0]
        if avro_type.kind == "union" and len(non_null_types) == 1
        else avro_type
    )


def _parse_default(field: AvroType, default_json: str) -> Column:
    """Parse an Avro JSON default, which encodes dates and times as numbers and bytes as one character each."""
    field = _unwrap_nullable(field)
    value = json.loads(default_json)
    dtype = field.spark_type
    if value is None:
        return F.lit(None)
    if isinstance(dtype, DecimalType):
        return F.lit(
            Decimal(
                f"{int.from_bytes(value.encode('latin-1'), signed=True)}E-{dtype.scale}"
            )
        )
    if dtype == BinaryType():
        return F.lit(value.encode("latin-1"))
    if dtype == DateType():
        return F.date_from_unix_date(F.lit(value))
    if dtype in (TimestampType(), TimestampNTZType()):
        epoch = (
            F.timestamp_micros(F.lit(0))
            if dtype == TimestampType()
            else F.lit("1970-01-01").cast(dtype)
        )
        return epoch + F.make_interval(
            secs=F.lit(Decimal(value).scaleb(-3 if field.in_millis else -6))
        )
    return F.from_json(F.lit(f"[{default_json}]"), ArrayType(dtype))[0]
