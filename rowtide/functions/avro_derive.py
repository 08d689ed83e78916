"""Derive a topic's Avro key and envelope schemas from its table's Spark schema."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from rowtide.functions.avro_schema import SchemaError

# Maps Spark primitive types to Avro types.
_AVRO_TYPES = {
    "boolean": "boolean",
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "binary": "bytes",
    "string": "string",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}

# Source metadata fields of the change envelope, followed by the nullable subset.
_SOURCE_FIELDS = {
    **dict.fromkeys(["version", "connector", "name"], "string"),
    "ts_ms": "long",
    **dict.fromkeys(["snapshot", "db", "schema", "table"], "string"),
    **dict.fromkeys(["txId", "lsn"], "long"),
}
_OPTIONAL_SOURCE_FIELDS = ("snapshot", "txId", "lsn")


def derive_key_schema(schema: StructType, keys: Sequence[str]) -> str:
    """Return the Avro key schema, with a non-nullable field for each column in ``keys``."""
    return json.dumps(
        _record(
            "Key",
            {name: _to_avro_type(schema[name].dataType) for name in keys},
            optional=(),
        )
    )


def derive_envelope_schema(schema: StructType, keys: Sequence[str]) -> str:
    """Return the Avro schema of the change envelope, with all columns except ``keys`` nullable."""
    row_image = _record(
        "Value",
        {f.name: _to_avro_type(f.dataType) for f in schema},
        {*schema.names} - {*keys},
    )
    source = _record("Source", _SOURCE_FIELDS, _OPTIONAL_SOURCE_FIELDS)
    fields = {
        "before": row_image,
        "after": "Value",
        "source": source,
        "op": "string",
        "ts_ms": "long",
    }
    return json.dumps(
        _record("Envelope", fields, optional=("before", "after", "ts_ms"))
    )


def _record(
    name: str, fields: Mapping[str, Any], optional: Collection[str]
) -> dict[str, Any]:
    avro_fields = [
        (
            {"name": field, "type": ["null", avro_type], "default": None}
            if field in optional
            else {"name": field, "type": avro_type}
        )
        for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def _to_avro_type(data_type: DataType) -> Any:
    if isinstance(data_type, DecimalType):
        return {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": data_type.precision,
            "scale": data_type.scale,
        }
    if isinstance(data_type, ArrayType):
        return {
            "type": "array",
            "items": ["null", _to_avro_type(data_type.elementType)],
        }
    if data_type.simpleString() not in _AVRO_TYPES:
        raise SchemaError(f"no Avro type is derived for {data_type.simpleString()}")
    return _AVRO_TYPES[data_type.simpleString()]
