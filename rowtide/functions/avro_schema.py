"""Parse Avro schemas and convert them to Spark SQL types."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Mappings from Avro primitive and logical types to Spark types.
_PRIMITIVES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
_LOGICAL_TYPES = {
    ("int", "date"): DateType(),
    ("long", "timestamp-millis"): TimestampType(),
    ("long", "timestamp-micros"): TimestampType(),
    ("long", "local-timestamp-millis"): TimestampNTZType(),
    ("long", "local-timestamp-micros"): TimestampNTZType(),
}
_MAX_PRECISION = 38


class SchemaError(ValueError):
    """Raised when a schema is not valid Avro or cannot be represented as a Spark type."""


@dataclass(frozen=True)
class AvroType:
    """A node in a parsed Avro schema, with named types resolved.

    ``children`` are a record's field types, a union's branches or a collection's item type; a map's item
    is a key/value record. ``names`` are a record's field names or an enum's symbols, and
    ``defaults`` are a record's JSON-encoded field defaults.
    """

    kind: str
    spark_type: DataType
    children: tuple[AvroType, ...] = ()
    names: tuple[str, ...] = ()
    size: int = 0
    in_millis: bool = False
    defaults: tuple[str, ...] = ()


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro record schema from JSON."""
    try:
        schema = _resolve_type(json.loads(schema_json), "", {})
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise SchemaError(f"unusable Avro schema: {error!r}") from error
    if schema.kind != "record":
        raise SchemaError(f"expected a record schema, found {schema.kind}")
    return schema


def _resolve_type(
    node: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(node, list):
        return _union(
            tuple(_resolve_type(branch, namespace, named_types) for branch in node)
        )
    if isinstance(node, str):
        node = {"type": node}
    kind = node["type"]
    if kind in _PRIMITIVES:
        in_millis = kind == "long" and node.get("logicalType", "").endswith(
            "timestamp-millis"
        )
        return AvroType(
            kind, _logical_type(node) or _PRIMITIVES[kind], in_millis=in_millis
        )
    if kind == "array":
        item = _resolve_type(node["items"], namespace, named_types)
        return AvroType(kind, ArrayType(item.spark_type), (item,))
    if kind == "map":
        value = _resolve_type(node["values"], namespace, named_types)
        entry = _record(
            {"key": AvroType("string", StringType()), "value": value}, [None, None]
        )
        return AvroType(kind, MapType(StringType(), value.spark_type), (entry,))
    if kind not in ("record", "enum", "fixed"):
        return named_types.get(f"{namespace}.{kind}") or named_types[kind]

    name = node["name"]
    if "." not in name:
        name = f"{node.get('namespace', namespace) or ''}.{name}".lstrip(".")
    if kind == "record":
        record_namespace = name.rpartition(".")[0]
        fields = {
            field["name"]: _resolve_type(field["type"], record_namespace, named_types)
            for field in node["fields"]
        }
        named_types[name] = _record(
            fields, [field.get("default") for field in node["fields"]]
        )
    elif kind == "enum":
        named_types[name] = AvroType(kind, StringType(), names=tuple(node["symbols"]))
    else:
        named_types[name] = AvroType(
            kind, _logical_type(node) or BinaryType(), size=int(node["size"])
        )
    return named_types[name]


def _logical_type(node: dict[str, Any]) -> DataType | None:
    kind = node["type"]
    logical_type = node.get("logicalType")
    if logical_type == "decimal" and kind in ("bytes", "fixed"):
        precision = node.get("precision", 0)
        scale = node.get("scale", 0)
        if 0 < precision <= _MAX_PRECISION and 0 <= scale <= precision:
            return DecimalType(precision, scale)
    return _LOGICAL_TYPES.get((kind, logical_type))


def _build_struct_type(fields: Iterable[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, data_type) for name, data_type in fields])


def _record(fields: dict[str, AvroType], defaults: Iterable[Any]) -> AvroType:
    spark_type = _build_struct_type(
        (name, field.spark_type) for name, field in fields.items()
    )
    json_defaults = tuple(map(json.dumps, defaults))
    return AvroType(
        "record",
        spark_type,
        tuple(fields.values()),
        tuple(fields),
        defaults=json_defaults,
    )


def _union(branches: tuple[AvroType, ...]) -> AvroType:
    """Map a union to a nullable type, or to a struct with one field set if it has multiple non-null branches."""
    member_types = [
        branch.spark_type for branch in branches if branch.kind != "null"
    ] or [NullType()]
    union_struct = _build_struct_type(
        (f"member{index}", data_type) for index, data_type in enumerate(member_types)
    )
    return AvroType(
        "union", member_types[0] if len(member_types) == 1 else union_struct, branches
    )


def widest_type(older: DataType, newer: DataType) -> DataType:
    """Return a common type wide enough for both schema versions. Struct fields are merged by name."""
    match older, newer:
        case _ if older == newer:
            return older
        case (NullType(), other) | (other, NullType()):
            return other
        case StructType(), StructType():
            fields = {field.name: field.dataType for field in older}
            for field in newer:
                fields[field.name] = widest_type(
                    fields.get(field.name, NullType()), field.dataType
                )
            return _build_struct_type(fields.items())
        case ArrayType(), ArrayType():
            return ArrayType(widest_type(older.elementType, newer.elementType))
        case MapType(), MapType():
            return MapType(older.keyType, widest_type(older.valueType, newer.valueType))
        case IntegralType(), IntegralType():
            return LongType()
        case DecimalType(), DecimalType():
            scale = max(older.scale, newer.scale)
            precision = scale + max(
                older.precision - older.scale, newer.precision - newer.scale
            )
            if precision <= _MAX_PRECISION:
                return DecimalType(precision, scale)
        case IntegralType(), DecimalType():
            return widest_type(DecimalType(20 if older == LongType() else 10, 0), newer)
        case DecimalType(), IntegralType():
            return widest_type(newer, older)
        case (DecimalType() | LongType(), _) | (_, DecimalType() | LongType()):
            pass
        case NumericType(), NumericType():
            return DoubleType()
        case StringType() | BinaryType(), StringType() | BinaryType():
            return BinaryType()
    raise SchemaError(
        f"no type holds both {older.simpleString()} and {newer.simpleString()}"
    )


def field_types(struct: StructType, path: str) -> dict[str, DataType]:
    """Flatten a schema into a mapping of dotted field paths to types. Structs map to an empty ``StructType``."""
    types = {path: StructType()}
    for field in struct:
        field_path = f"{path}.{field.name}"
        data_type = field.dataType
        types |= (
            field_types(data_type, field_path)
            if isinstance(data_type, StructType)
            else {field_path: data_type}
        )
    return types


def select_fields(struct: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the fields named by dotted ``paths``, such as ``after`` or ``source.lsn``."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(rest)
    return _build_struct_type(
        (
            name,
            (
                struct[name].dataType
                if "" in rest
                else select_fields(struct[name].dataType, rest)
            ),
        )
        for name, rest in subpaths_by_field.items()
    )
