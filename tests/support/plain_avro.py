"""Reference Avro codec that handles one value at a time. Written from the spec; shares no code with the library."""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Iterable
from decimal import Context, Decimal
from typing import Any

_DECIMAL_CONTEXT = Context(prec=100)


def write_long(number: int) -> bytes:
    zigzag = (number << 1) ^ -(number < 0)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


class Codec:
    """Encodes and decodes records for one schema. Unions must consist of null and one other type."""

    def __init__(self, schema: dict):
        self.schema = schema
        self.named: dict[str, dict] = {}
        json.loads(json.dumps(schema), object_hook=self._remember)

    def _remember(self, node: dict) -> dict:
        if node.get("type") in ("record", "enum", "fixed"):
            self.named[node["name"]] = node
        return node

    def _node(self, schema: Any) -> dict:
        if isinstance(schema, list):
            return {"type": "union", "branches": schema}
        return (
            self.named.get(schema, {"type": schema})
            if isinstance(schema, str)
            else schema
        )

    def write(self, value: Any, schema: Any = None) -> bytes:
        node = self._node(schema or self.schema)
        if node.get("logicalType") == "decimal":
            unscaled = int(value.scaleb(node["scale"], _DECIMAL_CONTEXT))
            size = (
                node.get("size")
                or (unscaled if unscaled >= 0 else ~unscaled).bit_length() // 8 + 1
            )
            value = unscaled.to_bytes(size, "big", signed=True)
        match node["type"]:
            case "null":
                return b""
            case "boolean":
                return bytes([value])
            case "int" | "long":
                return write_long(value)
            case "float" | "double":
                return struct.pack("<" + node["type"][0], value)
            case "string":
                return self.write(value.encode(), "bytes")
            case "bytes":
                return write_long(len(value)) + value
            case "fixed":
                return value
            case "enum":
                return write_long(node["symbols"].index(value))
            case "union":
                branch_index = [branch == "null" for branch in node["branches"]].index(
                    value is None
                )
                return write_long(branch_index) + self.write(
                    value, node["branches"][branch_index]
                )
            case "array":
                return self._block([self.write(item, node["items"]) for item in value])
            case "map":
                entries = [
                    self.write(key, "string") + self.write(item, node["values"])
                    for key, item in value
                ]
                return self._block(entries)
        return b"".join(
            self.write(value.get(field["name"]), field["type"])
            for field in node["fields"]
        )

    @staticmethod
    def _block(items: list[bytes]) -> bytes:
        return (write_long(len(items)) + b"".join(items) if items else b"") + b"\x00"

    def read(self, body: bytes) -> dict | None:
        """Decode the record at the start of ``body``, or return None if it is truncated or invalid."""
        try:
            return self._read(io.BytesIO(body), self.schema)
        except (ValueError, OverflowError):
            return None

    def _read(self, stream: io.BytesIO, schema: Any) -> Any:
        node = self._node(schema)
        match node["type"]:
            case "null":
                return None
            case "boolean":
                return bool([b"\x00", b"\x01"].index(_read_exact(stream, 1)))
            case "int":
                return _read_long(stream, range(-(2**31), 2**31))
            case "long":
                return _read_long(stream)
            case "float":
                return struct.unpack("<f", _read_exact(stream, 4))[0]
            case "double":
                return struct.unpack("<d", _read_exact(stream, 8))[0]
            case "string":
                return self._read(stream, "bytes").decode()
            case "bytes" | "fixed":
                raw = _read_exact(
                    stream,
                    node["size"] if node["type"] == "fixed" else _read_long(stream),
                )
                return (
                    _as_decimal(raw, node)
                    if node.get("logicalType") == "decimal"
                    else raw
                )
            case "enum":
                return node["symbols"][_read_long(stream, range(len(node["symbols"])))]
            case "union":
                return self._read(
                    stream,
                    node["branches"][_read_long(stream, range(len(node["branches"])))],
                )
            case "array":
                return [self._read(stream, node["items"]) for _ in _items(stream)]
            case "map":
                return [
                    (self._read(stream, "string"), self._read(stream, node["values"]))
                    for _ in _items(stream)
                ]
        return {
            field["name"]: self._read(stream, field["type"]) for field in node["fields"]
        }


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise ValueError("cut off")
    return data


def _read_long(stream: io.BytesIO, valid_range: range = range(-(2**63), 2**63)) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            if (number := (zigzag >> 1) ^ -(zigzag & 1)) in valid_range:
                return number
            break
    raise ValueError("number out of range")


def _items(stream: io.BytesIO) -> Iterable[int]:
    while count := _read_long(stream):
        if count < 0:
            _read_long(stream)
        yield from range(abs(count))


def _as_decimal(raw: bytes, node: dict) -> Decimal:
    unscaled = int.from_bytes(raw, "big", signed=True)
    if not raw or abs(unscaled) >= 10 ** node["precision"]:
        raise ValueError("number out of range")
    return Decimal(unscaled).scaleb(-node["scale"], _DECIMAL_CONTEXT)


class FrameCodec:
    """Encodes and decodes keys and values in the Confluent wire format, using a schema registry table."""

    def __init__(self, versions: Iterable[dict]):
        self.versions = sorted(versions, key=lambda version: version["version_no"])
        self.codecs = {
            (v["subject"], v["schema_id"]): Codec(json.loads(v["schema_json"]))
            for v in self.versions
        }

    def ids(self, subject: str) -> list[int]:
        """Return a subject's schema IDs, oldest first."""
        return [schema_id for name, schema_id in self.codecs if name == subject]

    def write(self, subject: str, record: dict, schema_id: int | None = None) -> bytes:
        schema_id = self.ids(subject)[-1] if schema_id is None else schema_id
        return struct.pack(">bi", 0, schema_id) + self.codecs[subject, schema_id].write(
            record
        )

    def read(self, subject: str, frame: bytes | None) -> tuple[dict | None, str | None]:
        """Decode a frame and return ``(record, error_code)``. Both are None for a null frame."""
        if frame is None:
            return None, None
        if len(frame) < 5:
            return None, "short"
        magic, schema_id = struct.unpack(">Bi", frame[:5])
        if magic:
            return None, "magic"
        if (subject, schema_id) not in self.codecs:
            return None, "schema"
        record = self.codecs[subject, schema_id].read(frame[5:])
        return record, "body" if record is None else None
