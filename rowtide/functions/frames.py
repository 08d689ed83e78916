"""Wire format for message keys and values: a zero magic byte, a four-byte schema ID, then the Avro payload."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC = b"\x00"

# Error codes for frames that can't be decoded, in validation order.
SHORT = "short"
BAD_MAGIC = "magic"
UNKNOWN_SCHEMA = "schema"
BAD_BODY = "body"

# Error code for a possibly valid frame whose schema version has no common column type with earlier versions.
SCHEMA_CONFLICT = "clash"

Schema = TypeVar("Schema")


def header(schema_id: int) -> bytes:
    """Build the frame header for a schema ID."""
    return MAGIC + (schema_id & 0xFFFFFFFF).to_bytes(4, "big")


def index_schemas_by_header(schemas: Mapping[int, Schema]) -> dict[bytes, Schema]:
    """Index schemas by frame header, skipping IDs that don't fit in a signed 32-bit integer."""
    return {
        header(id_): schema
        for id_, schema in schemas.items()
        if -(2**31) <= id_ < 2**31
    }


def extract_header(frame: Column) -> Column:
    """Return the frame header, or null if it is incomplete."""
    return F.when(F.length(frame) >= HEADER_BYTES, F.substring(frame, 1, HEADER_BYTES))


def _read_header_int(frame: Column, start: int, size: int) -> Column:
    return F.conv(F.hex(F.substring(extract_header(frame), start, size)), 16, 10).cast(
        "bigint"
    )


def magic(frame: Column) -> Column:
    """Return the magic byte as an integer from 0 to 255, or null if the header is incomplete."""
    return _read_header_int(frame, 1, 1).cast("int")


def schema_id(frame: Column) -> Column:
    """Return the signed schema ID, or null if the header is incomplete."""
    return F.shiftright(F.shiftleft(_read_header_int(frame, 2, 4), 32), 32)


def payload(frame: Column) -> Column:
    """Return the possibly empty payload that follows the header."""
    return F.substr(frame, F.lit(HEADER_BYTES + 1))


def split_frame(frame: Column) -> Column:
    """Split a frame into a struct of ``magic``, ``schema_id`` and ``payload``."""
    return F.struct(
        magic(frame).alias("magic"),
        schema_id(frame).alias("schema_id"),
        payload(frame).alias("payload"),
    )


def get_header_error(
    frame: Column,
    known_headers: Iterable[bytes],
    conflict_headers: Iterable[bytes] = (),
) -> Column:
    """Return the error code of the first failed header check, or null for a valid header or a null frame."""
    return (
        F.when(F.length(frame) < HEADER_BYTES, SHORT)
        .when(F.substring(frame, 1, 1) != F.lit(MAGIC), BAD_MAGIC)
        .when(extract_header(frame).isin(*conflict_headers), SCHEMA_CONFLICT)
        .when(
            frame.isNotNull() & ~extract_header(frame).isin(*known_headers),
            UNKNOWN_SCHEMA,
        )
    )


def lower_hex(value: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(value))
