"""Decode a column of Avro records.

Spark's built-in ``from_avro`` requires an extra JAR, supports one schema per column and accepts invalid UTF-8.
This decoder uses each record's writer schema and validates strictly. It is vectorized: each field is read
for all records in an Arrow batch at once, so the Python overhead is per batch rather than per record.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.functions.avro_schema import AvroType
from rowtide.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__, AvroType.__module__)

_DECIMAL_BYTES = 16

# Matches well-formed UTF-8 byte sequences, as defined by the Unicode standard.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2})*\z"
)


def decode_avro(
    data: Column, schemas: Mapping[bytes, AvroType], result_type: StructType
) -> Column:
    """Decode prefixed Avro records into structs of ``result_type``, looking up each writer schema by its prefix.

    Fields are matched by name: those missing from the writer schema are null, and those missing from ``result_type``
    are validated but not returned. The struct is null if the prefix is unknown or the record is truncated or invalid.
    """

    @F.arrow_udf(result_type)
    def decode_records(batch: pa.Array) -> pa.Array:
        return decode_batch(batch, schemas, to_arrow_type(result_type))

    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and decodes twice.
    return decode_records.asNondeterministic()(data)


def decode_batch(
    batch: pa.Array, schemas: Mapping[bytes, AvroType], target_type: pa.StructType
) -> pa.Array:
    """Decode a single Arrow batch. See :func:`decode_avro` for details."""
    reader = _BatchReader(batch)
    chunks = [pa.nulls(1, target_type)]
    take_indices = np.zeros(len(batch), np.int64)
    for prefix, schema in schemas.items():
        rows = np.flatnonzero(pc.starts_with(batch, prefix).fill_null(False))
        take_indices[rows] = sum(map(len, chunks)) + np.arange(len(rows))
        reader.at[rows] += len(prefix)
        chunks.append(reader.read(schema, target_type, rows))
    return pa.concat_arrays(chunks).take(np.where(reader.sound, take_indices, 0))


class _BatchReader:
    """Vectorized Avro reader with one cursor per record.

    Each read method consumes the next value of the records indexed by ``rows``. A malformed record is marked
    invalid and its cursor moves to the end of the record, so later reads return safe placeholder values.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(_DECIMAL_BYTES, np.uint8)]
        )
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.sound = np.ones(len(payloads), bool)

    def read(
        self, schema: AvroType, target_type: pa.DataType | None, rows: np.ndarray
    ) -> pa.Array | None:
        """Decode values of type ``schema`` as ``target_type``, or only validate them if ``target_type`` is None."""
        if not len(rows) or schema.kind == "null":
            return None if target_type is None else pa.nulls(len(rows), target_type)
        if schema.kind == "record":
            return self._record(schema, target_type, rows)
        if schema.kind == "union":
            return self._union(schema, target_type, rows)
        if schema.kind in ("array", "map"):
            return self._collection(schema, target_type, rows)
        values = self._scalar(schema, rows)
        return None if target_type is None else values.cast(target_type, safe=False)

    def _record(
        self, schema: AvroType, target_type: pa.DataType | None, rows: np.ndarray
    ) -> pa.Array | None:
        types = {field.name: field.type for field in target_type or ()}
        arrays = {
            name: self.read(field, types.get(name), rows)
            for name, field in zip(schema.names, schema.children)
        }
        return _build_struct_array(arrays, target_type, len(rows))

    def _union(
        self, schema: AvroType, target_type: pa.DataType | None, rows: np.ndarray
    ) -> pa.Array | None:
        tags = self._within(rows, 0, len(schema.children) - 1)
        branches = [
            tag for tag, branch in enumerate(schema.children) if branch.kind != "null"
        ] or [0]

        def read_branch(tag: int, branch_type: pa.DataType | None) -> pa.Array | None:
            in_branch = tags == tag
            values = self.read(schema.children[tag], branch_type, rows[in_branch])
            if values is None or in_branch.all():
                return values
            return values.take(pa.array(np.cumsum(in_branch) - 1, mask=~in_branch))

        if len(branches) == 1:
            return read_branch(branches[0], target_type)
        types = {field.name: field.type for field in target_type or ()}
        members = zip(schema.spark_type.names, branches)
        structs = _build_struct_array(
            {name: read_branch(tag, types.get(name)) for name, tag in members},
            target_type,
            len(rows),
        )
        return (
            None
            if structs is None
            else pc.if_else(np.isin(tags, branches), structs, None)
        )

    def _collection(
        self, schema: AvroType, target_type: pa.DataType | None, rows: np.ndarray
    ) -> pa.Array | None:
        """Read arrays or maps one item position at a time across all records, then regroup the items by record."""
        item_type = None if target_type is None else target_type.field(0).type
        item_chunks, parent_chunks = [], []
        active = np.arange(len(rows))
        remaining = np.zeros(len(rows), np.int64)
        while len(active):
            at_block_start = active[remaining[active] == 0]
            bytes_left = self._room(rows[at_block_start])
            counts = self._within(rows[at_block_start], -bytes_left, bytes_left)
            self._long(rows[at_block_start[counts < 0]])
            remaining[at_block_start] = np.abs(counts)
            active = active[(remaining[active] > 0) & self.sound[rows[active]]]
            remaining[active] -= 1
            item_chunks.append(self.read(schema.children[0], item_type, rows[active]))
            parent_chunks.append(active)
        if target_type is None:
            return None
        parent_indices = np.concatenate(parent_chunks)
        order = np.argsort(parent_indices, kind="stable")
        offsets = pa.py_buffer(
            np.searchsorted(parent_indices[order], np.arange(len(rows) + 1)).astype(
                np.int32
            )
        )
        grouped_items = pa.concat_arrays(item_chunks).take(order)
        return pa.Array.from_buffers(
            target_type, len(rows), [None, offsets], children=[grouped_items]
        )

    def _scalar(self, schema: AvroType, rows: np.ndarray) -> pa.Array:
        match schema.kind:
            case "int":
                numbers = self._within(rows, -(2**31), 2**31 - 1).astype(np.int32)
                return pa.array(numbers).view(to_arrow_type(schema.spark_type))
            case "long":
                limit = 2**63 // 1000
                numbers = (
                    self._within(rows, -limit, limit) * 1000
                    if schema.in_millis
                    else self._long(rows)
                )
                return pa.array(numbers).view(to_arrow_type(schema.spark_type))
            case "enum":
                return pa.array(schema.names).take(
                    self._within(rows, 0, len(schema.names) - 1)
                )
            case "boolean":
                flags = self.data[self._span(rows, 1)[0]]
                self._reject(rows[flags > 1])
                return pa.array(flags == 1)
            case "float" | "double":
                width = 4 if schema.kind == "float" else 8
                starts, _ = self._span(rows, width)
                return pa.array(
                    self.data[starts[:, None] + np.arange(width)]
                    .view(f"<f{width}")
                    .ravel()
                )
        starts, stops = self._span(
            rows, schema.size if schema.kind == "fixed" else self._long(rows)
        )
        if isinstance(schema.spark_type, DecimalType):
            return self._decimal(schema.spark_type, rows, starts, stops)
        buffers = [
            None,
            pa.py_buffer(np.column_stack([starts, stops])),
            pa.py_buffer(self.data),
        ]
        slices = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows) - 1, buffers)
        values = slices.take(np.arange(0, len(slices), 2))
        return self._text(values, rows) if schema.kind == "string" else values

    def _text(self, values: pa.Array, rows: np.ndarray) -> pa.Array:
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            valid = pc.match_substring_regex(values, _UTF8_PATTERN)
            self._reject(rows[~np.asarray(valid)])
            return pc.if_else(valid, values, b"").cast(pa.string())

    def _decimal(
        self,
        data_type: DecimalType,
        rows: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Array:
        """Convert variable-length big-endian two's complement values to Arrow's 16-byte little-endian decimals."""
        msb_offsets = np.maximum(starts, stops - _DECIMAL_BYTES)
        sign_bytes = np.where(self.data[msb_offsets] < 0x80, 0, 0xFF).astype(np.uint8)
        offsets = stops[:, None] - 1 - np.arange(_DECIMAL_BYTES)
        value_bytes = np.where(
            offsets >= msb_offsets[:, None], self.data[offsets], sign_bytes[:, None]
        )
        buffers = [None, pa.py_buffer(value_bytes)]
        unscaled = pa.Array.from_buffers(pa.decimal128(38, 0), len(rows), buffers)
        low, high = (
            pa.scalar(sign * (10**data_type.precision - 1), unscaled.type)
            for sign in (-1, 1)
        )
        invalid = (starts == stops) | np.asarray(
            pc.or_(pc.less(unscaled, low), pc.greater(unscaled, high))
        )
        for i in np.flatnonzero(msb_offsets > starts):
            invalid[i] |= (self.data[starts[i] : msb_offsets[i]] != sign_bytes[i]).any()
        self._reject(rows[invalid])
        value_bytes[invalid] = 0
        return pa.Array.from_buffers(to_arrow_type(data_type), len(rows), buffers)

    def _long(self, rows: np.ndarray) -> np.ndarray:
        """Read zigzag varints: 7 bits per byte, least significant first, with the high bit as the continuation bit."""
        offsets = self.at[rows] + 1
        byte = self.data[offsets - 1]
        zigzag = (byte & 0x7F).astype(np.uint64)
        pending = np.flatnonzero(byte > 0x7F)
        for shift in range(7, 64, 7):
            if not len(pending):
                break
            byte = self.data[offsets[pending]]
            offsets[pending] += 1
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > (1 if shift == 63 else 0x7F)]
        self.at[rows] = offsets
        invalid = offsets > self.end[rows]
        invalid[pending] = True
        self._reject(rows[invalid])
        zigzag[invalid] = 0
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _within(
        self, rows: np.ndarray, low: int | np.ndarray, high: int | np.ndarray
    ) -> np.ndarray:
        numbers = self._long(rows)
        out_of_range = (numbers < low) | (numbers > high)
        self._reject(rows[out_of_range])
        return np.where(out_of_range, 0, numbers)

    def _span(
        self, rows: np.ndarray, sizes: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the cursors by ``sizes`` bytes and return the start and stop offsets."""
        starts = self.at[rows]
        out_of_bounds = (sizes < 0) | (sizes > self._room(rows))
        self.at[rows] = stops = starts + np.where(out_of_bounds, 0, sizes)
        self._reject(rows[out_of_bounds])
        return starts, stops

    def _room(self, rows: np.ndarray) -> np.ndarray:
        return self.end[rows] - self.at[rows]

    def _reject(self, rows: np.ndarray) -> None:
        self.sound[rows] = False
        self.at[rows] = self.end[rows]


def _build_struct_array(
    arrays: Mapping[str, pa.Array | None],
    target_type: pa.StructType | None,
    length: int,
) -> pa.Array | None:
    if target_type is None:
        return None
    children = [
        arrays[field.name] if field.name in arrays else pa.nulls(length, field.type)
        for field in target_type
    ]
    return pa.Array.from_buffers(target_type, length, [None], children=children)
