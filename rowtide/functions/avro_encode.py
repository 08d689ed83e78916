"""Encode columns as Avro with Spark's built-in functions, so that publishing runs entirely in the JVM.

Spark's ``to_avro`` requires an extra JAR. This module encodes a record as a single ``concat`` of its encoded fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.avro_schema import AvroType, SchemaError

# Maps field names to values. A nested record is a struct column or a nested mapping. Prefer passing constant
# strings as ``str``, so they are encoded once rather than per row.
Fields = Mapping[str, "Column | str | Fields"]

_MAX_LONG_DIGITS = 18
_MAX_ONE_BYTE_VARINT = 63
_CONTINUATION_BITS = 0x8080808080808080 - 2**64


def with_avro(
    df: DataFrame,
    name: str,
    fields: Fields,
    schema: AvroType,
    prefix: bytes = b"",
    where: Column | None = None,
) -> DataFrame:
    """Add a column ``name`` containing ``prefix`` followed by the shortest Avro encoding of ``fields`` for ``schema``.

    Missing fields are written as null. A null in a non-nullable field fails the job, because a null message
    would be interpreted as a tombstone. The column is null only for rows that don't satisfy ``where``.
    """
    input_cols: dict[str, Column] = {}

    def bind(value: Column | str | Fields) -> str | bytes | dict:
        if isinstance(value, Mapping):
            return {field: bind(field_value) for field, field_value in value.items()}
        if isinstance(value, str) and len(value.encode()) <= _MAX_ONE_BYTE_VARINT:
            return value.encode()
        column = f"_field{len(input_cols)}"
        input_cols[column] = F.lit(value)
        return column

    columns = bind(fields)
    condition = None if where is None else bind(where)
    input_df = df.withColumns(input_cols)
    encoder = _RecordSqlEncoder(input_df.schema)
    message_sql = _concat_sql(
        [f"X'{prefix.hex()}'", *encoder.record(schema, columns, "record")]
    )
    if condition:
        message_sql = f"if({condition}, {message_sql}, NULL)"
    prepared_df = input_df.selectExpr(
        "*", *[f"{expr} AS {column}" for column, expr in encoder.shared.items()]
    )
    return prepared_df.selectExpr(
        *map(_quote_identifier, df.columns),
        f"{message_sql} AS {_quote_identifier(name)}",
    )


class _RecordSqlEncoder:
    """Generates SQL expressions that encode a record. Common subexpressions in ``shared`` are computed first."""

    def __init__(self, input_schema: StructType):
        self.inputs = input_schema
        self.shared: dict[str, str] = {}

    def record(self, schema: AvroType, columns: dict, path: str) -> list[str]:
        """Encode a record whose fields are given as input column names or, for short string literals, as bytes."""
        tag, record = _get_non_null_branch(schema, path)
        exprs = [tag]
        for name, field in zip(record.names, record.children):
            column = columns.get(name)
            if isinstance(column, dict):
                exprs += self.record(field, column, f"{path}.{name}")
            elif isinstance(column, bytes):
                exprs += _encode_string_literal(field, column, f"{path}.{name}")
            else:
                input_type = self.inputs[column].dataType if column else NullType()
                exprs.append(
                    self._nullable(field, column, input_type, f"{path}.{name}")
                )
        return exprs

    def _nullable(
        self, schema: AvroType, value: str, input_type: DataType, path: str
    ) -> str:
        null_tag = next(
            (
                tag
                for tag, branch in _get_tagged_branches(schema)
                if branch.kind == "null"
            ),
            None,
        )
        if NullType() in (input_type, schema.spark_type):
            if null_tag is None:
                raise SchemaError(f"{path} is required by the schema but has no value")
            return null_tag
        tag, branch = _get_non_null_branch(schema, path)
        non_null_sql = _concat_sql(
            [tag, *self._present(branch, value, input_type, path)]
        )
        return f"if({value} IS NULL, {null_tag or _raise_error_sql(f'{path} must not be null')}, {non_null_sql})"

    def _present(
        self, schema: AvroType, value: str, input_type: DataType, path: str
    ) -> list[str]:
        if schema.kind == "record":
            types = {field.name: field.dataType for field in input_type}
            return [
                self._nullable(
                    field,
                    f"{value}.{_quote_identifier(name)}",
                    types.get(name, NullType()),
                    f"{path}.{name}",
                )
                for name, field in zip(schema.names, schema.children)
            ]
        if schema.kind == "map":
            entry_type = (
                StructType()
                .add("key", input_type.keyType)
                .add("value", input_type.valueType)
            )
            return self._items(schema, f"map_entries({value})", entry_type, path)
        if schema.kind == "array":
            return self._items(schema, value, input_type.elementType, path)
        return self._scalar(
            schema, f"CAST({value} AS {schema.spark_type.simpleString()})", path
        )

    def _items(
        self, schema: AvroType, items: str, item_type: DataType, path: str
    ) -> list[str]:
        """Encode a collection as a single count-prefixed block, followed by the zero-count terminator."""
        item_sql = _ItemSqlEncoder(self.inputs)._nullable(
            schema.children[0], "item", item_type, f"{path}[]"
        )
        count_sql = _concat_sql(self._varint(f"size({items})", 32))
        block_sql = (
            f"aggregate({items}, {count_sql}, (done, item) -> concat(done, {item_sql}))"
        )
        return [f"if(size({items}) = 0, X'', {block_sql})", "X'00'"]

    def _scalar(self, schema: AvroType, value: str, path: str) -> list[str]:
        error_sql = _raise_error_sql(f"{path} does not fit its schema")
        match schema.kind:
            case _ if isinstance(schema.spark_type, DecimalType):
                return self._decimal(schema, value)
            case "int" | "long":
                return self._varint(
                    _to_numeric_sql(schema, value), 32 if schema.kind == "int" else 64
                )
            case "boolean":
                return [f"if({value}, X'01', X'00')"]
            case "float":
                return [
                    _little_endian(
                        f"java_method('java.lang.Float', 'floatToIntBits', {value})", 4
                    )
                ]
            case "double":
                return [
                    _little_endian(
                        f"java_method('java.lang.Double', 'doubleToLongBits', {value})",
                        8,
                    )
                ]
            case "enum":
                index_sql = f"array_position(array({', '.join(map(_text, schema.names))}), {value}) - 1"
                return [
                    f"if({index_sql} < 0, {error_sql}, {_concat_sql(self._varint(index_sql, 32))})"
                ]
            case "fixed":
                return [f"if(length({value}) = {schema.size}, {value}, {error_sql})"]
        return [*self._varint(f"octet_length({value})", 32), f"CAST({value} AS BINARY)"]

    def _varint(self, number: str, bits: int) -> list[str]:
        """Encode a zigzag varint: 7 bits per byte, least significant first, with the high bit as the continuation bit.

        The first eight bytes are packed into one 64-bit word, and the unused bytes are then shifted out.
        """
        zigzag = self._share(
            f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"
        )
        bit_groups = [
            f"{_shift_sql(zigzag, 56 - 15 * i)} & {0x7F << 56 - 8 * i}L"
            for i in range(min(bits // 7 + 1, 8))
        ]
        unused_bits = (
            f"shiftleft(int((56 - least(octet_length(bin({zigzag})), 56)) div 7), 3)"
        )
        word = f"shiftrightunsigned({' | '.join(bit_groups)} | {_CONTINUATION_BITS}L, {unused_bits})"
        if bits <= 56:
            return [f"unhex(hex({word} ^ 128L))"]
        # The lambda also makes Spark split the generated code into small methods; one method is too large for the JIT.
        high_byte = f"shiftrightunsigned({zigzag}, 56)"
        tail = f"get(transform(array({high_byte}), top -> unhex(hex(if(top < 128L, top, shiftleft(top, 8) | 1L)))), 0)"
        return [
            f"unhex(hex({word} ^ if({high_byte} = 0L, 128L, 0L)))",
            f"if({high_byte} = 0L, X'', {tail})",
        ]

    def _decimal(self, schema: AvroType, value: str) -> list[str]:
        """Encode the unscaled value as big-endian two's complement, using the fixed size or the minimum length."""
        digits = _unscaled_hex(schema.spark_type, value)
        if schema.kind == "fixed":
            return [
                f"unhex(right(lpad({digits}, {2 * schema.size + 32}, if({value} < 0, 'F', '0')), {2 * schema.size}))"
            ]
        minimal_bytes = self._share(
            f"unhex(regexp_replace({digits}, '^(00)+(?=[0-7])|^(FF)+(?=[89A-F])', ''))"
        )
        return [f"unhex(hex(2 * length({minimal_bytes})))", minimal_bytes]

    def _share(self, expr: str) -> str:
        column = f"_shared{len(self.shared)}"
        self.shared[column] = expr
        return column


class _ItemSqlEncoder(_RecordSqlEncoder):
    """Generates SQL for collection items, inlining subexpressions because lambda variables can't become columns."""

    def _share(self, expr: str) -> str:
        return expr


def _get_tagged_branches(schema: AvroType) -> list[tuple[str, AvroType]]:
    """Return an (encoded tag, type) pair for each union branch. A non-union type has one branch with an empty tag."""
    if schema.kind != "union":
        return [("X''", schema)]
    return [
        (f"X'{2 * index:02x}'", branch) for index, branch in enumerate(schema.children)
    ]


def _get_non_null_branch(schema: AvroType, path: str) -> tuple[str, AvroType]:
    branches = [
        (tag, branch)
        for tag, branch in _get_tagged_branches(schema)
        if branch.kind != "null"
    ]
    if len(branches) != 1:
        raise SchemaError(
            f"{path} is a union of several types, which can be read but not written"
        )
    return branches[0]


def _encode_string_literal(schema: AvroType, text: bytes, path: str) -> list[str]:
    tag, branch = _get_non_null_branch(schema, path)
    if branch.kind != "string":
        raise SchemaError(f"{path} is given as text, but its type is {branch.kind}")
    return [tag, f"X'{2 * len(text):02x}{text.hex()}'"]


def _to_numeric_sql(schema: AvroType, value: str) -> str:
    if schema.spark_type == DateType():
        return f"unix_date({value})"
    if schema.spark_type == TimestampType():
        value = f"unix_micros({value})"
    if schema.spark_type == TimestampNTZType():
        value = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {value})"
    return f"(({value} - pmod({value}, 1000)) div 1000)" if schema.in_millis else value


def _unscaled_hex(data_type: DecimalType, value: str) -> str:
    """Return SQL for a decimal's unscaled value in hex, as one 64-bit word or two if its precision requires it."""
    if data_type.precision <= _MAX_LONG_DIGITS:
        return f"lpad(hex(bigint({value} * {10**data_type.scale})), 16, '0')"
    pattern = f"S{'0' * (data_type.precision - data_type.scale)}.{'0' * data_type.scale}".rstrip(
        "."
    )
    unscaled = f"CAST(replace(to_char({value}, '{pattern}'), '.') AS DECIMAL(38, 0))"
    high = f"{unscaled} div {2**64} - int({unscaled} % {2**64} < 0)"
    low = f"string(pmod({unscaled}, {2**64}))"
    return f"concat(lpad(hex({high}), 16, '0'), lpad(conv({low}, 10, 16), 16, '0'))"


def _shift_sql(number: str, bits: int) -> str:
    return (
        f"shiftleft({number}, {bits})" if bits > 0 else f"shiftright({number}, {-bits})"
    )


def _little_endian(bits: str, width: int) -> str:
    digits = f"right(lpad(hex(bigint({bits})), 16, '0'), {2 * width})"
    return f"unhex(regexp_replace(reverse({digits}), '(.)(.)', '$2$1'))"


def _concat_sql(exprs: Iterable[str]) -> str:
    """Build a ``concat`` expression, merging adjacent literals because each argument costs one copy per row."""
    merged = []
    for is_literal, group in groupby(exprs, lambda expr: expr.startswith("X'")):
        merged += (
            [f"X'{''.join(expr[2:-1] for expr in group)}'"] if is_literal else group
        )
    return f"concat({', '.join(merged)})"


def _raise_error_sql(message: str) -> str:
    return f"raise_error({_text(message)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
