"""Test the Avro functions against known bytes, Apache Avro Java and a reference codec. Corrupt data is synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.functions import frames
from rowtide.functions.avro_decode import decode_avro, decode_batch
from rowtide.functions.avro_encode import with_avro
from rowtide.functions.avro_schema import (
    SchemaError,
    parse_schema,
    select_fields,
    widest_type,
)
from tests.support.plain_avro import Codec, write_long
from tests.support.shop import record
from tests.support.tables import collect_rows

DECIMAL_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}
POINT_SCHEMA = record(
    "Point", {"x": "int", "tags": {"type": "array", "items": ["null", "string"]}}
)
ALL_TYPES_SCHEMA = record(
    "Everything",
    {
        "flag": "boolean",
        "small": ["int", "null"],
        "large": ["null", "long"],
        "single": "float",
        "double": "double",
        "text": ["null", "string"],
        "raw": "bytes",
        "price": ["null", DECIMAL_TYPE],
        "rate": {
            "type": "fixed",
            "name": "Rate",
            "size": 18,
            "logicalType": "decimal",
            "precision": 18,
            "scale": 4,
        },
        "code": {"type": "fixed", "name": "Code", "size": 3},
        "suit": {
            "type": "enum",
            "name": "Suit",
            "symbols": ["clubs", "hearts", "spades"],
        },
        "points": {"type": "array", "items": POINT_SCHEMA},
        "named": ["null", {"type": "map", "values": ["null", "Point"]}],
    },
)

ints = st.integers(-(2**31), 2**31 - 1)
points = st.fixed_dictionaries(
    {"x": ints, "tags": st.lists(st.none() | st.text(), max_size=3)}
)
all_types_records = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "small": st.none() | ints,
        "large": st.none() | st.integers(-(2**63), 2**63 - 1),
        "single": st.floats(width=32, allow_nan=False),
        "double": st.floats(allow_nan=False),
        "text": st.none() | st.text(),
        "raw": st.binary(max_size=200),
        "price": st.none() | st.decimals("-99999999.99", "99999999.99", places=2),
        "rate": st.decimals(-(10**13), 10**13, places=4),
        "code": st.binary(min_size=3, max_size=3),
        "suit": st.sampled_from(["clubs", "hearts", "spades"]),
        "points": st.lists(points, max_size=3),
        "named": st.none()
        | st.dictionaries(st.text(), st.none() | points, max_size=3).map(
            lambda d: list(d.items())
        ),
    }
)


def decode(schema, bodies, fields=None):
    parsed = parse_schema(json.dumps(schema))
    target_type = (
        parsed.spark_type
        if fields is None
        else select_fields(parsed.spark_type, fields)
    )
    decoded = decode_batch(
        pa.array(bodies, pa.binary()), {b"": parsed}, to_arrow_type(target_type)
    )
    decoded.validate(full=True)
    return decoded.to_pylist()


def encode(spark, schema, records):
    parsed = parse_schema(json.dumps(schema))
    table = pa.table({"value": pa.array(records, to_arrow_type(parsed.spark_type))})
    df = spark.createDataFrame(table, StructType().add("value", parsed.spark_type))
    return with_avro(
        df, "body", {name: F.col("value")[name] for name in parsed.names}, parsed
    ).select("body")


@settings(deadline=None, database=None)
@given(st.lists(all_types_records, max_size=5))
def test_decodes_all_types(records):
    assert (
        decode(
            ALL_TYPES_SCHEMA,
            [Codec(ALL_TYPES_SCHEMA).write(value) for value in records],
        )
        == records
    )


@settings(deadline=None, database=None, max_examples=60)
@given(all_types_records, st.binary(min_size=1, max_size=3))
def test_matches_reference_decoder_for_corruption_at_every_offset(value, junk):
    codec = Codec(ALL_TYPES_SCHEMA)
    body = codec.write(value)
    offsets = range(len(body))
    bodies = [body[:offset] for offset in offsets] + [
        body[:offset] + junk + body[offset + 1 :] for offset in offsets
    ]
    expected = [codec.read(corrupt_body) for corrupt_body in bodies]
    assert repr(decode(ALL_TYPES_SCHEMA, bodies)) == repr(expected)
    assert decode(ALL_TYPES_SCHEMA, bodies, ["suit"]) == [
        row and {"suit": row["suit"]} for row in expected
    ]


def test_all_types_round_trip_with_minimal_encoding(spark):
    records = []
    settings(database=None, deadline=None)(
        given(all_types_records)(lambda value: records.append(value))
    )()
    boundaries = [
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    records += [
        {**records[0], "large": boundary}
        for boundary in [*boundaries, 2**63 - 1, -(2**63)]
    ]
    records.append({**records[0], "text": "é" * 40_000})

    encoded_df = encode(spark, ALL_TYPES_SCHEMA, records)
    assert [row["body"] for row in collect_rows(encoded_df)] == [
        Codec(ALL_TYPES_SCHEMA).write(value) for value in records
    ]
    parsed = parse_schema(json.dumps(ALL_TYPES_SCHEMA))
    decoded_df = encoded_df.select(
        decode_avro(F.col("body"), {b"": parsed}, parsed.spark_type).alias("value")
    )
    assert [row["value"] for row in collect_rows(decoded_df)] == records


def test_java_avro_round_trip_preserves_bytes(spark):
    value = {
        **{
            "flag": True,
            "small": -(2**31),
            "large": 2**63 - 1,
            "single": 1.5,
            "double": -0.1,
            "text": "Łucja",
        },
        **{
            "raw": b"\x00\xff",
            "price": Decimal("1.28"),
            "rate": Decimal("-7.0001"),
            "code": b"abc",
            "suit": "spades",
        },
        **{"points": [{"x": 64, "tags": [None, ""]}], "named": [("only", None)]},
    }
    body = collect_rows(encode(spark, ALL_TYPES_SCHEMA, [value]))[0]["body"]
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    datum = avro.generic.GenericDatumReader(schema).read(
        None, avro.io.DecoderFactory.get().binaryDecoder(body, None)
    )
    avro.generic.GenericDatumWriter(schema).write(
        datum, avro.io.EncoderFactory.get().directBinaryEncoder(sink, None)
    )
    assert (datum.get("large"), datum.get("text").toString(), datum.get("double")) == (
        2**63 - 1,
        "Łucja",
        -0.1,
    )
    assert bytes(sink.toByteArray()) == body
    assert decode(ALL_TYPES_SCHEMA, [body]) == [value]


def test_matches_bytes_written_by_java_avro(spark):
    row_schema = record(
        "Value",
        {"id": "int", "name": ["null", "string"], "price": ["null", DECIMAL_TYPE]},
    )
    source_schema = record("Source", {"lsn": ["null", "long"]})
    image_fields = {"before": ["null", row_schema], "after": ["null", "Value"]}
    schema = record(
        "Envelope",
        {
            **image_fields,
            "source": source_schema,
            "op": "string",
            "ts_ms": ["null", "long"],
        },
    )
    product = {"id": 1, "name": "lamp", "price": Decimal("999.99")}
    value = {
        "before": None,
        "after": product,
        "source": {"lsn": 50},
        "op": "r",
        "ts_ms": 1000,
    }
    body = bytes.fromhex("00020202086c616d70020601869f0264027202d00f")
    assert decode(schema, [body]) == [value]
    assert collect_rows(encode(spark, schema, [value])) == [{"body": body}]


def test_encodes_string_literals_of_any_length(spark):
    value = {"empty": "", "short": "é" * 31 + "'", "long": "é" * 32, "number": "7"}
    schema = record(
        "Constants", {"empty": "string", "short": ["null", "string"], "long": "string"}
    )
    body = (
        with_avro(spark.range(1), "body", value, parse_schema(json.dumps(schema)))
        .first()
        .body
    )
    assert body == Codec(schema).write(value)
    with pytest.raises(SchemaError, match="given as text"):
        with_avro(
            spark.range(1),
            "body",
            value,
            parse_schema(json.dumps(record("Count", {"number": "long"}))),
        )


def test_date_and_timestamp_logical_types(spark):
    logical_types = {
        "at_ms": "timestamp-millis",
        "at_us": "timestamp-micros",
        "wall": "local-timestamp-micros",
    }
    fields = {
        name: {"type": "long", "logicalType": logical_type}
        for name, logical_type in logical_types.items()
    }
    schema = record("Times", {"day": {"type": "int", "logicalType": "date"}, **fields})
    value = {
        "day": date(1969, 12, 30),
        "at_ms": datetime(1969, 12, 31, 23, 59, 59, 997_000, UTC),
        "at_us": datetime(1970, 1, 1, 0, 0, 1, 4, UTC),
        "wall": datetime(1970, 1, 1, 0, 0, 0, 5),
    }
    body = b"".join(map(write_long, [-2, -3, 1_000_004, 5]))
    assert decode(schema, [body, b"\x00" + write_long(2**62) + b"\x00\x00"]) == [
        value,
        None,
    ]
    assert collect_rows(encode(spark, schema, [value])) == [{"body": body}]


@pytest.mark.parametrize("scale", [0, 10, 38])
def test_max_precision_decimals_round_trip(spark, scale):
    schema = record(
        "Wide", {"amount": {**DECIMAL_TYPE, "precision": 38, "scale": scale}}
    )
    numbers = [
        sign * n
        for n in (0, 1, 127, 128, 129, 2**63, 2**64, 2**64 + 1, 10**38 - 1)
        for sign in (1, -1)
    ]
    values = [{"amount": Decimal(f"{number}e-{scale}")} for number in numbers]
    unscaled_bytes = [
        number.to_bytes(max(number, ~number).bit_length() // 8 + 1, signed=True)
        for number in numbers
    ]
    bodies = [write_long(len(raw)) + raw for raw in unscaled_bytes]
    assert [
        row["body"] for row in collect_rows(encode(spark, schema, values))
    ] == bodies
    assert decode(schema, bodies) == values


def test_decodes_multi_type_unions_and_size_prefixed_blocks():
    schema = record(
        "Mixed",
        {
            "either": ["string", "null", "long"],
            "numbers": {"type": "array", "items": "int"},
        },
    )
    two_blocks = b"".join(map(write_long, [-2, 2, 7, 8, 1, 9, 0]))
    assert decode(
        schema, [b"\x00\x02a" + two_blocks, b"\x02\x00", b"\x04\x06\x00", b"\x06\x00"]
    ) == [
        {"either": {"member0": "a", "member1": None}, "numbers": [7, 8, 9]},
        {"either": None, "numbers": []},
        {"either": {"member0": None, "member1": 3}, "numbers": []},
        None,
    ]


@pytest.mark.parametrize(
    "text",
    [b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82", b"ok\n\x80"],
)
def test_invalid_utf8_nulls_only_the_affected_record(text):
    bodies = [
        write_long(len(raw)) + raw for raw in ("€\U0010ffff\n".encode(), text, b"")
    ]
    assert decode(record("Text", {"text": "string"}), bodies) == [
        {"text": "€\U0010ffff\n"},
        None,
        {"text": ""},
    ]


def test_null_empty_and_malformed_bodies_decode_to_null():
    schema = record("Text", {"text": "string"})
    assert (
        decode(schema, [None, b"", write_long(2**62), write_long(-1), b"\xff" * 40])
        == [None] * 5
    )
    assert decode(schema, [None]) == [None]


def test_null_in_required_field_raises_instead_of_producing_tombstone(spark):
    with pytest.raises(Exception, match="record.id must not be null"):
        collect_rows(encode(spark, record("Key", {"id": "long"}), [{"id": None}]))


def test_named_types_resolve_within_their_namespace():
    inner = {**record("Part", {"number": "int"}), "namespace": "other"}
    fields = {
        "a": record("Part", {"text": "string"}),
        "b": inner,
        "c": "Part",
        "d": "other.Part",
        "e": "shop.Part",
    }
    parsed = parse_schema(json.dumps({**record("Whole", fields), "namespace": "shop"}))
    assert [field.dataType.names[0] for field in parsed.spark_type] == [
        "text",
        "number",
        "text",
        "number",
        "text",
    ]


@pytest.mark.parametrize(
    "text", ["", "{}", '"long"', json.dumps(record("Node", {"next": ["null", "Node"]}))]
)
def test_rejects_invalid_or_unsupported_schemas(text):
    with pytest.raises(SchemaError):
        parse_schema(text)


def test_widest_type(spark):
    old_schema = StructType.fromDDL("a int, b decimal(10,2), gone string, c array<int>")
    new_schema = StructType.fromDDL(
        "added date, c array<float>, b decimal(6,4), a bigint"
    )
    expected_ddl = "a bigint, b decimal(12,4), gone string, c array<double>, added date"
    assert widest_type(old_schema, new_schema) == StructType.fromDDL(expected_ddl)
    assert widest_type(DecimalType(4, 2), IntegerType()) == DecimalType(12, 2)
    for incompatible_type in (StringType(), DoubleType(), DecimalType(38, 30)):
        with pytest.raises(SchemaError):
            widest_type(incompatible_type, LongType())


def test_split_frame_and_header_errors(spark):
    values = [
        None,
        b"",
        b"\x00\x00",
        b"\x00\x00\x00\x01\x02",
        b"\xff\xff\xff\xff\xfe!",
        frames.header(-2) + b"ab",
    ]
    df = spark.createDataFrame(pa.table({"frame": pa.array(values, pa.binary())}))
    schemas = frames.index_schemas_by_header(
        {258: "in use", 2**32 - 2: "too large to be named"}
    )
    actual = df.select(
        frames.split_frame(F.col("frame")),
        frames.get_header_error(F.col("frame"), schemas),
    ).collect()
    assert [(*parts, error) for parts, error in actual] == [
        (None, None, None, None),
        (None, None, b"", "short"),
        (None, None, b"", "short"),
        (0, 258, b"", None),
        (255, -2, b"!", "magic"),
        (0, -2, b"ab", "schema"),
    ]
