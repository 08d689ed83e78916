"""Generate a small dataset of edge cases. All names, addresses and corrupt bytes in it are synthetic.

Values are sampled from short lists, so ties, boundary timestamps, nulls, hot keys, unknown operation types and
redeliveries that conflict with the original record are all common.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.model import ROW_SCHEMAS, TABLES, topic_name
from rowtide.sources.dataset import LOG_NAMES, SCHEMAS
from tests.support.plain_avro import FrameCodec, write_long
from tests.support.tables import Row

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_MONEY_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}

# Each table's fields other than id, keyed by schema ID, oldest version first.
_VERSIONS = {
    "customers": {
        2: {"name": "string", "email": "string"},
        131: dict.fromkeys(["name", "email", "phone"], "string"),
    },
    "products": {-7: {"name": "string", "price": _MONEY_TYPE}},
    "orders": {
        70_000: {"customer_id": "long", "product_id": "long", "quantity": "int"},
        263: {"customer_id": "long", "product_id": "long", "quantity": ["int", "null"]},
    },
    "reviews": {
        8: {"product_id": "long", "stars": "int", "remark": "string"},
        77: {
            "product_id": "long",
            "stars": "long",
            "remark": "string",
            "lang": "string",
        },
        300: {
            "lang": "string",
            "product_id": "long",
            "stars": "long",
            "tip": _MONEY_TYPE,
        },
    },
}

_TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    " Ann ",
    "Zoë",
    "Zoë",
    'a"b\t\n\\',
    "\U0001f600" * 100,
    "x" * 101,
    "\0",
]
_EMAILS = [None, None, "", "  ", "\ta@example.com", "É@example.com", "é@example.com"]
_PRICES = [
    None,
    *map(
        Decimal,
        [
            "0.00",
            "-0.01",
            "1.27",
            "1.28",
            "-1.28",
            "-1.29",
            "99999999.99",
            "-99999999.99",
        ],
    ),
]
_QUANTITIES = [None, 0, 1, 1, 2, 5, -3, 64, 2**31 - 1, -(2**31)]
_NUMBER_TEXTS = [
    *[
        None,
        None,
        "1",
        "2",
        "3",
        " 7 ",
        "+5",
        "-0",
        "0" * 50 + "12",
        "2147483647",
        "-2147483648",
        "2147483648",
    ],
    *[
        "",
        " ",
        "-",
        ".",
        "+.5",
        "7.",
        "1.005",
        "-1.005",
        "1.00" + "4" + "9" * 50,
        "99999999.994",
        "99999999.995",
    ],
    *["1,5", "1e2", "1.2.3", "- 1", "\t1", "1\n", "٣", "3 pcs", "NaN", "9" * 60],
]

# Timestamps that jobs use as cutoffs, and offsets that fall on, just before and just after other time boundaries.
_CHANGE_DAYS = (
    "09-29 10-06 10-09T12 10-12 10-13 10-19T22 10-20 10-31T23 11-01 11-03 11-17".split()
)
_LANDING_DAYS = [
    "2024-10-20T22",
    "2024-10-27T00",
    "2024-10-27T01",
    "2024-11-03T23",
    "2025-03-30T01",
]
_TIME_STEPS = [
    timedelta(minutes=minutes, microseconds=us)
    for minutes in (0, 0, 10, 30, 60, 180)
    for us in (-1, 0, 0, 1)
]


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))]
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence[Row]]) -> str:
    """Write a complete data directory; tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, name: str, rows: Sequence[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[name])), path)


def parquet_bytes(rows: Sequence[Row], ddl: str, **options: object) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(ddl)), sink, **options)
    return sink.getvalue()


def record(name: str, fields: Mapping[str, object]) -> dict:
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": key, "type": dtype} for key, dtype in fields.items()],
    }


def envelope_schema(row_fields: Mapping[str, object]) -> dict:
    value_fields = {"id": "long"}
    value_fields |= {
        name: dtype if isinstance(dtype, list) else ["null", dtype]
        for name, dtype in row_fields.items()
    }
    source_fields = {
        **dict.fromkeys(["version", "connector", "name"], "string"),
        **{
            "ts_ms": "long",
            "snapshot": ["string", "null"],
            "db": "string",
            "sequence": ["null", "string"],
        },
        **dict.fromkeys(["schema", "table"], "string"),
        **dict.fromkeys(["txId", "lsn", "xmin"], ["null", "long"]),
    }
    fields = {
        "before": ["null", record("Value", value_fields)],
        "after": ["null", "Value"],
        "source": record("Source", source_fields),
        "op": "string",
        "ts_ms": ["null", "long"],
        "transaction": [
            "null",
            record("block", {"id": "string", "total_order": "long"}),
        ],
    }
    return record("Envelope", fields)


def envelope(
    op: str,
    before: Row | None = None,
    after: Row | None = None,
    ts_ms: int | None = None,
    **source,
) -> dict:
    defaults = {
        "version": "2.4.2",
        "connector": "postgresql",
        "name": "mydatabase",
        "db": "mydatabase",
    }
    source = {
        **defaults,
        "schema": "public",
        "table": "any",
        "ts_ms": source.pop("commit_ms", 0),
        **source,
    }
    return {
        "op": op,
        "before": before,
        "after": after,
        "ts_ms": ts_ms,
        "source": source,
    }


def schema_versions() -> list[Row]:
    rows = []
    for table_index, (table, versions) in enumerate(_VERSIONS.items()):
        rows.append(
            (
                1000 + table_index,
                f"{topic_name(table)}-key",
                1,
                record("Key", {"id": "long"}),
            )
        )
        for version_no, (schema_id, fields) in enumerate(versions.items(), start=1):
            rows.append(
                (
                    schema_id,
                    f"{topic_name(table)}-value",
                    version_no,
                    envelope_schema(fields),
                )
            )
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "version_no": version_no,
            "schema_json": json.dumps(schema),
        }
        for schema_id, subject, version_no, schema in rows
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    rng = _RandomDataGenerator(seed)
    tables = {
        "schema_versions": schema_versions(),
        "topic_messages": rng.messages(1500),
        "pending_inserts": [
            rng.pending(seq) for seq in rng.sample(range(-50, 5000), 900)
        ],
        "lake_orders": [rng.landed("orders") for _ in range(500)],
        "lake_objects": rng.objects(120),
        "db_customers_old": rng.dump("customers"),
    }
    for table in TABLES:
        tables[f"db_{table}"] = rng.dump(table)
        tables[LOG_NAMES[table]] = rng.log(table, 1500 if table == "orders" else 400)
    tables["lake_positions"] = [
        row for message in tables["topic_messages"] for row in rng.landings(message)
    ]
    tables["snap_positions"] = [
        {"table_name": name, "lsn": 1500, "taken_ts": rng.moment()}
        for name in TABLES[::2]
    ]
    tables["snap_rows"] = [
        row | {"table_name": rng.choice(TABLES)} for row in rng.log("parents", 300)
    ]
    tables["reload_changes"] = list(map(rng.reload, rng.log("parents", 900)))
    return tables


class _RandomDataGenerator(Random):
    def key(self, table: str) -> int:
        """Return a random ID, skewed so that about a third of calls return the same hot key."""
        return (
            1
            if self.random() < 1 / 3
            else self.randint(-2, 500 if table == "orders" else 60)
        )

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def moment(
        self, base_times: Sequence[str] = tuple(f"2025-{day}" for day in _CHANGE_DAYS)
    ) -> datetime:
        return datetime.fromisoformat(self.choice(base_times)).replace(
            tzinfo=UTC
        ) + self.choice(_TIME_STEPS)

    def email(self) -> str | None:
        if self.random() < 0.6:
            return self.choice(_EMAILS[:4] if self.random() < 0.95 else _EMAILS)
        return self.choice(["u{}@example.com", " U{}@Example.com "]).format(
            self.randrange(250)
        )

    def image(self, key: int) -> Row:
        return {
            **{
                name: self.choice(_TEXTS)
                for name in ("name", "phone", "remark", "lang")
            },
            **{name: self.choice(_PRICES) for name in ("price", "tip")},
            **{name: self.choice(_QUANTITIES) for name in ("quantity", "stars")},
            **{
                name: self.maybe(self.key("parents"))
                for name in ("customer_id", "product_id")
            },
            "id": key,
            "email": self.email(),
        }

    def dump(self, table: str) -> list[Row]:
        return [
            self.image(key)
            for key in {
                self.key(table) for _ in range(600 if table == "orders" else 120)
            }
        ]

    def log(self, table: str, num_rows: int) -> list[Row]:
        rows: list[Row] = []
        for seq in self.sample(range(-100, 100_000), num_rows):
            row = {
                **self.image(self.key(table)),
                "lsn": self.randrange(-5, 3000),
                "tx_id": self.maybe(
                    self.choice(
                        [
                            7,
                            self.randrange(60),
                            self.randrange(3000),
                            self.randrange(3000),
                        ]
                    )
                ),
                "op": self.choice(["c"] * 9 + ["u"] * 5 + ["d"] * 3 + ["r", "D", ""]),
                "commit_ts": self.moment(),
            }
            if rows and self.random() < 0.3:
                original = self.choice(rows)
                columns = self.choice(
                    [
                        original.keys(),
                        ("id", "lsn"),
                        original.keys() - {"lsn"},
                        ("id", "customer_id", "op"),
                    ]
                )
                row |= {name: original[name] for name in columns}
            rows.append({**row, "seq": seq, "captured_ts": self.moment()})
        return rows

    def reload(self, change: Row) -> Row:
        overrides = {
            "op": "t" if self.random() < 0.05 else change["op"],
            "id": self.maybe(change["id"]),
        }
        return (
            change
            | overrides
            | {
                "lsn": change["lsn"] // 30,
                "table_name": self.choice(["orders", "Orders", "a/b", ""]),
            }
        )

    def landings(self, message: Row) -> list[Row]:
        rows = []
        for _ in range(self.choice([0, 1, 1, 1, 2])):
            position_override = self.choice(
                [{}] * 30
                + [{"msg_offset": -1}, {"partition_no": 9}, {"topic": "other"}]
            )
            metadata = {
                "destination": self.choice(["lake"] * 5 + ["quarantine", "Lake"]),
                "ingestion_ts": self.moment(),
            }
            rows.append(message | position_override | metadata)
        return rows

    def pending(self, seq: int) -> Row:
        return {
            **self.image(seq),
            **{
                name: self.choice(_NUMBER_TEXTS)
                for name in ("price_text", "quantity_text")
            },
            **{
                name: self.maybe(self.choice([1, self.randrange(300)]))
                for name in ("customer_id", "product_id")
            },
            "seq": seq,
            "table_name": self.choice([*TABLES * 6, "Orders", "orders ", ""]),
        }

    def landed(self, table: str) -> Row:
        image = self.image(self.maybe(self.key(table)))
        if self.random() < 0.5:
            image |= {
                "customer_id": 1,
                "product_id": self.choice([None, 1]),
                "quantity": 2,
            }
        return {
            **({} if self.random() < 0.1 else image),
            "ingestion_ts": self.moment(_LANDING_DAYS),
        }

    def damaged(self, frame: bytes) -> bytes | None:
        if self.random() < 0.7:
            return frame
        offset = self.randrange(5, len(frame))
        return self.choice(
            [
                None,
                frame[: self.randrange(6)],
                frame[:offset],
                frame + b"trailing bytes",
                b"\xff" + frame[1:],
                b"\x00"
                + self.choice(
                    [b"\xff\xff\xff\xfe", b"\x00\x00\x00\x02", b"\x00\x00\x03\xe8"]
                )
                + frame[5:],
                frame[:offset] + bytes([self.randrange(256)]) + frame[offset + 1 :],
                frame[:offset] + write_long(2**70) + frame[offset + 1 :],
            ]
        )

    def messages(self, num_changes: int) -> list[Row]:
        codec = FrameCodec(schema_versions())
        offsets = {}
        rows = []
        for _ in range(num_changes):
            table = self.choice(list(_VERSIONS))
            topic = topic_name(table)
            key = self.key("parents")
            op = self.choice("cuudr")
            change = envelope(
                op,
                before=self.maybe({"id": key}) if op == "d" else None,
                after=None if op == "d" else self.image(key),
                ts_ms=self.maybe(self.randrange(-5, 2**40)),
                commit_ms=self.randrange(-5, 2**40),
                lsn=self.maybe(self.choice([-(2**63), 2**63 - 1, *range(20)])),
                txId=self.maybe(self.randrange(99)),
            )
            value = codec.write(
                f"{topic}-value", change, self.choice(codec.ids(f"{topic}-value"))
            )
            msg_key = self.damaged(codec.write(f"{topic}-key", {"id": key}))
            topic_partition = (
                self.choice(
                    [topic] * 20 + [f"{topic}_archive", topic.upper(), f"{topic} "]
                ),
                self.randrange(3),
            )
            for msg_value in [self.damaged(value), None][: 2 if op == "d" else 1]:
                offsets[topic_partition] = offsets.get(
                    topic_partition, 10
                ) + self.choice([1] * 9 + [2, 1000])
                position = {
                    "topic": topic_partition[0],
                    "partition_no": topic_partition[1],
                    "msg_offset": offsets[topic_partition],
                }
                content = {
                    "msg_key": msg_key,
                    "msg_value": msg_value,
                    "msg_ts": self.moment(),
                    "ts_type": 0,
                }
                rows.append(position | content)
        return rows

    def objects(self, num_objects: int) -> list[Row]:
        invalid_keys = [
            "output/{}/_log/{}.parquet",
            "output/{}/_{}.parquet",
            "output/{}/{}.PARQUET",
        ]
        invalid_keys += [
            "output/{}_old/{}.parquet",
            "output/{}{}.parquet",
            "checkpoints/{}/{}.parquet",
        ]
        valid_keys = [
            "output/{}/part-{}.parquet",
            "output/{}/day=1/～{}.parquet",
            "output/{}/day=1/\U0001f600{}.parquet",
        ]
        rows = []
        for index in range(num_objects):
            table = self.choice(TABLES)
            columns = [*ROW_SCHEMAS[table].split(", "), "ingestion_ts timestamp"]
            columns += ["phone string"] * (table == "customers" and self.random() < 0.5)
            file_rows = [self.landed(table) for _ in range(self.choice([0, 1, 3, 40]))]
            ddl = ", ".join(self.sample(columns, len(columns)))
            content = parquet_bytes(
                file_rows,
                ddl,
                row_group_size=4,
                use_deprecated_int96_timestamps=self.random() < 0.3,
            )
            rows.append(
                {
                    "object_key": self.choice(valid_keys * 6 + invalid_keys).format(
                        topic_name(table), index
                    ),
                    "last_modified": datetime(
                        2025, 6, 1, 0, 0, self.randrange(4), tzinfo=UTC
                    ),
                    "file_bytes": self.choice(
                        [content] * 4 + [b"", content[:-9], b"not a Parquet file"]
                    ),
                }
            )
        return rows
