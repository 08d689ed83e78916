"""Convert legacy ARC files to WARC and read WARC files as a DataFrame. Each task streams whole files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm import files, records
from rowtide.llm.records import ArchiveError, ArcRecord
from rowtide.llm.shards import settle
from rowtide.operators.skew import skew_join, task_count
from rowtide.sources import folders

# The WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_BATCH_BYTES = 2**23
_BYTES_PER_ROW = 1024

_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "number": pa.int64(),
        "date": pa.string(),
        "url": pa.string(),
        "record_id": pa.string(),
        "digest": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "arc_path": pa.string(),
        "path": pa.string(),
        "arc_version": pa.int32(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each non-empty ``arc`` or ``warc`` file in ``folder``, gzipped or not."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def convert_arc(
    archives: DataFrame,
    out: str,
    min_revisit_bytes: int = 0,
    number_header: str | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Write a WARC file to the new directory ``out`` for each ARC file whose ``path`` is in ``archives``.

    The ARC file header becomes a ``warcinfo`` record, an HTTP response a ``response`` and anything else a
    ``resource``. Record ids are derived from the file path and record offset, so task retries are idempotent:
    they write the same bytes under the same name.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated across files: the first is
    kept in full and the rest become ``revisit`` records that reference it. They are ordered by the integer in the
    HTTP header ``number_header``, if the crawler numbered its captures, then by date, path and offset.

    Returns one row per file: ``arc_path``, the new ``path``, ``arc_version``, ``n_records``, ``n_revisits`` and
    ``error``. A corrupt file is converted up to the first error, which is reported in ``error``. Null paths,
    duplicate paths and other columns are ignored.
    """
    if folders.find(archives.sparkSession, out, "*.warc.gz"):
        raise FileExistsError(f"{out} holds WARC files already")
    paths = _repartition_archives(archives)
    converter = _Converter(
        folders.qualify_path(archives.sparkSession, out),
        min_revisit_bytes,
        number_header,
        gzip_level,
    )
    captures = settle(
        paths.mapInArrow(converter.index, from_arrow_schema(_CAPTURE_SCHEMA))
    )

    sort_key = F.struct(
        F.isnull("number").alias("last"),
        "number",
        "date",
        "path",
        "offset",
        "record_id",
        "url",
    )
    payloads = captures.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    original_cols = [
        F.col("first")[name].alias(f"first_{name}")
        for name in ("record_id", "url", "date")
    ]
    duplicates = settle(
        payloads.where(F.col("count") > 1).select("digest", *original_cols)
    )
    revisits = skew_join(captures, duplicates, ["digest"], "inner").where(
        F.col("record_id") != F.col("first_record_id")
    )
    revisits = revisits.select(
        "path", "offset", "first_record_id", "first_url", "first_date"
    )

    per_file = paths.groupBy("path").cogroup(revisits.groupBy("path"))
    return settle(
        per_file.applyInArrow(
            lambda file, file_revisits: converter.write(file, file_revisits),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the records of the WARC files whose ``path`` is in ``archives``. A corrupt file raises an error.

    Returns ``path``, the uncompressed ``offset``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``payload_digest``, all named ``fields``, the ``http_headers`` and the raw ``payload`` (empty for a revisit).
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _as_row(path, record)
            for path in _iter_paths(batches)
            for record in records.read_warc(path)
        )
        return _to_record_batches(rows, _RECORD_SCHEMA)

    return _repartition_archives(archives).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition the distinct paths explicitly so Spark doesn't coalesce them: they are tiny but costly to process."""
    paths = archives.select("path").where(F.isnotnull("path"))
    return paths.repartition(task_count(archives.sparkSession), "path").distinct()


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _as_row(path: str, record: records.WarcRecord) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = (
        records.split_http(record.block) if is_http else (b"", record.block)
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": (
            datetime.fromisoformat(fields["warc-date"]).astimezone(UTC)
            if "warc-date" in fields
            else None
        ),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "fields": fields,
        "http_headers": records.parse_header_fields(headers.partition(b"\n")[2]),
        "payload": payload,
    }


@dataclass(frozen=True)
class _Converter:
    """Two-pass ARC converter: the first pass indexes the payloads and the second writes the WARC files."""

    out: str
    min_revisit_bytes: int
    number_header: str | None
    gzip_level: int

    def index(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for path in _iter_paths(batches) for row in self._captures(path)),
            _CAPTURE_SCHEMA,
        )

    def _captures(self, path: str) -> Iterator[dict]:
        for record in _read_arc_until_error(path, []):
            headers, payload = records.split_http(record.content)
            if headers and len(payload) >= self.min_revisit_bytes:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "number": self._number(headers),
                    "date": _warc_date(record),
                    "url": _target_uri(record),
                    "record_id": _record_id(path, record.offset),
                    "digest": records.digest(payload),
                }

    def _number(self, headers: bytes) -> int | None:
        value = (
            records.parse_header_fields(headers).get(self.number_header.lower(), "")
            if self.number_header
            else ""
        )
        return (
            int(value)
            if value.removeprefix("-").isdecimal()
            and -(2**63) <= int(value[:21]) < 2**63
            else None
        )

    def write(self, file: pa.Table, revisits: pa.Table) -> pa.Table:
        path = file["path"][0].as_py()
        stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        filename = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
        originals_by_offset = {row["offset"]: row for row in revisits.to_pylist()}
        version, n_written, errors = None, 0, []
        with files.new_file(f"{self.out}/{filename}") as stream:
            for record in _read_arc_until_error(path, errors):
                original = originals_by_offset.get(record.offset)
                fields, block = (
                    _build_capture_record(path, record, original)
                    if n_written
                    else _build_warcinfo_record(path, record, filename)
                )
                stream.write(records.encode_warc_member(fields, block, self.gzip_level))
                version, n_written = record.version, n_written + 1
        row = [
            path,
            f"{self.out}/{filename}",
            version,
            n_written,
            len(originals_by_offset),
            errors[0] if errors else None,
        ]
        return pa.Table.from_pylist(
            [dict(zip(_MANIFEST_SCHEMA.names, row))], _MANIFEST_SCHEMA
        )


def _read_arc_until_error(path: str, errors: list[str]) -> Iterator[ArcRecord]:
    try:
        yield from records.read_arc(path)
    except ArchiveError as error:
        errors.append(str(error))


def _record_id(path: str, offset: int | str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _warc_date(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _target_uri(record: ArcRecord) -> str:
    return quote(
        record.fields["url"], safe="%/:?#[]@!$&'()*+,;=", errors="surrogateescape"
    )


def _build_warcinfo_record(
    path: str, record: ArcRecord, filename: str
) -> tuple[dict, bytes]:
    """Build a ``warcinfo`` record that preserves the ARC file header verbatim."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path, "warcinfo"),
        "WARC-Date": _warc_date(record),
        "WARC-Filename": filename,
        "Content-Type": "text/plain",
    }
    return fields, record.line + record.content


def _build_capture_record(
    path: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    headers, payload = records.split_http(record.content)
    arc_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in ("-", "no-type", "0.0.0.0")
    }
    fields = {
        "WARC-Type": "response" if headers else "resource",
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": _warc_date(record),
        "WARC-Target-URI": _target_uri(record),
        "WARC-IP-Address": arc_fields.get("ip"),
        "WARC-Warcinfo-ID": _record_id(path, "warcinfo"),
        "WARC-Payload-Digest": records.digest(payload),
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE
            if headers
            else arc_fields.get("type") or "application/octet-stream"
        ),
        "ARC-Result-Code": arc_fields.get("status"),
        "ARC-Checksum": arc_fields.get("checksum"),
        "ARC-Location": arc_fields.get("location"),
    }
    if original is None:
        return fields, record.content
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["first_record_id"],
        "WARC-Refers-To-Target-URI": original["first_url"],
        "WARC-Refers-To-Date": original["first_date"],
    }
    return {**fields, **revisit_fields}, headers
