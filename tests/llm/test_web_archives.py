"""Tests for ARC-to-WARC conversion, using synthetic ARC files, some of them deliberately corrupted."""

import gzip
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rowtide.llm import records
from rowtide.llm.web_archives import (
    IDENTICAL_PAYLOAD_PROFILE,
    convert_arc,
    list_archives,
    read_warc,
)
from tests.llm.support import make_table, with_conflicting_columns
from tests.support.tables import collect_rows

PAGE = (
    "<p>é</p>\n\nhttp://trap.example/ 0.0.0.0 20010101000000 text/html 5\r\n\r\nWARC/1.1\r\n".encode()
    + b"\xff\0"
)


def make_arc_record(header_line, content):
    return f"{header_line} {len(content)}\n".encode() + content + b"\n"


def response(payload, number=None):
    return b"HTTP/1.0 200 OK\r\nServer: one\r\n two\r\nX-Number: %a\r\n\r\n%s" % (
        number,
        payload,
    )


ARC_V1_HEADER = make_arc_record(
    "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
    b"1 0 Made Up\nURL IP-address\n",
)
ARC_V2_HEADER = make_arc_record(
    "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
    b"2 0 Made Up\n\n",
)
CAPTURE = make_arc_record(
    "http://a.example/ 192.0.2.1 19970102030405 text/html", response(PAGE)
)


def run_conversion(spark, tmp_path, archives, **options):
    (tmp_path / "old files").mkdir(exist_ok=True)
    for name, content in archives.items():
        (tmp_path / "old files" / name).write_bytes(content)
    paths_df = list_archives(spark, str(tmp_path / "old files"), "arc")
    paths_df = with_conflicting_columns(
        paths_df.union(paths_df).union(make_table(spark, [(None,)], "path string"))
    )
    manifest = collect_rows(
        convert_arc(paths_df, str(tmp_path / "new"), **options).orderBy("arc_path")
    )
    warc_df = read_warc(list_archives(spark, str(tmp_path / "new"), "warc"))
    return manifest, collect_rows(warc_df.orderBy("path", "offset"))


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    v1_records = [
        ARC_V1_HEADER,
        CAPTURE,
        make_arc_record(
            "http://a.example/two words 0.0.0.0 19970102 text/html; charset=x",
            response(b""),
        ),
        make_arc_record(
            "dns:a.example 192.0.2.53 19970102030406 text/dns",
            b"a.example. A 192.0.2.1",
        ),
        make_arc_record(
            "http://a.example/large 192.0.2.1 19970102030407 no-type",
            response(bytes(20_000_000)),
        ),
    ]
    header_line = (
        "http://b.example/ 192.0.2.2 19980101000000 text/html 200 abc - 99 two.arc"
    )
    v2_records = [ARC_V2_HEADER, make_arc_record(header_line, response(PAGE))]
    archives = {
        "one.arc": b"".join(v1_records),
        "two.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    manifest, warc_rows = run_conversion(spark, tmp_path, archives)

    assert [
        (row["arc_version"], row["n_records"], row["n_revisits"]) for row in manifest
    ] == [(1, 5, 0), (2, 2, 1)]
    info, page, empty, dns, large, _, revisit = warc_rows
    types = [
        "warcinfo",
        "response",
        "response",
        "resource",
        "response",
        "warcinfo",
        "revisit",
    ]
    assert [row["record_type"] for row in warc_rows] == types and len(
        {row["record_id"] for row in warc_rows}
    ) == 7
    assert (
        info["payload"] + b"\n" == ARC_V1_HEADER
        and dict(page["fields"])["warc-warcinfo-id"] == info["record_id"]
    )
    assert (page["payload"], page["date"]) == (
        PAGE,
        datetime(1997, 1, 2, 3, 4, 5, tzinfo=UTC),
    )
    assert (
        dict(page["http_headers"])["server"] == "one two"
        and dict(page["fields"])["warc-ip-address"] == "192.0.2.1"
    )
    assert (empty["url"], empty["date"]) == (
        "http://a.example/two%20words",
        datetime(1997, 1, 2, tzinfo=UTC),
    )
    assert empty["payload_digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (dns["payload"], large["payload"]) == (
        b"a.example. A 192.0.2.1",
        bytes(20_000_000),
    )
    assert (revisit["refers_to"], revisit["payload_digest"]) == (
        page["record_id"],
        page["payload_digest"],
    )
    assert revisit["payload"] == b""
    assert {("warc-profile", IDENTICAL_PAYLOAD_PROFILE), ("arc-checksum", "abc")} < {
        *revisit["fields"]
    }

    warc_files = {file.name: file.read_bytes() for file in (tmp_path / "new").iterdir()}
    first_member = zlib.decompressobj(wbits=31).decompress(warc_files[min(warc_files)])
    assert first_member.startswith(b"WARC/1.1\r\n") and first_member.endswith(
        ARC_V1_HEADER[:-1] + b"\r\n\r\n"
    )
    convert_arc(
        list_archives(spark, str(tmp_path / "old files"), "arc"),
        str(tmp_path / "again"),
    )
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "again").iterdir()
    } == warc_files
    with pytest.raises(FileExistsError):
        run_conversion(spark, tmp_path, archives)


def test_deduplication_keeps_lowest_numbered_capture_and_skips_small_payloads(
    spark, tmp_path
):
    captures = [
        (b"large", None),
        (b"large", 10),
        (b"large", 9),
        (b"large", 9),
        (b"tiny", 2),
        (b"tiny", 1),
    ]
    entries = [
        make_arc_record(
            "http://a.example/ - 19970102030405 text/html", response(*capture)
        )
        for capture in captures
    ]
    archives = {"one.arc": b"".join([ARC_V1_HEADER, *entries])}
    _, (_, *warc_rows) = run_conversion(
        spark, tmp_path, archives, number_header="X-Number", min_revisit_bytes=5
    )
    original_id = warc_rows[2]["record_id"]
    assert [row["refers_to"] for row in warc_rows] == [
        original_id,
        original_id,
        None,
        original_id,
        None,
        None,
    ]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_arc = ARC_V1_HEADER + CAPTURE
    archives = {
        "1.arc": valid_arc + CAPTURE[:-20],
        "2.arc": valid_arc
        + b"http://a.example/ - 19970102030405 text/html 99999999999999\nshort",
        "3.arc": valid_arc + CAPTURE.replace(b"19970102", b"19971402"),
        "4.arc.gz": gzip.compress(valid_arc) + gzip.compress(CAPTURE)[:30],
        "5.arc": b"not an archive\n",
        "6.arc": ARC_V1_HEADER.replace(b"\n1 0", b"\n3 0"),
    }
    manifest, warc_rows = run_conversion(spark, tmp_path, archives)
    assert [row["n_records"] for row in manifest] == [2, 2, 2, 2, 0, 0]
    assert all(row["error"] for row in manifest) and len(warc_rows) == 8


def test_block_digest_mismatch_raises(tmp_path):
    record = gzip.decompress(
        records.encode_warc_member({"WARC-Type": "resource"}, b"content", 1)
    )
    Path(tmp_path, "x.warc").write_bytes(record.replace(b"content", b"CONTENT"))
    with pytest.raises(records.ArchiveError, match="digest"):
        list(records.read_warc(str(tmp_path / "x.warc")))


def test_empty_input_directory(spark, tmp_path):
    manifest = convert_arc(
        list_archives(spark, str(tmp_path), "arc"), str(tmp_path / "new")
    )
    assert manifest.count() == read_warc(manifest).count() == 0
