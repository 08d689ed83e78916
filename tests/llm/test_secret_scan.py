"""Tests for secret detection using pattern rules and token efficiency. All credentials are fake."""

import hashlib
import re
import string

from rowtide.llm.jobs import report_secrets
from rowtide.llm.tables import SCHEMAS
from rowtide.sources.dataset import table_path
from tests.llm.support import documents, make_table
from tests.support.tables import assert_same_rows, collect_rows, stored_rows

RANDOM = "q7Zx9KfP2mVw8RtY3bNc5HjL"
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SHA1 = hashlib.sha1(b"made up").hexdigest()


def test_job_reports_assignment_span_from_name_to_end_of_value(spark, tmp_path):
    cases = {
        "😀 PassWd': 'hunter2' secret=short": (1, 0, 0, "assign:2:19"),
        f'token = "{SHA1}"': (1, 0, 1, "assign:0:49,hex:9:49"),
        f"{'b' * 23}apikey={ACCESS_KEY_ID}": (
            1,
            1,
            1,
            "hex:0:24,assign:23:50,access:30:50",
        ),
        None: (0, 0, 0, ""),
    }
    docs = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(cases)
    ]
    make_table(spark, docs, SCHEMAS["documents"]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    report = collect_rows(report_secrets(spark, str(tmp_path)).orderBy("doc_id"))
    assert [
        (row["n_assign"], row["n_access"], row["n_hex"], row["spans"]) for row in report
    ] == list(cases.values())
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for *_, spans in cases.values()
    ]
    assert [row["base_sha256"] for row in report] == digests


def test_job_matches_reference_regex_search(spark, given_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc in stored_rows(given_dir, "documents"):
        matches = {
            kind: [
                match.span()
                for match in re.finditer(pattern, doc["text"])
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in rules.items()
        }
        spans = sorted(
            [(kind, *span) for kind in rules for span in matches[kind]],
            key=lambda span: span[1],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": len(rule_matches) for kind, rule_matches in matches.items()
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialized_spans,
                "n_random": 0,
            }
        )
    assert any(row["spans"] for row in expected)
    assert_same_rows(report_secrets(spark, given_dir), expected)
