"""Tests that the BWT index matches a naive suffix sort and substring deduplication matches a sliding-window reference."""

import hashlib
import math
import os
import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import bwt, files
from rowtide.llm.arrays import flatten_strings
from rowtide.llm.jobs import cut_repeated_passages
from rowtide.llm.repeats import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows, stored_rows


def reference_remove_repeats(rows, min_length):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": spans,
            "kept": kept_bytes,
        }


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab\0é", max_size=9).map(str.encode), max_size=8),
    st.sampled_from([1, 2, 5, 1000]),
)
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    data, offsets = flatten_strings(pa.array(strings, pa.binary()))
    with files.own_folder(str(tmp_path_factory.getbasetemp())) as work_dir:
        transform, lcp = bwt.build_bwt(data, offsets, work_dir, chunk_rows)

    suffixes = sorted(
        (text[start:], string_id, start)
        for string_id, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    assert list(transform) == [
        strings[string_id][start - 1] if start else bwt.END_MARKER
        for _, string_id, start in suffixes
    ]
    adjacent_pairs = zip([(b"",), *suffixes], suffixes)
    assert list(lcp) == [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in adjacent_pairs
    ]
    suffix_ranks = {
        offsets[string_id] + start: rank
        for rank, (suffix, string_id, start) in enumerate(suffixes)
        if suffix
    }
    assert list(bwt.inverse_suffix_array(transform, offsets)) == [
        suffix_ranks[position] for position in range(len(data))
    ]


@pytest.mark.parametrize("length", [3, 50])
def test_edge_case_texts(spark, tmp_path, length):
    rng = Random(length)
    passage = random_text("passage", 60)
    parts = [
        passage,
        passage[:49],
        passage[:50],
        passage[20:140],
        "a" * 300,
        "ab" * 90,
        "\0" * 70,
        "😀" * 20,
        "\n",
    ]
    texts = [
        "".join(rng.choices([*parts, random_text(seed, 9)], k=rng.randrange(5)))
        for seed in range(120)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:5],
        (rows[7][0], passage),
        (None, passage),
        (None, random_text(0, 40)),
    ]
    rows += [(600, None), (601, random_text(1, 30) * 3)]
    docs = with_conflicting_columns(
        make_table(spark, rows, "doc_id bigint, text string")
    )
    actual = remove_duplicate_substrings(
        docs, length, block_bytes=8000, work_dir=str(tmp_path)
    )
    assert_same_rows(actual, reference_remove_repeats(rows, length))
    assert list(tmp_path.iterdir()) == []


def test_matches_require_min_length_and_do_not_span_documents(spark):
    passage = "".join(map(chr, range(48, 98)))
    texts = [
        passage[:25],
        passage[25:],
        passage,
        f"<{passage[:49]}>",
        f"({passage}{passage})",
    ]
    actual = collect_rows(
        remove_duplicate_substrings(documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["kept"].decode() for row in actual] == [*texts[:4], "()"]
    assert actual[4]["removed"] == [{"start": 1, "end": 101}]


def test_very_long_texts(spark):
    long_text = random_text("long", 50_000)
    actual = collect_rows(
        remove_duplicate_substrings(
            documents(
                spark, ["z" * 2_000_000, long_text, f"{long_text}!{'z' * 3_000_000}"]
            )
        )
    )
    assert {row["doc_id"]: row["kept"].decode() for row in actual} == {
        0: "z" * 2_000_000,
        1: long_text,
        2: "!",
    }


def test_empty_tables_and_texts(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, [None, ""])),
        reference_remove_repeats([(0, ""), (1, "")], 50),
    )


def test_job_matches_reference_for_every_document(spark, given_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored_rows(given_dir, "documents")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_remove_repeats(rows, 50)
    ]
    assert_same_rows(cut_repeated_passages(spark, given_dir), expected)
