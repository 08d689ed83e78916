"""Tests that best-fit packing matches an exhaustive bin search and satisfies the bin constraints."""

from collections import Counter, defaultdict
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm.jobs import pack_documents
from rowtide.llm.packing import best_fit, pack_best_fit, pack_texts
from tests.llm.support import (
    documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows, stored_rows

DOC_SIZE_SCHEMA = "doc_id bigint, tokens bigint, source string, family int"


def validate_bins(pieces, capacity):
    bins = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["bin_offset"], piece["n_tokens"])
    ):
        bin_pieces = bins[piece["bin_id"]]
        assert (
            piece["bin_offset"]
            == sum(other["n_tokens"] for other in bin_pieces)
            <= capacity - piece["n_tokens"]
        )
        for column in ("source", "cluster"):
            assert piece[column] is None or piece[column] not in [
                other[column] for other in bin_pieces
            ]
        bin_pieces.append(piece)
    return bins


def tokens_by_document(pieces):
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["n_tokens"]
    return token_counts


@given(
    st.lists(
        st.tuples(
            st.integers(0, 10),
            st.sampled_from([0, 1, 2, 4]),
            st.sampled_from([0, 1, 2, 4, 8]),
        )
    )
)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = []
    for (size, source, cluster), placement in zip(items, best_fit(items, 10)):
        candidates = [
            (bin_id, used)
            for bin_id, bin_items in enumerate([*bins, []])
            if (used := sum(item[0] for item in bin_items)) + size <= 10
            and not any(item[1] & source or item[2] & cluster for item in bin_items)
        ]
        assert placement == max(candidates, key=lambda candidate: candidate[1])
        bins += [[]] * (placement[0] == len(bins))
        bins[placement[0]].append((size, source, cluster))


def test_skips_fuller_bins_with_source_or_cluster_conflicts(spark):
    rows = [
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 6, "c", 3),
        (4, 2, "a", 2),
        (5, 2, None, None),
    ]
    packed = pack_best_fit(
        make_table(spark, rows, DOC_SIZE_SCHEMA), "tokens", 10, cluster="family"
    )
    placements = {
        row["doc_id"]: (row["bin_id"], row["bin_offset"])
        for row in collect_rows(packed)
    }
    assert placements == {1: (0, 0), 2: (1, 0), 3: (2, 0), 4: (2, 6), 5: (0, 8)}


def test_packs_all_edge_case_rows_regardless_of_input_order(spark):
    rng = Random(0)
    sizes = [None, -3, 0, 1, 7, 20, 20, 33, 63, 64, 65, 128]
    rows = [
        (n, rng.choice(sizes), rng.choice([None, *"aabcd"]), rng.choice([None, 0, n]))
        for n in range(600)
    ]
    rows += [*rows[:20], (None, 5, "a", 1), (900, 100_000, "b", 2)]
    docs = with_conflicting_columns(make_table(spark, rows, DOC_SIZE_SCHEMA))
    pieces = collect_rows(
        pack_best_fit(docs, "tokens", 64, cluster="family", shard_pieces=200)
    )

    validate_bins(pieces, 64)
    expected = tokens_by_document(
        {"doc_id": row[0], "n_tokens": max(row[1] or 0, 0)} for row in rows
    )
    assert dict(tokens_by_document(pieces)) == dict(expected)
    assert all(piece["token_start"] == 64 * piece["piece"] for piece in pieces)
    assert_same_rows(
        pack_best_fit(
            docs.repartition(5), "tokens", 64, cluster="family", shard_pieces=200
        ),
        pieces,
    )


def test_null_duplicate_and_long_texts(spark, vocabulary):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "hello world", "c"),
        (4, "hello world", "d"),
        (5, " the" * 300_000, "e"),
    ]
    rows.append((6, " " * 1_500_000, "f"))
    pieces = collect_rows(
        pack_texts(
            make_table(spark, rows, "doc_id bigint, text string, source string"),
            vocabulary,
        )
    )
    assert tokens_by_document(pieces) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 300_001,
        6: 1_500_001,
    }
    bin_by_doc = {piece["doc_id"]: piece["bin_id"] for piece in pieces}
    assert bin_by_doc[1] != bin_by_doc[2] and bin_by_doc[3] != bin_by_doc[4]


def test_job_packs_cross_source_near_duplicates_into_separate_bins(
    spark, tmp_path, vocabulary
):
    text = random_text(1, 100)
    near_duplicates = [
        (1, text, "a"),
        (2, f"{text} ba", "b"),
        (3, text, "c"),
        (None, text, "d"),
        (None, f"ko {text}", "e"),
    ]
    unique_rows = [
        (4, random_text(2, 100), "f"),
        (None, random_text(3, 100), "g"),
        (5, None, "h"),
    ]
    rows = [*near_duplicates, near_duplicates[0], *unique_rows]
    docs = make_table(spark, rows, "doc_id bigint, text string, source string")
    docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = collect_rows(pack_documents(spark, str(tmp_path)))
    encoding = vocabulary.encoding()

    assert (
        len({piece["bin_id"] for piece in pieces if piece["source"] in "abcde"})
        == len(near_duplicates) + 1
    )
    assert len(validate_bins(pieces, 2048)) == len(near_duplicates) + 1
    assert len({piece["cluster"] for piece in pieces}) == 1 + len(unique_rows)
    sizes = [
        {"doc_id": row[0], "n_tokens": len(encoding.encode(row[1] or "")) + 1}
        for row in rows
    ]
    assert tokens_by_document(pieces) == tokens_by_document(sizes)


def test_token_count_matches_full_text_encoding(spark, vocabulary):
    rng = Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\xa0",
        "\u3000",
        "a",
        "the",
        "'s",
        "'",
        "12",
        "é",
        "😀",
        "!",
    ]
    texts = [
        None,
        *["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)],
    ]
    encoding = vocabulary.encoding()
    for row in collect_rows(
        documents(spark, texts).select(
            "text", vocabulary.token_count(F.col("text")).alias("tokens")
        )
    ):
        assert row["tokens"] == len(encoding.encode(row["text"] or ""))


def test_empty_input(spark):
    assert pack_best_fit(make_table(spark, [], DOC_SIZE_SCHEMA), "tokens").count() == 0


def test_job_packs_all_tokens_with_high_bin_utilization(spark, given_dir, vocabulary):
    pieces = collect_rows(pack_documents(spark, given_dir))
    encoding = vocabulary.encoding()
    expected = {
        doc["doc_id"]: len(encoding.encode(doc["text"])) + 1
        for doc in stored_rows(given_dir, "documents")
    }
    assert tokens_by_document(pieces) == expected
    assert sum(expected.values()) / (2048 * len(validate_bins(pieces, 2048))) > 0.99
