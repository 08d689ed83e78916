"""Tests that signatures estimate weighted Jaccard similarity and that clusters match an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import darts
from rowtide.llm.arrays import word_hashes
from rowtide.llm.isolation import drop_isolated_texts
from rowtide.llm.jobs import group_near_duplicates
from rowtide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from rowtide.llm.shingles import merge_similar_clusters, compute_shingles
from tests.llm.support import (
    documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows, stored_rows


def brute_force_classes(texts, shingle_size=5):
    def hash_shingle_occurrences(text):
        words = (text or "").lower().split()
        counts = Counter(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        )
        return {
            hash((shingle, occurrence))
            for shingle, count in counts.items()
            for occurrence in range(count)
        }

    shingle_sets, labels = list(map(hash_shingle_occurrences, texts)), list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if 5 * overlap >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def class_ids(result):
    rows = collect_rows(result.orderBy("doc_id"))
    assert all(row["keep"] == (row["doc_id"] == row["class_id"]) for row in rows)
    return [row["class_id"] for row in rows]


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.001, 1, 500])
@pytest.mark.parametrize("size", [1, 6, 3000])
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    rng, n_hashes = np.random.default_rng(size), 2048
    elements = rng.integers(2**63, size=size).astype(np.uint64)
    weights = scale * rng.exponential(size=(2, size))
    left_sig, empty_sig, right_sig = darts.compute_signatures(
        np.array([size, 0, size]), np.tile(elements, 2), weights.ravel(), n_hashes
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )
    assert len(set(left_sig)) == n_hashes and not empty_sig.any()
    assert (
        darts.compute_signatures(
            np.array([size]), elements[::-1], weights[0, ::-1], n_hashes
        )
        == left_sig
    ).all()


@given(
    st.lists(st.text(" \t\n\x08\x0e\x1f!\x85\xa0\u2003\u3000\u2010a\0é", max_size=20))
)
def test_word_hashes_tokenizes_like_str_split(texts):
    hashes, counts = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in text.split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aAbc"), min_size=1, max_size=14).map(" ".join),
        min_size=1,
        max_size=12,
    )
)
def test_merge_similar_clusters_matches_brute_force(texts):
    actual = merge_similar_clusters(
        compute_shingles(pa.array(texts), 2), np.arange(len(texts)), 0.8
    )
    assert actual.tolist() == brute_force_classes(texts, 2)


def test_groups_larger_than_a_tile_match_brute_force(spark, no_broadcast):
    base = random_text("base", 150)
    chain = [random_text("chain", 120)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    shared_prefix_texts = [f"{base} {random_text(seed, 30)}" for seed in range(25)]
    texts = [
        *chain,
        *shared_prefix_texts,
        *[apply_random_edits(text, 0, 1) for text in shared_prefix_texts[::2]],
        *[random_text("copy", 40)] * 80,
    ]
    texts += [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(60)]
    Random(0).shuffle(texts)
    assert class_ids(
        cluster_near_duplicates(documents(spark, texts), tile_shingles=9000)
    ) == brute_force_classes(texts)


def test_prefilter_drops_partial_overlaps_and_keeps_pair_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        *[
            f"{random_text('common', 70)} {random_text(seed, 30)}"
            for seed in range(200)
        ],
    ]
    assert sorted(
        drop_isolated_texts(
            documents(spark, texts).select("doc_id", "text"), 5, 0.8
        ).collect()
    ) == [*enumerate(texts[:2])]


def test_edge_case_texts(spark):
    long_text = random_text("long", 200_000)
    words = [f"w{i}" for i in range(14)]
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one TWO ",
        "one",
        "two one",
        long_text,
        apply_random_edits(long_text, 1, 50),
        "la " * 50,
    ]
    texts += [
        "la " * 55,
        "la " * 500,
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
    ]
    expected = [0, 0, 0, 3, 3, 5, 6, 7, 7, 9, 9, 11, 12, 12, 14]
    assert class_ids(cluster_near_duplicates(documents(spark, texts))) == expected


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (None, "no id"),
        (9, "alone"),
    ]
    docs = with_conflicting_columns(
        make_table(spark, rows, "doc_id bigint, text string")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.select("doc_id", "text").collect()) == [
        (5, text),
        (9, "alone"),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, given_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            stored_rows(given_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert class_ids(group_near_duplicates(spark, given_dir)) == brute_force_classes(
        texts
    )
