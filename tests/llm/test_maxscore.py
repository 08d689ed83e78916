"""Tests for MaxScore top-k search, checked against brute-force scoring."""

import math

import numpy as np
import pytest

from rowtide.llm.jobs import search_embeddings
from rowtide.llm.maxscore import Postings, quantize, top_k
from rowtide.llm.result_sql import BEST_MATCHES_SQL
from tests.llm.support import corpus_sql, make_table, with_conflicting_columns
from tests.support.tables import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }


def test_job_matches_reference_sql(spark, given_dir):
    assert_same_rows(
        search_embeddings(spark, given_dir), corpus_sql(given_dir, BEST_MATCHES_SQL)
    )


@pytest.mark.parametrize(
    ("low", "high", "terms"), [(-1, 2, 3), (-200, 200, 16)], ids=["ties", "spread"]
)
def test_sharded_search_matches_brute_force(spark, low, high, terms):
    rng = np.random.default_rng(0)
    vectors = list(
        zip(
            rng.permutation(900).tolist(),
            rng.integers(low, high, (900, terms)).tolist(),
        )
    )
    tables = [
        with_conflicting_columns(make_table(spark, rows, VECTOR_SCHEMA))
        for rows in (vectors[:70], vectors)
    ]
    assert_same_rows(
        top_k(*tables, 4, shard_vectors=300, block_queries=30),
        brute_force_top_k(vectors[:70], vectors, 4),
    )


def test_non_essential_terms_are_probed_for_few_vectors():
    matrix = np.random.default_rng(0).integers(0, 3, (5000, 20))
    matrix[::50, 0] = 1000 + np.arange(100)
    postings = Postings(matrix)
    _, scores = postings.search(np.ones((1, 20), np.int64), np.array([-1]), 3)
    assert scores[0].tolist() == sorted(matrix.sum(axis=1))[:-4:-1]
    assert 0 < postings.probes < matrix.size / 20


def test_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0, -1.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [0.25, 1.0, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
        (11, [1e9]),
        (None, [1.0]),
    ]
    embeddings = make_table(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[1], (5, [2.0])],
        "vec_id bigint, embedding array<float>",
    )
    vectors = embeddings.withColumn("vector", quantize("embedding"))
    quantized = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    assert_same_rows(
        top_k(vectors, vectors, shard_vectors=2),
        brute_force_top_k(quantized, quantized, 5),
    )
    assert (
        top_k(vectors, vectors, 1, skip_own_id=False)
        .filter("query_id = 5")
        .first()
        .vec_id
        == 5
    )


def test_empty_input(spark):
    empty_df = make_table(spark, [], VECTOR_SCHEMA)
    single_row_df = make_table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert [
        top_k(*tables).count()
        for tables in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]
