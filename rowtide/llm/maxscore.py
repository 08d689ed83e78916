"""Exact top-k search by inner product, pruned with MaxScore (Turtle and Flood: Query evaluation, 1995).

Each dimension is a term. Its posting list holds the weights of a shard's vectors in that dimension; embeddings
have few zeros, so the lists are stored densely. The largest-magnitude weight with the same sign as the query weight
bounds a term's contribution to the score. Terms whose upper bounds sum to less than a query's current k-th best
score are *non-essential*: no vector can reach the top k on those terms alone.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import arrays, shards

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

# Maximum number of queries and vectors scored together in one batch within a task.
_QUERY_BATCH_SIZE = 128
_VECTOR_BATCH_SIZE = 1024

_NO_SCORE = -(2**62)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if it is null, NaN or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's ``k`` highest inner products. Both tables have ``vec_id`` and an integer array ``vector``.

    Every block of ``block_queries`` searches every shard of ``shard_vectors``, and the per-shard results are merged.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with fewer than ``k`` rows only if there are
    fewer vectors. Ties go to the smaller ``vec_id``. ``skip_own_id`` excludes a query's own id from its results.

    Rows are skipped if the id or vector is null, or the vector contains a null or is large enough for a score to
    overflow 64 bits. Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is
    kept. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shard_count = max(1, math.ceil(vectors.count() / shard_vectors))
    block_count = max(1, math.ceil(queries.count() / block_queries))
    tile_count = shard_count * block_count
    first_tile = shards.hashed_shard(block_count, "vec_id") * shard_count
    tiled_queries = _filter_valid_vectors(queries).withColumn(
        "shard", F.explode(F.sequence(first_tile, first_tile + shard_count - 1))
    )
    vector_tile_ids = F.sequence(
        shards.hashed_shard(shard_count, "vec_id"),
        F.lit(tile_count - 1),
        F.lit(shard_count),
    )
    tiled_vectors = _filter_valid_vectors(vectors).withColumn(
        "shard", F.explode(vector_tile_ids)
    )

    search = partial(_search_tile, k, skip_own_id)
    candidates = shards.map_cogrouped_shards(
        tiled_queries,
        tiled_vectors,
        search,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(
        F.isnotnull("vec_id") & (squared_norm * F.size("vector") < 2.0**61)
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _search_tile(
    k: int, skip_own_id: bool, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    num_terms = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, vectors)
    )
    (query_ids, weights), (vec_ids, matrix) = _as_matrix(
        queries, num_terms
    ), _as_matrix(vectors, num_terms)
    excluded_rows = (
        pc.index_in(query_ids, pa.array(vec_ids if skip_own_id else vec_ids[:0]))
        .fill_null(-1)
        .to_numpy()
    )
    postings = Postings(matrix)
    rows, scores = np.empty((2, len(query_ids), k), np.int64)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        rows[batch], scores[batch] = postings.search(
            weights[batch], excluded_rows[batch], k
        )
    hits = np.nonzero(scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": vec_ids[rows[hits]],
            "score": scores[hits],
        }
    )


def _as_matrix(table: pa.Table, num_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a zero-padded weight matrix with one row per id."""
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), num_terms), np.int64)
    matrix[np.arange(num_terms) < sizes[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids)
    if not arrays.changes(ids[order]).all():
        order = np.lexsort([*matrix.T[::-1], ids])
        order = order[arrays.changes(ids[order])]
    return ids[order], matrix[order]


class Postings:
    """Inverted index for one shard. ``probes`` counts lookups in non-essential posting lists across all searches."""

    def __init__(self, matrix: np.ndarray):
        self.lists = np.ascontiguousarray(matrix.T)
        self.highest, self.lowest = self.lists.max(axis=1, initial=0), self.lists.min(
            axis=1, initial=0
        )
        self.probes = 0

    def search(
        self, weights: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores for each query, skipping its entry in ``excluded_rows``."""
        upper_bounds = np.maximum(weights * self.highest, weights * self.lowest)
        term_order = np.argsort(upper_bounds, axis=1)
        cumulative_bounds = np.pad(
            np.cumsum(np.take_along_axis(upper_bounds, term_order, 1), axis=1),
            [(0, 0), (1, 0)],
        )
        term_rank = np.argsort(term_order, axis=1)
        best_rows, best_scores = np.full((2, len(weights), k), _NO_SCORE)

        start, num_vectors = 0, self.lists.shape[1]
        while start < num_vectors:
            # Start with small batches to establish a pruning threshold before most of the work is done.
            stop = min(start + min(start + 4 * k, _VECTOR_BATCH_SIZE), num_vectors)
            # Rows are sorted by id and ties go to the smaller id, so a candidate must exceed the k-th best score.
            threshold = best_scores[:, -1]
            num_nonessential = (cumulative_bounds[:, 1:] <= threshold[:, None]).sum(
                axis=1
            )
            essential_weights = np.where(
                term_rank >= num_nonessential[:, None], weights, 0
            )
            partial_scores = np.einsum(
                "qt,tv->qv", essential_weights, self.lists[:, start:stop]
            )
            partial_threshold = (
                threshold - cumulative_bounds[np.arange(len(weights)), num_nonessential]
            )
            query, row = np.nonzero(partial_scores > partial_threshold[:, None])
            score = partial_scores[query, row]
            row = row + start

            for rank in range(num_nonessential.max(initial=0) - 1, -1, -1):
                term = term_order[:, rank]
                weight = np.where(
                    rank < num_nonessential, weights[np.arange(len(weights)), term], 0
                )
                score += weight[query] * self.lists[term[query], row]
                self.probes += len(row)
                partial_threshold = (
                    threshold
                    - cumulative_bounds[
                        np.arange(len(weights)), np.minimum(rank, num_nonessential)
                    ]
                )
                competitive = np.flatnonzero(score > partial_threshold[query])
                query = query[competitive]
                row = row[competitive]
                score = score[competitive]

            keep_mask = row != excluded_rows[query]
            best_rows, best_scores = _merge_top_k(
                best_rows,
                best_scores,
                query[keep_mask],
                row[keep_mask],
                score[keep_mask],
            )
            start = stop
        return best_rows, best_scores


def _merge_top_k(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    query: np.ndarray,
    row: np.ndarray,
    score: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = best_rows.shape
    query = np.append(np.repeat(np.arange(num_queries), k), query)
    row = np.append(best_rows, row)
    score = np.append(best_scores, score)
    order = np.lexsort([row, -score, query])
    top_idx = order[
        np.searchsorted(query[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return row[top_idx], score[top_idx]
