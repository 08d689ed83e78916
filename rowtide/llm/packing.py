"""Best-fit bin packing of documents into training sequences, keeping related documents in separate sequences."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import shards
from rowtide.llm.near_duplicates import cluster_near_duplicates
from rowtide.llm.vocabulary import Vocabulary
from rowtide.operators.skew import skew_join

CHUNKS_PER_SHARD = 4096

_CHUNK_SCHEMA = "doc_id bigint, piece int, token_start bigint, n_tokens int, source string, cluster string"
_BINS_PER_SHARD = 2**32


def pack_texts(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Run :func:`pack_best_fit` on each ``text``'s tokens plus an end-of-text token, clustering exact duplicates.

    A null text is treated as empty, so it takes one token.
    """
    text = shards.sanitize_text()
    return pack_best_fit(
        docs,
        vocabulary.token_count(text) + 1,
        capacity,
        cluster=F.hex(F.xxhash64(text)),
    )


def pack_separating_near_duplicates(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Pack like :func:`pack_texts`, using the clusters from :func:`cluster_near_duplicates`.

    A row with a null id uses its text hash as a surrogate key, so it is also separated from its duplicates.
    """
    text = shards.sanitize_text()
    member_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text))
    clusters = cluster_near_duplicates(docs.select(member_id.alias("doc_id"), "text"))
    clusters = shards.settle(
        clusters.select(F.col("doc_id").alias("member"), "class_id")
    )
    token_count = (vocabulary.token_count(text) + 1).alias("tokens")
    doc_sizes = shards.settle(
        docs.select("doc_id", "source", member_id.alias("member"), token_count)
    )
    return pack_best_fit(
        skew_join(doc_sizes, clusters, ["member"]),
        "tokens",
        capacity,
        cluster="class_id",
    )


def pack_best_fit(
    docs: DataFrame,
    length: Column | str,
    capacity: int = 2048,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack documents of ``length`` tokens into bins of ``capacity`` tokens.

    Only documents longer than a bin are split, into full chunks and a remainder. No bin contains two chunks with the
    same ``source`` or the same duplicate ``cluster``, so a corpus with few sources packs less efficiently; pass
    ``None`` to disable either constraint. Chunks are hash-partitioned into shards of about ``shard_pieces``, which
    spreads out even the largest source or cluster, and each shard is packed using best-fit decreasing.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based), ``token_start`` within the document, ``n_tokens``,
    ``source`` and ``cluster`` as strings, ``bin_id`` and ``bin_offset``. Bin ids are not contiguous.

    A null source or cluster never conflicts. A null or negative length is treated as 0 and yields one empty chunk.
    Ties go to the smaller ``doc_id`` and the older bin. Duplicate rows are all packed. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    size = F.greatest(_to_column(length).cast("bigint"), F.lit(0)).alias("size")
    label_cols = [
        _to_column(source).cast("string").alias("source"),
        _to_column(cluster).cast("string").alias("cluster"),
    ]
    doc_sizes = shards.settle(
        docs.select(F.col("doc_id").cast("bigint"), size, *label_cols)
    )

    last_index = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int")
    chunks = doc_sizes.withColumn("piece", F.explode(F.sequence(F.lit(0), last_index)))
    token_start = F.col("piece").cast("bigint") * capacity
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    sharded = chunks.select(
        *["doc_id", "piece", token_start.alias("token_start")],
        F.least(F.col("size") - token_start, F.lit(capacity))
        .cast("int")
        .alias("n_tokens"),
        *["source", "cluster"],
        shards.hashed_shard(num_shards, *chunks.columns).alias("shard"),
    )
    return shards.map_shards(
        sharded,
        partial(_pack_shard, capacity),
        f"{_CHUNK_SCHEMA}, bin_id bigint, bin_offset int",
    )


def _to_column(value: Column | str | None) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def _pack_shard(capacity: int, pieces: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    items = zip(
        pieces["n_tokens"].to_pylist(),
        _labels_to_bitmasks(pieces["source"]),
        _labels_to_bitmasks(pieces["cluster"]),
    )
    bin_indices, offsets = np.array(best_fit(items, capacity), np.int64).T
    base_bin_id = pieces["shard"][0].as_py() * _BINS_PER_SHARD
    packed = pieces.drop_columns("shard").append_column(
        "bin_id", [base_bin_id + bin_indices]
    )
    return packed.append_column("bin_offset", [offsets.astype(np.int32)])


def _labels_to_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Encode each distinct label in a shard as a unique bit, and null as 0."""
    codes = labels.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> list[tuple[int, int]]:
    """Return the bin index and offset for each ``(size, source_bit, cluster_bit)`` item.

    Bins are kept sorted by remaining capacity. The search starts at the first bin with enough space and scans
    forward until it finds one whose bitmasks contain neither of the item's bits.
    """
    bins: list[tuple[int, int, int, int]] = []
    placements = []
    for size, source_bit, cluster_bit in items:
        for i in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_index, source_mask, cluster_mask = bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del bins[i]
                break
        else:
            remaining = capacity
            bin_index = len(bins)
            source_mask = 0
            cluster_mask = 0
        placements.append((bin_index, capacity - remaining))
        insort(
            bins,
            (
                remaining - size,
                bin_index,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
    return placements
