"""Linear-time prefilter that drops texts with too much unique content to be a near-duplicate of any other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import arrays
from rowtide.llm.shards import (
    from_shard_batches,
    shard_batch_schema,
    map_shards,
    settle,
    shard_count,
    to_shard_batches,
)
from rowtide.llm.shingles import TOLERANCE, compute_shingles

_SHARD_BYTES = 2**23


def drop_isolated_texts(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Drop each ``text`` that shares less than ``threshold`` of its shingle weight with all other texts combined.

    That fraction is an upper bound on its similarity to any other text. This removes most documents that only share
    a common passage. ``texts`` is read several times, so it should be a plain scan.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counter = _ShingleOverlapCounter(
        width, threshold, shard_count(texts.sparkSession, total_bytes, _SHARD_BYTES)
    )
    keyed = texts.withColumn("key", F.xxhash64("text"))
    shingles = keyed.mapInArrow(
        counter.list_shingles,
        shard_batch_schema(element="bigint", key="bigint", share="double"),
    )
    unique_shares = map_shards(
        shingles, counter.own_shares, shard_batch_schema(key="bigint", share="double")
    )
    return keyed.join(
        settle(map_shards(unique_shares, counter.isolated, "key bigint")), "key", "anti"
    ).select(*texts.columns)


@dataclass(frozen=True)
class _ShingleOverlapCounter:
    """Executor-side steps. ``key`` identifies a text, and ``share`` is a shingle's fraction of that text's weight."""

    width: int
    threshold: float
    shards: int

    def list_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition each chunk's distinct shingles by shard. Shingles found in multiple texts get a share of zero."""
        for batch in batches:
            for chunk in arrays.chunk_slices(
                arrays.byte_lengths(batch["text"]), _SHARD_BYTES // 2
            ):
                shingles = compute_shingles(batch["text"][chunk], self.width)
                elements, first_idx, counts = np.unique(
                    shingles.elements.view(np.int64),
                    return_index=True,
                    return_counts=True,
                )
                text_idx = arrays.parent_indices(shingles.sizes)[first_idx]
                shares = (
                    (counts == 1)
                    * shingles.weights[first_idx]
                    / shingles.sums(shingles.weights)[text_idx]
                )
                records = {
                    "element": elements,
                    "key": batch["key"][chunk].take(text_idx),
                    "share": shares,
                }
                yield from to_shard_batches(
                    elements % self.shards, records
                ).to_batches()

    def own_shares(self, shard_batches: pa.Table) -> pa.Table:
        elements, keys, shares = from_shard_batches(
            shard_batches, "element", "key", "share"
        )
        _, first_idx, counts = np.unique(
            elements, return_index=True, return_counts=True
        )
        keys, shares = _sum_by_key(
            keys[first_idx[counts == 1]], shares[first_idx[counts == 1]]
        )
        return to_shard_batches(keys % self.shards, {"key": keys, "share": shares})

    def isolated(self, shard_batches: pa.Table) -> pa.Table:
        keys, shares = _sum_by_key(*from_shard_batches(shard_batches, "key", "share"))
        return pa.table({"key": keys[1 - shares < self.threshold - TOLERANCE]})


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, group_idx = np.unique(keys, return_inverse=True)
    return keys, np.bincount(group_idx, values).astype(np.float64)
