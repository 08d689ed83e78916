"""Near-duplicate clustering with DartMinHash signatures, LSH banding, exact verification and connected components.

Documents with identical weighted shingles are deduplicated first. The rest are assigned to LSH *buckets*, one per
value of each signature band. Buckets that share the same minimum document id, their *pivot*, are verified together
in *tiles* of bounded size. A tile emits only the edges that merge two clusters, never all matching pairs. When a
pivot's candidates span several tiles, only those that the first pass left unmatched, and that could still match
another document, are compared across tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import arrays, darts
from rowtide.llm.isolation import drop_isolated_texts
from rowtide.llm.shards import hashed_shard, settle, sanitize_text
from rowtide.llm.shingles import merge_similar_clusters, compute_shingles
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import SkewedKeys, skew_join, partition_per_core

TILE_SHINGLES = 2**18

# Computing a signature uses as much memory as this many bytes of text, regardless of document length.
_BYTES_PER_SIGNATURE = 2048

# Approximate verification overhead per document, in shingles. This limits a tile to several hundred documents.
_SHINGLES_PER_MEMBER = 512

# The id tables grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the other side.
_JOIN_HINT = "shuffle_hash"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: weighted Jaccard similarity of at least ``threshold`` on ``width``-word shingles.

    Signatures have ``bands`` bands of ``rows`` hash values each. With the defaults, the LSH false negative rate is
    about 1 in 300,000 for a pair at the threshold, and 1 in 3 * 10**12 at a similarity of 0.9.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and width, bands and rows positive"
            )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``size`` in shingles, a 128-bit shingle digest in two halves, and its LSH ``buckets``."""
        position_salts = arrays.mix64(
            np.arange(self.bands * self.rows, dtype=np.uint64)
        )
        for batch in batches:
            memory_costs = arrays.byte_lengths(batch["text"]) + _BYTES_PER_SIGNATURE
            for chunk in arrays.chunk_slices(memory_costs, 2 * arrays.CHUNK_BYTES):
                shingles = compute_shingles(batch["text"][chunk], self.width)
                signatures = darts.compute_signatures(*shingles, len(position_salts))
                buckets = (
                    arrays.mix64(signatures + position_salts)
                    .reshape(-1, self.rows)
                    .sum(axis=1)
                    .view(np.int64)
                )
                offsets = np.arange(len(signatures) + 1, dtype=np.int32) * self.bands
                weighted_hashes = arrays.mix64(
                    shingles.elements + shingles.weights.view(np.uint64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "size": shingles.sums(shingles.weights),
                        "high": shingles.sums(weighted_hashes).view(np.int64),
                        "low": shingles.sums(arrays.mix64(weighted_hashes)).view(
                            np.int64
                        ),
                        "buckets": pa.ListArray.from_arrays(offsets, buckets),
                    }
                )

    def check(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each ``label`` in a tile to the minimum label reachable through similar texts."""
        labels = tile["label"].to_numpy()
        roots = merge_similar_clusters(
            compute_shingles(tile["text"], self.width), labels, self.threshold
        )
        return pa.table(
            {"node": labels[labels != roots], "other": roots[labels != roots]}
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents that are near-duplicates, directly or transitively.

    Text is lowercased and split on whitespace, and each shingle is weighted by its frequency in the text.
    Every edge is verified against the full texts. Returns each ``doc_id`` with its ``class_id``, the minimum id in
    its cluster, and ``keep``, which is true only for the document with that id.

    A text with fewer than ``width`` words only matches texts with the same words. Null, empty and blank texts form
    one cluster. Rows that share an id are treated as one document, which matches anything that one of its texts
    matches. Rows with a null id are dropped. Other columns are ignored.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sketch_schema = (
        "doc_id bigint, size bigint, high bigint, low bigint, buckets array<bigint>"
    )
    sketches = settle(texts.mapInArrow(config.sketch, sketch_schema))

    exact_matches = _materialize_ids(
        _with_pivot(sketches.select("doc_id", "high", "low"), "high", "low")
    )
    duplicates = exact_matches.filter(F.col("doc_id") != F.col("pivot"))
    non_empty = sketches.filter(F.col("size") > 0)
    deduplicated = non_empty.join(
        duplicates.hint(_JOIN_HINT), ["doc_id", "high", "low"], "anti"
    )
    bucketed = deduplicated.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    candidates = _materialize_ids(
        _with_pivot(bucketed, "bucket").select("pivot", "doc_id", "size").distinct()
    )

    verifier = _TileVerifier(texts, config, tile_shingles)
    part_counts = candidates.groupBy("pivot").agg(
        verifier.count(F.col("size")).alias("parts")
    )
    part_counts = _materialize_ids(part_counts.filter(F.col("parts") > 1))
    exact_edges = duplicates.select(
        F.col("doc_id").alias("node"), F.col("pivot").alias("other")
    )
    clusters = connected_components(
        exact_edges.unionByName(verifier.within_parts(candidates, part_counts))
    )
    assignments = _with_cluster_id(
        sketches.select("doc_id").distinct(), clusters, "doc_id", "class_id"
    )
    if not part_counts.isEmpty():
        cross_edges = verifier.across_parts(
            skew_join(candidates, part_counts.select("pivot"), ["pivot"], "semi"),
            clusters,
        )
        if not cross_edges.isEmpty():
            assignments = _with_cluster_id(
                assignments, connected_components(cross_edges), "class_id", "class_id"
            )
    return assignments.select(
        "doc_id", "class_id", (F.col("class_id") == F.col("doc_id")).alias("keep")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    Among rows that share an id, one with the minimum text hash is kept. Rows with a null id are dropped.
    """
    keep_ids = _materialize_ids(
        cluster_near_duplicates(docs, config).filter("keep").select("doc_id")
    )
    duplicate_ids = _materialize_ids(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    result = docs.select("doc_id", F.struct("*").alias("row")).join(
        keep_ids.hint(_JOIN_HINT), "doc_id", "semi"
    )
    if not duplicate_ids.isEmpty():
        result = result.groupBy("doc_id").agg(
            F.min_by("row", F.xxhash64("row.text")).alias("row")
        )
    return result.select("row.*")


def _materialize_ids(df: DataFrame) -> DataFrame:
    return settle(partition_per_core(df))


def _with_cluster_id(
    df: DataFrame, clusters: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the minimum id in each node's cluster as ``output_col``. An unclustered node defaults to its own id."""
    joined = skew_join(df, clusters.toDF(node_col, "lowest"), [node_col])
    return joined.withColumn(output_col, F.coalesce("lowest", node_col)).drop("lowest")


def _with_pivot(df: DataFrame, *keys: str) -> DataFrame:
    """Filter to rows whose ``keys`` are shared by multiple documents, and add the group's minimum id as ``pivot``."""
    id_bounds = df.groupBy(*keys).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("highest")
    )
    shared_keys = id_bounds.filter(F.col("pivot") < F.col("highest")).drop("highest")
    return SkewedKeys(df, keys).shuffled_join(df, shared_keys, "inner")


@dataclass(frozen=True)
class _TileVerifier:
    """Verifies each pivot's candidates against each other, loading at most about two of its partitions per task."""

    texts: DataFrame
    likeness: SimilarityConfig
    part_shingles: int

    def count(self, size: Column) -> Column:
        """Return an aggregate expression for the number of partitions needed for documents of these sizes."""
        return F.ceil(
            F.zeroifnull(F.sum(size + _SHINGLES_PER_MEMBER)) / self.part_shingles
        ).cast("int")

    def within_parts(self, candidates: DataFrame, part_counts: DataFrame) -> DataFrame:
        """Verify each partition along with its pivot, which resolves a large near-duplicate group in linear time."""
        assigned_part = F.array(hashed_shard(F.col("parts"), "doc_id"))
        all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
        tiles = F.when(F.col("doc_id") == F.col("pivot"), all_parts).otherwise(
            assigned_part
        )
        labelled = (
            skew_join(candidates, part_counts, ["pivot"])
            .fillna({"parts": 1})
            .withColumn("label", F.col("doc_id"))
        )
        assignments = labelled.select(
            "pivot", F.explode(tiles).alias("tile"), "doc_id", "label"
        )
        return self._links(assignments, self.texts)

    def across_parts(self, candidates: DataFrame, clusters: DataFrame) -> DataFrame:
        """Compare each candidate outside its pivot's cluster (``stray``) with all the others, across partitions."""
        texts = settle(
            self.texts.join(
                _materialize_ids(candidates.select("doc_id").distinct()),
                "doc_id",
                "semi",
            )
        )
        texts = drop_isolated_texts(texts, self.likeness.width, self.likeness.threshold)
        labelled = _with_cluster_id(
            _with_cluster_id(candidates, clusters, "doc_id", "label"),
            clusters,
            "pivot",
            "pivot_label",
        )
        labelled = labelled.withColumn("stray", F.col("label") != F.col("pivot_label"))
        labelled = _materialize_ids(labelled.join(texts, "doc_id", "semi"))
        part_counts = labelled.groupBy("pivot").agg(
            self.count(F.when(F.col("stray"), F.col("size"))).alias("stray_parts"),
            self.count(F.when(~F.col("stray"), F.col("size"))).alias("other_parts"),
        )
        unresolved = skew_join(
            labelled,
            _materialize_ids(part_counts.filter(F.col("stray_parts") > 0)),
            ["pivot"],
            "inner",
        )

        unmatched_parts = F.col("stray_parts")
        matched_parts = F.col("other_parts")
        part = F.when(
            F.col("stray"), hashed_shard(unmatched_parts, "doc_id")
        ).otherwise(unmatched_parts + hashed_shard(matched_parts, "doc_id"))
        paired_parts = F.sequence(
            F.lit(0),
            F.when(F.col("stray"), unmatched_parts + matched_parts).otherwise(
                unmatched_parts
            )
            - 1,
        )
        tiles = F.transform(
            paired_parts, lambda paired_part: F.sort_array(F.array(part, paired_part))
        )
        return self._links(
            unresolved.select(
                "pivot", F.explode(tiles).alias("tile"), "doc_id", "label"
            ),
            texts,
        )

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = (
            assignments.hint(_JOIN_HINT).join(texts, "doc_id").groupBy("pivot", "tile")
        )
        verify_tile = self.likeness.check
        return settle(
            tiles.applyInArrow(
                lambda tile: verify_tile(tile), "node bigint, other bigint"
            )
        )
