"""Weighted word shingle sets and exact Jaccard comparison for a bounded number of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm import arrays

# Similarities are ratios of integers; the tolerance stops rounding errors from dropping pairs exactly at the threshold.
TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text and their frequencies in that text, stored as flat arrays."""

    sizes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element ``values`` by text."""
        return np.diff(
            np.cumulative_sum(values, include_initial=True)[
                arrays.sizes_to_offsets(self.sizes)
            ]
        )


def compute_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
    """Hash lowercased shingles of ``width`` words. Shorter texts yield one shingle, or none if they have no words."""
    word_hashes, word_counts = arrays.word_hashes(pc.utf8_lower(texts))
    padded = np.zeros(len(word_hashes) + width * len(word_counts), np.uint64)
    starts = arrays.sizes_to_offsets(word_counts + width)[:-1]
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * arrays.GOLDEN + padded[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = arrays.mix64(window_hashes[arrays.concat_ranges(starts, counts)])
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = arrays.changes(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    first_idx = np.flatnonzero(is_first)
    return Shingles(
        np.diff(np.searchsorted(first_idx, offsets)),
        hashes[first_idx],
        np.diff(first_idx, append=len(hashes)),
    )


def merge_similar_clusters(
    shingles: Shingles, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of sets with weighted Jaccard similarity of at least ``threshold``, keeping the lowest label.

    Uses prefix filtering: a set is compared only with sets in other clusters that share one of its rarest shingles.
    The prefix is long enough that a set sharing none of it cannot reach the threshold. A group of near-duplicates
    therefore needs about one comparison per member, and texts that merely share a passage need none.
    """
    encoded = pa.array(shingles.elements).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_indices = arrays.parent_indices(shingles.sizes)
    doc_freq = np.bincount(shingle_ids)
    postings = doc_indices[np.argsort(shingle_ids)]
    posting_starts = arrays.sizes_to_offsets(doc_freq)
    offsets = arrays.sizes_to_offsets(shingles.sizes)
    total_weights = shingles.sums(shingles.weights)
    min_overlap = (threshold - TOLERANCE) * total_weights
    dense_weights = np.zeros(len(doc_freq), np.int64)
    labels = labels.copy()

    is_pending = (
        shingles.sums(shingles.weights * (doc_freq[shingle_ids] > 1)) >= min_overlap
    ) & (total_weights > 0)
    for doc in np.flatnonzero(is_pending):
        is_pending[doc] = False
        in_other_cluster = is_pending & (labels != labels[doc])
        if not in_other_cluster.any():
            continue
        doc_shingles, weights = (
            values[offsets[doc] : offsets[doc + 1]]
            for values in (shingle_ids, shingles.weights)
        )
        by_freq_desc = np.argsort(-doc_freq[doc_shingles])
        prefix = doc_shingles[
            by_freq_desc[np.cumsum(weights[by_freq_desc]) >= min_overlap[doc]]
        ]
        matches_prefix = np.zeros(len(labels), bool)
        matches_prefix[
            postings[arrays.concat_ranges(posting_starts[prefix], doc_freq[prefix])]
        ] = True
        candidates = np.flatnonzero(matches_prefix & in_other_cluster)

        dense_weights[doc_shingles] = weights
        positions = arrays.concat_ranges(
            offsets[candidates], shingles.sizes[candidates]
        )
        min_weights = np.minimum(
            dense_weights[shingle_ids[positions]], shingles.weights[positions]
        )
        dense_weights[doc_shingles] = 0
        overlap = np.add.reduceat(
            min_weights, arrays.sizes_to_offsets(shingles.sizes[candidates])[:-1]
        )
        similar = candidates[
            overlap
            >= (threshold - TOLERANCE)
            * (total_weights[doc] + total_weights[candidates] - overlap)
        ]
        merged_labels = np.append(labels[similar], labels[doc])
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels
