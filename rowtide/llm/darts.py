"""DartMinHash signatures of weighted sets (Christiani: DartMinHash, fast sketching for weighted sets, 2020).

Each possible element has a (*weight*, *rank*) plane of random points, called darts, drawn from a unit-rate Poisson
process. Dart positions are derived by hashing, so they are the same for all sets. A dart hits a set if it lies below
the set's weight for that element. Each dart maps to one signature coordinate, which keeps the hit with the minimum
rank. Two sets match in a coordinate with a probability equal to their weighted Jaccard similarity.

The plane is divided into regions that double in size along both axes, and each region into cells of unit area. Finding
the lowest-ranked darts therefore visits few cells, and the cost grows with the number of elements plus the signature
length rather than with their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from rowtide.llm import arrays
from rowtide.llm.arrays import mix64

# Inverse CDF lookup table for Poisson(1), mapping 16 random bits to the number of darts in a cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(darts) for darts in range(12)])
_DARTS_IN_CELL = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)


def compute_signatures(
    sizes: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` fingerprints for each weighted set in the flattened input. Empty sets get all zeros."""
    set_ids = arrays.parent_indices(sizes)
    total_weights = np.bincount(set_ids, weights, len(sizes))
    fingerprints = np.zeros(len(sizes) * num_hashes, np.uint64)
    min_ranks = np.full(len(sizes) * num_hashes, np.inf)
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        for indices, dart_hashes, ranks in _generate_darts(
            elements, weights, expected_darts / total_weights[set_ids]
        ):
            slots = set_ids[indices] * num_hashes + (
                (dart_hashes >> 32) * num_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_indices = np.flatnonzero(min_ranks[slots] == ranks)
            fingerprints[slots[min_indices]] = dart_hashes[min_indices]
        is_incomplete = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        expected_darts *= 2
    return fingerprints.reshape(-1, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield element indices, hashes and ranks of the darts below each element's weight and rank limit, per region."""
    candidates = np.arange(len(elements))
    for weight_level in count():
        candidates = active = candidates[weights[candidates] > 2**weight_level - 1]
        if not len(candidates):
            return
        for rank_level in count():
            active = active[max_ranks[active] > 2**rank_level - 1]
            if not len(active):
                break
            indices, dart_hashes, ranks = _generate_region_darts(
                elements[active],
                weights[active],
                max_ranks[active],
                weight_level,
                rank_level,
            )
            yield active[indices], dart_hashes, ranks


def _generate_region_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    max_ranks: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the darts in a region of width ``2**weight_level`` and height ``2**rank_level``.

    The region is a grid of cells with ``2**rank_level`` columns and ``2**weight_level`` rows.
    """
    cell_width = 2.0 ** (weight_level - rank_level)
    width = np.minimum((weights - (2**weight_level - 1)) / cell_width, 2**rank_level)
    height = np.minimum((max_ranks - (2**rank_level - 1)) * cell_width, 2**weight_level)
    column_counts = np.ceil(width).astype(np.int64)
    cell_counts = column_counts * np.ceil(height).astype(np.int64)
    element_idx = arrays.parent_indices(cell_counts)
    column = arrays.concat_ranges(0, cell_counts)
    row, column = (
        np.divmod(column, column_counts[element_idx])
        if weight_level
        else (np.zeros_like(column), column)
    )
    cell_hashes = mix64(
        mix64(elements + (weight_level << 8 | rank_level))[element_idx]
        + (row << 32 | column).view(np.uint64)
    )

    dart_counts = _DARTS_IN_CELL.take((cell_hashes >> 48).view(np.int64)).astype(
        np.int64
    )
    cell_idx = arrays.parent_indices(dart_counts)
    dart_hashes = mix64(
        cell_hashes[cell_idx] + arrays.concat_ranges(0, dart_counts).view(np.uint64)
    )
    x, y = mix64(dart_hashes).view(np.uint32).reshape(-1, 2).T
    x = x * 2.0**-32 + column[cell_idx]
    y = y * 2.0**-32 + row[cell_idx]
    element_idx = element_idx[cell_idx]
    hits = np.flatnonzero((x < width[element_idx]) & (y < height[element_idx]))
    return (
        element_idx[hits],
        dart_hashes[hits],
        y[hits] / cell_width + (2**rank_level - 1),
    )
