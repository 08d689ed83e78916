"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk sizes chosen to fit in the CPU cache, in bytes of text and in 64-bit values respectively.
CHUNK_BYTES = 2**17
CHUNK_POSITIONS = 2**15

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# Non-ASCII whitespace characters as little-endian integers, keyed by UTF-8 byte length.
_WHITESPACE_BYTES = [
    space.encode() for space in filter(str.isspace, map(chr, range(0x3001)))
]
_MULTIBYTE_WHITESPACE = {
    size: [
        int.from_bytes(space, "little")
        for space in _WHITESPACE_BYTES
        if len(space) == size
    ]
    for size in (2, 3)
}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate integers. On large arrays this is much faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[changes(values)]


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split items into contiguous chunks. A chunk may exceed ``limit`` by less than the size of its last item."""
    starts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_lengths(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string. The input must not contain nulls."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and an array of offsets into it."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte buffer as an Arrow binary array delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each span of ``data``. Spans must be non-empty."""
    block_counts = (sizes + 7) >> 3
    offsets = concat_ranges(0, block_counts) << 3
    padding = np.maximum(offsets + 8 - np.repeat(sizes, block_counts), 0).view(
        np.uint64
    )
    blocks = sliding_uint64_view(data)[np.repeat(starts, block_counts) + offsets] << (
        padding << 3
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + offsets.view(np.uint64) + padding),
        sizes_to_offsets(block_counts)[:-1],
    )


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts on whitespace and return all word hashes in order, plus the word count of each text."""
    data, offsets = flatten_strings(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    starts, ends = (
        np.flatnonzero(np.diff(whitespace_mask(data), prepend=True)).reshape(-1, 2).T
    )
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return hash_spans(data, starts, ends - starts), word_counts


def whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that encode whitespace, as defined by ``str.isspace``."""
    mask = (data - 9 < 5) | (data - 28 < 5)
    lead_positions = np.flatnonzero((data == 0xC2) | (data - 0xE1 < 3))
    windows = sliding_uint64_view(data)[lead_positions]
    for size, codes in _MULTIBYTE_WHITESPACE.items():
        mask[
            lead_positions[np.isin(windows & 256**size - 1, codes), None]
            + np.arange(size)
        ] = True
    return mask
