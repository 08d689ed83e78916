"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a collection of strings.

Both are built column by column, from the end of the strings to the start: each step inserts one more suffix of
every string while sequentially copying the previous step's file to a new one (Bauer, Cox, Rosone
and Sciortino: Lightweight LCP construction for next-generation sequencing datasets, 2012). There is one
step per byte of the longest string, so the strings should be short.
"""

from __future__ import annotations

from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from rowtide.llm.arrays import distinct, sizes_to_offsets

# Sentinel symbol that precedes each string. This byte never occurs in UTF-8.
END_MARKER = 255

# LCP values are stored in one byte each, so they are capped at this length.
MAX_LCP = 255

CHUNK_ROWS = 2**17

# On-disk row format: one symbol byte followed by one LCP byte.
_ENTRY_DTYPE = np.dtype("<u2")
_SYMBOLS = np.arange(256, dtype=np.uint8)


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one step, in sorted order."""

    row: np.ndarray
    symbol: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


class _RankScanner:
    """Scans a BWT as it is written to find the insert positions of the suffixes one symbol longer than ``column``'s.

    For each new row, ``rank`` counts the earlier occurrences of its symbol. ``above`` and ``below`` hold the minimum
    LCP between the row and the nearest occurrence of that symbol in each direction, or -1 if there is none.
    """

    def __init__(self, column: _SuffixColumn):
        self.column = column
        self.rank = np.zeros(len(column.row), np.int64)
        self.above, self.below = np.full((2, len(column.row)), -1, np.int16)
        self.seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._waiting = np.full(256, -1)

    def take(
        self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray, new_rows: slice
    ) -> None:
        """Process the next chunk, which contains the ``new_rows`` slice of the column."""
        order = bwt.argsort(kind="stable")
        bounds = np.append(bwt.searchsorted(_SYMBOLS, sorter=order), len(bwt))
        symbols = self.column.symbol[new_rows]
        positions = np.empty(len(symbols), np.int64)
        positions[symbols.argsort(kind="stable")] = is_new.take(
            order, mode="wrap"
        ).nonzero()[0]
        symbols = symbols.astype(np.intp)
        rank = positions - bounds[symbols]
        counts = bounds[1:] - bounds[:-1]
        self.rank[new_rows] = self.seen[symbols] + rank
        self.seen += counts

        lcp = np.append(lcp, np.uint8(MAX_LCP))
        is_first = rank == 0
        is_last = rank + 1 == counts[symbols]
        # Store the (previous, current, next) triples in reverse order so reduceat skips the rows between triples.
        triples = np.empty((len(positions), 3), np.int64)
        triples[::-1, 0], triples[::-1, 1], triples[::-1, 2] = (
            positions - ~is_first,
            positions,
            positions + ~is_last,
        )
        min_lcp = np.minimum.reduceat(lcp[1:], order[triples.ravel()])
        self.above[new_rows], self.below[new_rows] = min_lcp[-3::-3], min_lcp[-2::-3]

        present = counts.nonzero()[0]
        head_min, tail_min = _prefix_suffix_minima(
            lcp, order[bounds[present]] + 1, order[bounds[present + 1] - 1] + 1
        )
        cross_chunk_min = self._least_since.copy()
        cross_chunk_min[present] = np.minimum(cross_chunk_min[present], head_min)
        self.above[new_rows][is_first] = cross_chunk_min[symbols[is_first]]
        self.below[new_rows][is_last] = -1
        resolved_symbols = present[self._waiting[present] >= 0]
        self.below[self._waiting[resolved_symbols]] = cross_chunk_min[resolved_symbols]
        self._waiting[present] = -1
        self._waiting[symbols[is_last]] = new_rows.start + is_last.nonzero()[0]
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present] = tail_min


def _prefix_suffix_minima(
    values: np.ndarray, ends: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minima of ``values[:end]`` and ``values[start:]`` for a small number of ends and starts."""
    bounds = distinct(np.concatenate([[0], ends, starts]))
    segment_min = np.minimum.reduceat(values, bounds)
    prefix_min = np.minimum.accumulate(segment_min)
    suffix_min = np.minimum.accumulate(segment_min[::-1])[::-1]
    return (
        prefix_min[bounds.searchsorted(ends) - 1],
        suffix_min[bounds.searchsorted(starts)],
    )


def build_bwt(
    data: np.ndarray,
    offsets: np.ndarray,
    temp_fs: fs.FileSystem,
    chunk_rows: int = CHUNK_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array of the strings delimited by ``offsets`` in ``data``.

    The output has one row per suffix in sorted order, with empty suffixes first and ties broken by string order.
    Intermediate files are written to ``temp_fs``, which must be empty. Shorter strings start at later steps, so all
    strings finish in the last step and the files stay small for as long as possible.
    """
    lengths = np.diff(offsets)
    text = np.insert(data, offsets[:-1], END_MARKER)
    string_starts = offsets[:-1] + np.arange(len(lengths))
    max_length, num_rows = lengths.max(initial=0), 0
    starts, rows = np.empty((2, 0), np.int64)
    lcps = np.empty((2, 0), np.int16)
    temp_fs.open_output_stream("0").close()
    for step in range(max_length + 1):
        remaining = max_length - step
        active = np.flatnonzero(lengths >= remaining)
        empty_rows = np.flatnonzero(lengths[active] == remaining)
        starts = np.append(string_starts[active[empty_rows]], starts)
        rows = np.append(empty_rows, rows + len(active))
        column = _SuffixColumn(
            rows,
            text.take(starts + remaining),
            *np.pad(lcps, [(0, 0), (len(empty_rows), 0)]),
        )
        num_rows += len(rows)
        with temp_fs.open_input_stream(f"{step}") as source, temp_fs.open_output_stream(
            f"{step + 1}"
        ) as sink:
            scanner = _insert_suffixes(column, source, sink, num_rows, chunk_rows)
        temp_fs.delete_file(f"{step}")

        order = np.argsort(column.symbol, kind="stable")
        starts = starts.take(order)
        rows = (sizes_to_offsets(scanner.seen).take(column.symbol) + scanner.rank).take(
            order
        )
        lcps = np.minimum(
            np.stack([scanner.above.take(order), scanner.below.take(order)]) + 1,
            MAX_LCP,
        )
    with temp_fs.open_input_stream(f"{max_length + 1}") as final_stream:
        return _unpack_entries(_read(final_stream, num_rows))


def _insert_suffixes(
    column: _SuffixColumn,
    source: pa.NativeFile,
    sink: pa.NativeFile,
    num_rows: int,
    chunk_rows: int,
) -> _RankScanner:
    """Copy the previous step's rows from ``source`` to ``sink``, merging in the rows of ``column``."""
    scanner = _RankScanner(column)
    bounds = np.append(np.arange(0, num_rows, chunk_rows), num_rows)
    insert_slices, predecessor_slices = (
        starmap(slice, pairwise(np.searchsorted(column.row, bounds - shift)))
        for shift in (0, 1)
    )
    for (start, end), inserts, predecessors in zip(
        pairwise(bounds.tolist()), insert_slices, predecessor_slices
    ):
        rows = column.row[inserts] - start
        is_existing = np.ones(end - start, bool)
        is_existing[rows] = False
        entries = np.empty(end - start, _ENTRY_DTYPE)
        entries[is_existing] = _read(source, len(entries) - len(rows))
        entries.view(np.uint8)[1::2][column.row[predecessors] + (1 - start)] = (
            column.lcp_below[predecessors]
        )
        entries[rows] = column.lcp_above[inserts] << 8 | column.symbol[inserts]
        sink.write(entries)
        scanner.take(*_unpack_entries(entries), ~is_existing, inserts)
    return scanner


def _read(stream: pa.NativeFile, num_rows: int) -> np.ndarray:
    return np.frombuffer(
        stream.read_buffer(num_rows * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
    )


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return entries.astype(np.uint8), (entries >> 8).astype(np.uint8)


def inverse_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the BWT row of the suffix at each byte position, traversing each string backward via the LF mapping."""
    rows = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(rows), len(rows) + len(bwt), dtype=np.int32
    )
    suffix_ranks = np.empty(offsets[-1], np.int32)
    while len(rows):
        is_active = bwt[rows] != END_MARKER
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
        suffix_ranks[positions] = rows
    return suffix_ranks
