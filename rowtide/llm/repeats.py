"""Exact substring deduplication across documents, using suffix arrays built column by column.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its minimizer: the
minimum hash among its substrings of about half that length. A *span* is a run of windows with the same anchor.
Identical windows have identical anchors, so the corpus can be partitioned without missing any match into the
collections of short strings that column-wise construction requires, each indexed by a single task:

1. Count the anchors in each block of documents, processing identical texts only once. A span whose anchor occurs
   in only one text can't contain a duplicate.
2. Deduplicate the remaining spans within each block and shuffle them to their anchor's collection.
3. Use each collection's BWT and LCP array to group identical windows and find each group's earliest document.
4. Shuffle the positions of later occurrences back to their blocks and remove those windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import arrays, bwt, files, shards
from rowtide.llm.shards import (
    decompress,
    from_shard_batches,
    shard_batch_schema,
    map_shards,
    map_cogrouped_shards,
    to_shard_batches,
)
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.sources import folders

BLOCK_BYTES = 8 * 2**20

# Spans overlap, so a fully duplicated block expands to about this many block-sized collections.
_COLLECTIONS_PER_BLOCK = 4

_ANCHOR_SCHEMA = shard_batch_schema(
    anchor="bigint", block="int", holders="int", uses="int"
)
_SHARED_ANCHOR_SCHEMA = shard_batch_schema(anchor="bigint", hot="boolean")
_STRING_SCHEMA = shard_batch_schema(
    string="binary", doc_id="bigint", block="int", start="int"
)
_REPEAT_SCHEMA = shard_batch_schema(start="int", windows="int")
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs in a document with a smaller ``doc_id``.

    Matching uses the original texts as UTF-8 bytes. Returns each row's ``doc_id``, ``n_bytes``, the maximal
    ``removed`` ranges (end exclusive) and the ``kept`` bytes, which may begin or end inside a multibyte character.

    A null text is treated as empty, and texts shorter than ``length`` are unchanged. Duplicates within a document, or
    between rows with the same id, are preserved. Null ids sort last. Other columns are ignored.

    Each task loads about ``block_bytes`` of text, or a single longer document. Temporary index files are written to
    separate subdirectories of ``work_dir``, which defaults to the session's shared scratch directory.
    """
    if not 1 <= length <= bwt.MAX_LCP:
        raise ValueError(f"length must be between 1 and {bwt.MAX_LCP}")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), shards.sanitize_text().alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = shards.settle(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    )
    spark = docs.sparkSession
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    job = _SubstringDedupJob(
        length=length,
        size=total_bytes,
        blocks=shards.shard_count(spark, total_bytes, block_bytes),
        collections=shards.shard_count(
            spark, total_bytes * _COLLECTIONS_PER_BLOCK, block_bytes
        ),
        work_dir=folders.qualify_path(spark, work_dir or folders.shared_root(spark)),
    )
    shard = shards.hashed_shard(job.blocks, "doc_id", "digest").alias("shard")
    blocks = texts.select(
        shard, "doc_id", "digest", shards.compress_text(F.col("text")).alias("text")
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    duplicate_docs = skew_join(
        digests, digest_stats.filter(F.col("count") > 1), ["digest"], "inner"
    )
    duplicate_docs = shards.settle(
        duplicate_docs.select(shard, "digest", "first_id").distinct()
    )

    anchors = map_cogrouped_shards(
        blocks, duplicate_docs, job.count_anchors, _ANCHOR_SCHEMA
    )
    metadata = union_all(
        [
            duplicate_docs,
            shards.settle(
                map_shards(anchors, job.shared_anchors, _SHARED_ANCHOR_SCHEMA)
            ),
        ]
    )
    duplicate_spans = map_shards(
        map_cogrouped_shards(blocks, metadata, job.fill_collections, _STRING_SCHEMA),
        job.find_repeats,
        _REPEAT_SCHEMA,
    )
    return map_cogrouped_shards(
        blocks, union_all([metadata, duplicate_spans]), job.cut, _RESULT_SCHEMA
    )


class _Spans(NamedTuple):
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> _Spans:
        return _Spans(*(field[selection] for field in self))


class _TextBlock:
    """A block's texts concatenated in id order, so that byte offsets are the same in every pass."""

    def __init__(self, docs: pa.Table, metadata: pa.Table, length: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.length = length
        self.ids = docs["doc_id"]
        self.data, self.offsets = arrays.flatten_strings(decompress(docs["text"]))
        first_ids = metadata["first_id"].take(
            pc.index_in(docs["digest"], metadata["digest"].combine_chunks())
        )
        self.is_later_copy = _ids_to_sort_keys(first_ids) < _ids_to_sort_keys(self.ids)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return _ids_to_sort_keys(self.ids)[self.row_at(positions)]

    def stretches(self) -> _Spans:
        """Group each document's windows into spans, skipping exact duplicates of earlier documents."""
        seed_length = max(1, self.length // 2 - 1)
        max_windows = self.length - seed_length + 1
        boundaries = arrays.distinct(
            np.concatenate([self.offsets, self.offsets - self.length + 1])
        )
        run_chunks = [np.empty((3, 0), np.int64)]
        for offset in range(
            0, len(self.data) - self.length + 1, arrays.CHUNK_POSITIONS
        ):
            anchors = _compute_minimizers(
                self.data[offset : offset + arrays.CHUNK_POSITIONS + self.length - 1],
                seed_length,
                max_windows,
            )
            is_start = arrays.changes(anchors)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            run_chunks.append(
                np.stack(
                    [
                        starts + offset,
                        np.diff(starts, append=len(anchors)),
                        anchors[starts],
                    ]
                )
            )
        runs = _Spans(*np.concatenate(run_chunks, axis=1))
        last_start = np.where(self.is_later_copy, -1, self.offsets[1:] - self.length)

        # A seed falls within at most max_windows windows, so only periodic text produces longer runs to split.
        split_counts = -(-runs.windows // max_windows) * (
            runs.start <= last_start[self.row_at(runs.start)]
        )
        runs = runs.take(arrays.parent_indices(split_counts))
        split_offsets = arrays.concat_ranges(0, split_counts) * max_windows
        return _Spans(
            runs.start + split_offsets,
            np.minimum(runs.windows - split_offsets, max_windows),
            runs.anchor,
        )

    def candidates(self, shared_anchors: np.ndarray) -> tuple[_Spans, np.ndarray]:
        """Return the spans whose anchor is in ``shared_anchors``, and the index of each span's first occurrence."""
        spans = self.stretches()
        spans = spans.take(_is_in(spans.anchor, shared_anchors))
        codes = self.strings(spans).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(arrays.changes(np.maximum.accumulate(codes)))
        return spans, first_indices[codes]

    def strings(self, spans: _Spans) -> pa.Array:
        sizes = spans.windows + self.length - 1
        buffers = [
            self.data[arrays.concat_ranges(spans.start[chunk], sizes[chunk])]
            for chunk in arrays.chunk_slices(sizes)
        ]
        return arrays.as_strings(
            np.concatenate([self.data[:0], *buffers]), arrays.sizes_to_offsets(sizes)
        )


def _compute_minimizers(
    data: np.ndarray, seed_length: int, num_seeds: int
) -> np.ndarray:
    """Return the minimum hash of the next ``num_seeds`` substrings of ``seed_length`` bytes at each position."""
    words = arrays.sliding_uint64_view(data) * (
        arrays.GOLDEN << 8 * max(8 - seed_length, 0) & 2**64 - 1
    )
    words ^= words >> 32
    hashes = np.zeros(len(data) - seed_length + 1, np.uint64)
    for offset in [*range(0, seed_length - 8, 8), max(seed_length - 8, 0)]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN
    covered = 1
    while covered < num_seeds:
        step = min(covered, num_seeds - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes.view(np.int64)


def _ids_to_sort_keys(ids: pa.ChunkedArray) -> np.ndarray:
    return ids.fill_null(np.iinfo(np.int64).max).to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The executor-side steps of substring deduplication, and the parameters that all tasks must share."""

    length: int
    size: int
    blocks: int
    collections: int
    work_dir: str

    def count_anchors(self, docs: pa.Table, metadata: pa.Table) -> pa.Table:
        block = _TextBlock(docs, metadata, self.length)
        spans = block.stretches()
        encoded = pa.array(spans.anchor).dictionary_encode()
        anchors = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        rows = block.row_at(spans.start)
        first_rows = rows[arrays.changes(np.maximum.accumulate(codes))]
        doc_counts = np.ones(len(anchors), np.int32)
        doc_counts[codes[rows != first_rows[codes]]] = 2
        span_counts = np.bincount(codes).astype(np.int32)
        block_ids = np.full(len(anchors), docs["shard"][0].as_py(), np.int32)
        return to_shard_batches(
            anchors % self.blocks,
            {
                "anchor": anchors,
                "block": block_ids,
                "holders": doc_counts,
                "uses": span_counts,
            },
        )

    def shared_anchors(self, batches: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in multiple documents, flagging hot keys that skew a collection."""
        anchors, block_ids, doc_counts, span_counts = from_shard_batches(
            batches, "anchor", "block", "holders", "uses"
        )
        codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes, doc_counts)[codes] > 1
        is_hot = (
            np.bincount(codes, span_counts)[codes[is_shared]] * self.length
            > self.size / self.collections
        )
        return to_shard_batches(
            block_ids[is_shared], {"anchor": anchors[is_shared], "hot": is_hot}
        )

    def fill_collections(self, docs: pa.Table, metadata: pa.Table) -> pa.Table:
        """Partition spans into collections by anchor. For hot anchors, partition each window by its own hash."""
        block = _TextBlock(docs, metadata, self.length)
        shared_anchors, is_hot_anchor = from_shard_batches(metadata, "anchor", "hot")
        spans, first_indices = block.candidates(shared_anchors)
        spans = spans.take(arrays.distinct(first_indices))
        is_hot = _is_in(spans.anchor, shared_anchors[is_hot_anchor])
        starts = arrays.concat_ranges(spans.start[is_hot], spans.windows[is_hot])
        window_hashes = arrays.hash_spans(
            block.data, starts, np.full(len(starts), self.length)
        ).view(np.int64)
        hot_windows = _Spans(starts, np.ones_like(starts), window_hashes)
        output_spans = _Spans(
            *map(np.concatenate, zip(spans.take(~is_hot), hot_windows))
        )
        records = {
            "string": block.strings(output_spans).cast(pa.binary()),
            "doc_id": block.id_at(output_spans.start),
            "block": np.full(
                len(output_spans.start), docs["shard"][0].as_py(), np.int32
            ),
            "start": output_spans.start.astype(np.int32),
        }
        return to_shard_batches(output_spans.anchor % self.collections, records)

    def find_repeats(self, batches: pa.Table) -> pa.Table:
        """Index a collection and return, per block, the runs of windows that also occur in an earlier document."""
        doc_ids, block_ids, starts = from_shard_batches(
            batches, "doc_id", "block", "start"
        )
        encoded = (
            pc.list_flatten(batches["string"]).combine_chunks().dictionary_encode()
        )
        (data, offsets), codes = (
            arrays.flatten_strings(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        with files.own_folder(self.work_dir) as temp_dir:
            transform, lcp = bwt.build_bwt(data, offsets, temp_dir)

        window_counts = np.diff(offsets)[codes] - self.length + 1
        span_indices = arrays.parent_indices(window_counts)
        window_offsets = arrays.concat_ranges(0, window_counts)
        suffix_ranks = bwt.inverse_suffix_array(transform, offsets)[
            offsets[codes][span_indices] + window_offsets
        ]
        interval_ids = np.cumsum(lcp < self.length, dtype=np.int32)[suffix_ranks]
        min_doc_ids = np.full(len(lcp) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, interval_ids, doc_ids[span_indices])
        is_duplicate = min_doc_ids[interval_ids] < doc_ids[span_indices]

        run_starts = np.flatnonzero(
            arrays.changes(is_duplicate) | (window_offsets == 0)
        )
        run_lengths = np.diff(run_starts, append=len(is_duplicate))[
            is_duplicate[run_starts]
        ]
        run_starts = run_starts[is_duplicate[run_starts]]
        runs = {
            "start": starts[span_indices[run_starts]] + window_offsets[run_starts],
            "windows": run_lengths,
        }
        return to_shard_batches(
            block_ids[span_indices[run_starts]],
            {name: values.astype(np.int32) for name, values in runs.items()},
        )

    def cut(self, docs: pa.Table, metadata: pa.Table) -> pa.Table:
        """Propagate matches to the duplicate texts and spans skipped earlier, then remove all duplicate windows."""
        block = _TextBlock(docs, metadata, self.length)
        shared_anchors, starts, window_counts = from_shard_batches(
            metadata, "anchor", "start", "windows"
        )
        starts = np.append(starts, block.offsets[:-1][block.is_later_copy])
        window_counts = np.append(
            window_counts,
            np.maximum(np.diff(block.offsets) - self.length + 1, 0)[
                block.is_later_copy
            ],
        )
        is_duplicate = np.zeros(len(block.data), bool)
        for chunk in arrays.chunk_slices(window_counts):
            is_duplicate[arrays.concat_ranges(starts[chunk], window_counts[chunk])] = (
                True
            )
        spans, first_indices = block.candidates(shared_anchors)
        is_skipped = first_indices != np.arange(len(first_indices))
        skipped_spans = spans.take(is_skipped)
        source_starts = spans.start[first_indices[is_skipped]]
        in_later_doc = block.id_at(skipped_spans.start) > block.id_at(source_starts)
        for chunk in arrays.chunk_slices(skipped_spans.windows):
            sizes = skipped_spans.windows[chunk]
            propagated = is_duplicate[
                arrays.concat_ranges(source_starts[chunk], sizes)
            ] | np.repeat(in_later_doc[chunk], sizes)
            is_duplicate[arrays.concat_ranges(skipped_spans.start[chunk], sizes)] = (
                propagated
            )
        return _remove_duplicate_windows(block, is_duplicate)


def _remove_duplicate_windows(block: _TextBlock, is_duplicate: np.ndarray) -> pa.Table:
    """Return the block's documents after removing the windows that start where ``is_duplicate`` is true."""
    starts, ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    ends = ends + block.length - 1
    rows = block.row_at(starts)
    is_new_range = arrays.changes(rows) | (starts > np.roll(ends, 1))
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    rows = rows[is_new_range]

    segment_sizes = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(is_duplicate)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    range_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    removed_ranges = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    kept_offsets = block.offsets - arrays.sizes_to_offsets(ends - starts)[range_offsets]
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(
                range_offsets.astype(np.int32), removed_ranges
            ),
            "kept": arrays.as_strings(kept_bytes, kept_offsets).cast(pa.binary()),
        }
    )
