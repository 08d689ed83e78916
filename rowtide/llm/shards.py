"""Utilities for partitioning a corpus into shards of bounded size and shuffling many small records between them.

With one row per n-gram or substring, shuffle overhead would far exceed the size of the data. These records are
shuffled in *batches* instead: each task emits one row per destination shard, with an array column for each field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import changes
from rowtide.operators.skew import task_count
from rowtide.session import default_settings
from rowtide.sources.folders import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and immediately clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to stay within ``shard_size``, with at least one shard per task."""
    return max(math.ceil(total_size / shard_size), task_count(spark))


def hashed_shard(num_shards: Column | int, *keys: Column | str) -> Column:
    """Assign each row a shard id by hashing its keys, so that assignments are deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards)).cast("int")


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``shard``."""
    return _group_by_shard(df).applyInArrow(lambda table: func(table), schema)


def map_cogrouped_shards(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``shard`` and apply ``func`` to each pair of groups."""
    return (
        _group_by_shard(left_df)
        .cogroup(_group_by_shard(right_df))
        .applyInArrow(lambda left, right: func(left, right), schema)
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by ``shard``, assigning shards to tasks round-robin for a more even load than hash partitioning."""
    return df.repartitionById(task_count(df.sparkSession), "shard").groupBy("shard")


def shard_batch_schema(**fields: str) -> str:
    """Build the DDL schema for shard batches of records with the given field names and types."""
    return ", ".join(
        [
            "shard int",
            *[f"{name} array<{data_type}>" for name, data_type in fields.items()],
        ]
    )


def to_shard_batches(
    shard_ids: np.ndarray, records: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Group records into one batch per destination shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    batch_starts = np.flatnonzero(changes(shard_ids[order]))
    offsets = pa.array(np.append(batch_starts, len(order)), pa.int32())
    fields = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in records.items()
    }
    return pa.table(
        {"shard": shard_ids[order[batch_starts]].astype(np.int32), **fields}
    )


def from_shard_batches(batches: pa.Table, *field_names: str) -> list[np.ndarray]:
    """Flatten the given numeric fields of all batches into one NumPy array per field."""
    return [pc.list_flatten(batches[name]).to_numpy() for name in field_names]


def compress_text(text: Column) -> Column:
    """Compress a text column with Zstandard before a shuffle, since the shuffle codec compresses prose poorly."""

    def compress(texts: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [codec.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    return F.arrow_udf(compress, "binary")(text)


def uncompressed_sizes(compressed: pa.ChunkedArray) -> np.ndarray:
    """Return the uncompressed size of each text in bytes."""
    return np.array(
        [zstandard.frame_content_size(text.as_buffer()) for text in compressed],
        np.int64,
    )


def decompress(compressed: pa.ChunkedArray) -> pa.Array:
    """Decompress the output of :func:`compress_text` inside a task."""
    codec = zstandard.ZstdDecompressor()
    return pa.array(
        [codec.decompress(text.as_buffer()) for text in compressed], pa.large_binary()
    ).view(pa.large_string())
