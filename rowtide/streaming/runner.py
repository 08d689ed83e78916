"""Helpers for starting streaming queries and awaiting their termination.

Every query takes a trigger ``interval``. If set, e.g. to ``"10 seconds"``, the query runs a batch at that interval
indefinitely. Otherwise it processes all available data and stops. In both cases it resumes from its checkpoint
on restart.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.session import WRITE_SETTINGS, default_settings

# State that retains every key is stored on disk in RocksDB, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.25

# A foreachBatch callback, which takes the batch's DataFrame and ID.
ApplyBatch = Callable[[DataFrame, int], None]


def append_to_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics."""
    with default_settings(rows.sparkSession, _STATE_SETTINGS | WRITE_SETTINGS):
        return (
            _writer(rows, checkpoint, interval)
            .format(file_format)
            .option("mergeSchema", True)
            .start(path)
        )


def for_each_batch(
    rows: DataFrame, batch_fn: ApplyBatch, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Call ``batch_fn`` on each batch of a stateless stream. The last batch is retried after a failure."""
    return _writer(rows, checkpoint, interval).foreachBatch(batch_fn).start()


def for_each_update(
    rows: DataFrame, batch_fn: ApplyBatch, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Call ``batch_fn`` on the rows added or updated by each batch of a stateful stream.

    State only advances when a batch is computed, so each batch is fully materialized once, even if ``batch_fn``
    reads it several times or skips it as a retry.
    """

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch.count()
            batch_fn(batch, batch_id)

    with default_settings(rows.sparkSession, _STATE_SETTINGS):
        return (
            _writer(rows, checkpoint, interval)
            .outputMode("update")
            .foreachBatch(materialize_and_process)
            .start()
        )


def _writer(rows: DataFrame, checkpoint: str, interval: str | None) -> DataStreamWriter:
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Streams:
    """Named streaming queries that run concurrently and fail together. Exiting the ``with`` block stops them all."""

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Streams:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries.values():
            query.stop()

    def add(self, name: str, query: StreamingQuery) -> None:
        """Register a running query with the group."""
        self.queries[name] = query

    def wait(self, timeout_seconds: float = math.inf) -> bool:
        """Wait for all queries to terminate, returning False on timeout. Raises as soon as any query fails."""
        deadline = time.monotonic() + timeout_seconds
        while not all(
            [query.awaitTermination(_POLL_SECONDS) for query in self.queries.values()]
        ):
            if time.monotonic() >= deadline:
                return False
        return True


@dataclass(frozen=True)
class MaintainedTable:
    """A running streaming query and a reader for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()
