"""Ingestion: one stream per topic, from framed change messages to an append-only lake table.

Nothing is shuffled and no state is kept beyond the source's offsets, so throughput follows the number of
executor cores and no key can be hot.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.decoding import landed_rows
from rowtide.sources import tables
from rowtide.sources.lake import (
    Lake,
    backfilled_offsets,
    claim_table,
    record_schema,
    rebuild_table,
    scan_lake,
)
from rowtide.sources.messages import MessageSource
from rowtide.sources.registry import Registry
from rowtide.streaming.progress import ProgressLog, observe_messages
from rowtide.streaming.runner import Streams, append_to_files, for_each_batch

# Turns the messages of a topic into the rows of its table. A table stays with the shape that it was started with,
# which is known by its function's name.
Transform = Callable[[DataFrame, Registry, str], DataFrame]

_WATCH_SECONDS = 30.0


def append_to_lake(
    rows: DataFrame, lake: Lake, topic: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a topic's lake table, with its progress in the topic's checkpoint."""
    record_schema(rows.sparkSession, lake, topic, rows.schema)
    return append_to_files(
        rows, lake.table(topic), lake.checkpoint(topic), interval, lake.format
    )


def ingest_tables(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topics: Sequence[str],
    shape: Transform = landed_rows,
    interval: str | None = None,
    progress: ProgressLog | None = None,
) -> dict[str, DataFrame]:
    """Ingest ``topics`` with the schemas known now, and return their lake tables as read back.

    A topic without a schema is skipped with a warning. A faulty message doesn't stop its stream, but a
    stream that does fail stops the run. Running again resumes after the last message that was landed.
    """
    topics = registry.bound_topics(topics)
    for topic in topics:
        claim_table(spark, lake, topic, f"appending of {shape.__name__}")
    with progress or nullcontext(), Streams() as streams:
        for topic in topics:
            messages = source.stream(spark, [topic])
            rows = shape(
                observe_messages(messages) if progress else messages, registry, topic
            )
            streams.add(topic, append_to_lake(rows, lake, topic, interval))
        ended = False
        while not ended:
            ended = streams.wait(_WATCH_SECONDS)
            if progress:
                progress.record(streams.queries)
    return {topic: scan_lake(spark, lake, topic) for topic in topics}


def backfill_table(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topic: str,
    shape: Transform,
) -> DataFrame:
    """Build a topic's table anew from the messages that are there now, and return it as read back."""
    return rebuild_table(
        shape(source.read(spark, [topic]), registry, topic), lake, topic
    )


def backfill_for_stream(
    spark: SparkSession,
    source: MessageSource,
    registry: Registry,
    lake: Lake,
    topics: Sequence[str],
    shape: Transform = landed_rows,
    through: Column | None = None,
) -> None:
    """Build the tables of ``topics`` anew in one batch, for :func:`ingest_continuously` to go on with.

    Each partition is landed up to its last message, or up to the last one that meets ``through``.
    """
    topics = registry.bound_topics(topics)
    reached = source.read(spark, topics).filter(
        F.lit(True) if through is None else through
    )
    ends = reached.groupBy("topic", "partition_no").max("msg_offset").collect()
    for topic in topics:
        last_offsets = {
            partition: offset for own, partition, offset in ends if own == topic
        }
        messages = source.read(spark, [topic]).filter(_within_offsets(last_offsets))
        rebuild_table(shape(messages, registry, topic), lake, topic, last_offsets)


def _within_offsets(last_offsets: Mapping[int, int]) -> Column:
    if not last_offsets:
        return F.lit(False)
    limits = F.map_from_arrays(
        F.lit(list(last_offsets)), F.lit(list(last_offsets.values()))
    )
    return F.coalesce(
        F.col("msg_offset") <= F.try_element_at(limits, F.col("partition_no")),
        F.lit(False),
    )


def ingest_continuously(
    spark: SparkSession,
    source: MessageSource,
    load_registry: Callable[[Sequence[str]], Registry],
    lake: Lake,
    topics: Sequence[str],
    interval: str,
    until: Callable[[Streams], bool] = lambda streams: False,
    progress: ProgressLog | None = None,
    watch_seconds: float = _WATCH_SECONDS,
    shape: Transform = landed_rows,
) -> None:
    """Ingest ``topics`` without end, or ``until`` told to stop, while their schemas change.

    The registry is asked again for every batch. Producers register a schema before they use it, so a new
    version is understood from its first message and its columns join the table without a restart. A topic
    without a schema is started as soon as it has one, and one that was backfilled starts after the backfill.
    """

    def start(topic: str) -> StreamingQuery:
        def land(messages: DataFrame, number: int) -> None:
            _append_batch(
                shape(messages, load_registry([topic]), topic), lake, topic, number
            )

        unseen = source.stream(spark, [topic]).filter(
            ~_within_offsets(backfilled_offsets(spark, lake, topic) or {})
        )
        return for_each_batch(
            observe_messages(unseen), land, lake.checkpoint(topic), interval
        )

    mode = f"continuous ingestion of {shape.__name__}"
    with progress or nullcontext(), Streams() as streams:
        done = False
        while not done:
            if waiting := [topic for topic in topics if topic not in streams.queries]:
                ready = load_registry(waiting).bound_topics(waiting)
                for topic in ready:
                    claim_table(
                        spark,
                        lake,
                        topic,
                        mode,
                        after_backfill=lake.format == "parquet",
                    )
                for topic in ready:
                    streams.add(topic, start(topic))
            done = until(streams)
            if not done and streams.queries:
                done = streams.wait(watch_seconds)
            elif not done:
                time.sleep(watch_seconds)
            if progress:
                progress.record(streams.queries)


def caught_up(streams: Streams) -> bool:
    """For use as ``until``: let every stream land all that its source holds, then stop."""
    for query in streams.queries.values():
        query.processAllAvailable()
    return True


def _append_batch(rows: DataFrame, lake: Lake, topic: str, number: int) -> None:
    """Append a batch in such a way that a repeat of it adds nothing."""
    if lake.format == "parquet":
        record_schema(rows.sparkSession, lake, topic, rows.schema)
        tables.append_once(rows, lake.table(topic), number)
    elif lake.format == "delta":
        once = {"txnAppId": lake.checkpoint(topic), "txnVersion": number}
        rows.write.save(lake.table(topic), "delta", "append", mergeSchema=True, **once)
    else:
        raise ValueError(
            f"continuous ingestion writes parquet or delta, not {lake.format}"
        )
