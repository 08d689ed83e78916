"""A metrics table with one row per ingested batch, for monitoring the ingestion job."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from rowtide.sources.tables import next_batch
from rowtide.streaming.keyed import KeyedTable

PROGRESS_SCHEMA = (
    "topic string, batch_id bigint, started_ts timestamp, input_rows bigint, tombstones bigint, "
    "input_bytes bigint, duration_ms bigint, rows_per_second double, backlog_rows bigint"
)

_OBSERVATION = "messages"

# Progress reports are delivered to listeners asynchronously, shortly after the batch completes.
_DELIVERY_TIMEOUT_SECONDS = 60


def observe_messages(messages: DataFrame) -> DataFrame:
    """Add row, tombstone and byte counts to a stream's progress reports as observed metrics."""
    return messages.observe(
        _OBSERVATION,
        F.count("*").alias("input_rows"),
        F.count_if(F.isnull("msg_value")).alias("tombstones"),
        F.coalesce(F.sum(F.length("msg_value")), F.lit(0)).alias("input_bytes"),
    )


class ProgressLog(StreamingQueryListener):
    """A listener that records batch metrics for streams instrumented with :func:`observe_messages`.

    Inside its ``with`` block it receives every batch's report, regardless of how many Spark retains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._session = spark
        self._table = KeyedTable(spark, path, PROGRESS_SCHEMA, ["topic", "batch_id"])
        self._heard: dict[str, list[dict]] = defaultdict(list)
        self._last_batch: dict[str, int] = {}
        self._news = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore the event; only batch progress is recorded."""

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Ignore the event; only batch progress is recorded."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Buffer a report until the next :meth:`record`; writing here would block all of Spark's listeners."""
        report = json.loads(event.progress.json)
        if "addBatch" in report["durationMs"]:
            with self._news:
                self._heard[report["runId"]].append(report)
                self._last_batch[report["runId"]] = report["batchId"]
                self._news.notify_all()

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Write metrics for the batches that each topic's query has completed since the last call."""
        last_completed = {
            query.runId: progress.batchId
            for query in queries.values()
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        }

        def all_reports_received() -> bool:
            return all(
                self._last_batch.get(run_id, -1) >= batch_id
                for run_id, batch_id in last_completed.items()
            )

        with self._news:
            self._news.wait_for(all_reports_received, _DELIVERY_TIMEOUT_SECONDS)
            reports, self._heard = self._heard, defaultdict(list)
        if rows := [
            progress_row(topic, report)
            for topic, query in queries.items()
            for report in reports[query.runId]
        ]:
            schema = self._table.schema
            next_batch_id = next_batch(self._session, self._table.path)
            progress_df = self._session.createDataFrame(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
            )
            self._table.merge(progress_df.coalesce(1), next_batch_id)

    def read(self) -> DataFrame:
        """Read the metrics of all recorded batches."""
        return self._table.read()


def progress_row(topic: str, report: Mapping[str, Any]) -> dict[str, Any]:
    """Convert a Spark progress report to a row of ``PROGRESS_SCHEMA``."""
    counts = {"input_rows": 0, "tombstones": 0, "input_bytes": 0}
    counts |= report.get("observedMetrics", {}).get(_OBSERVATION, {})
    duration_ms = report["durationMs"]["triggerExecution"]
    return {
        "topic": topic,
        "batch_id": report["batchId"],
        "started_ts": datetime.fromisoformat(report["timestamp"]),
        **counts,
        "duration_ms": duration_ms,
        "rows_per_second": 1000 * counts["input_rows"] / max(duration_ms, 1),
        "backlog_rows": _broker_backlog(topic, report["sources"][0]),
    }


def _broker_backlog(topic: str, source: Mapping[str, Any]) -> int | None:
    """Return the total offset lag across partitions, or None if the source (e.g. an archive) has no latest offsets."""
    latest_offsets = source.get("latestOffset")
    end_offsets = source.get("endOffset")
    if not (isinstance(latest_offsets, dict) and topic in latest_offsets):
        return None
    return sum(
        offset - end_offsets.get(topic, {}).get(partition, 0)
        for partition, offset in latest_offsets[topic].items()
    )


def with_archive_backlog(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Set each batch's backlog to the number of archived ``messages`` still unread when it completed."""
    totals = messages.groupBy("topic").agg(F.count("*").alias("archived"))
    cumulative_rows = F.sum("input_rows").over(
        Window.partitionBy("topic").orderBy("batch_id")
    )
    backlog = F.coalesce("archived", F.lit(0)) - cumulative_rows
    return (
        progress.join(totals, "topic", "left")
        .withColumn("backlog_rows", backlog)
        .drop("archived")
    )
