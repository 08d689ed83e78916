"""Change message sources: a Kafka broker, or a Parquet archive with the same columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rowtide.model import MESSAGE_SCHEMA
from rowtide.session import default_settings
from rowtide.sources import tables
from rowtide.sources.dataset import BATCH_BYTES, stream_files, table_path
from rowtide.sources.folders import write_parquet

_BROKER_SCHEME = "kafka://"

# Each task writes up to this many topics concurrently, and only falls back to sorting by topic beyond that.
_CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Maps the column names of Spark's Kafka source to archive column names.
_BROKER_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
    "topic": "topic",
}


class MessageSource(Protocol):
    """A source that reads topics from the earliest offset and returns rows matching ``MESSAGE_SCHEMA``."""

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the currently available messages as a batch."""

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream existing and future messages."""


@dataclass(frozen=True)
class Archive:
    """Messages stored as Parquet. Partitioning by topic lets readers scan only the requested topics."""

    path: str
    batch_bytes: int = BATCH_BYTES

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return filter_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return filter_topics(
            stream_files(spark, self.path, MESSAGE_SCHEMA, self.batch_bytes), topics
        )

    def create(self, messages: DataFrame) -> DataFrame:
        """Write a new archive and read it back, preserving any extra columns in ``messages``."""
        with default_settings(messages.sparkSession, _CONCURRENT_WRITE_SETTINGS):
            write_parquet(messages, self.path, ["topic"])
        # Spark writes empty strings to the null partition. Topics are never null, so restore the empty string.
        return (
            messages.sparkSession.read.schema(messages.schema)
            .parquet(self.path)
            .fillna({"topic": ""})
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages to the archive, making them available to its streaming readers."""
        with default_settings(messages.sparkSession, _CONCURRENT_WRITE_SETTINGS):
            write_parquet(messages, self.path, ["topic"], mode="append")

    def next_offsets(self, spark: SparkSession) -> dict[str, int]:
        """Return each topic's next offset: one past the maximum across its partitions."""
        messages = tables.read_parquet(spark, self.path, MESSAGE_SCHEMA)
        return dict(messages.groupBy("topic").agg(F.max("msg_offset") + 1).collect())


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster, read through Spark's Kafka connector. The connector JARs must be on the classpath.

    Streams process a backlog in micro-batches of up to ``batch_messages`` messages.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_messages: int = 50_000_000

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Return the connector options, subscribing only to ``topics`` because it has no filter pushdown."""
        return {
            "startingOffsets": "earliest",
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
        }

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return self._load(spark, spark.read, topics)

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return self._load(
            spark,
            spark.readStream,
            topics,
            maxOffsetsPerTrigger=str(self.batch_messages),
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        topics: Sequence[str],
        **defaults: str,
    ) -> DataFrame:
        """Load ``topics``, setting ``minPartitions`` so that a hot Kafka partition can be split across tasks."""
        defaults["minPartitions"] = str(spark.sparkContext.defaultParallelism)
        return rename_broker_columns(
            reader.load(format="kafka", **defaults | self.reader_options(topics))
        )


def rename_broker_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the archive schema."""
    return records.select(
        *[F.col(source).alias(target) for source, target in _BROKER_COLUMNS.items()]
    )


def filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter messages to ``topics``, matching by exact name rather than by prefix."""
    return messages.filter(F.col("topic").isin(*topics))


def open_source(
    location: str, broker_options: Mapping[str, str] | None = None
) -> MessageSource:
    """Open ``kafka://host:port[,host:port]`` as a broker and any other location as an archive."""
    if location.startswith(_BROKER_SCHEME):
        return Broker(location.removeprefix(_BROKER_SCHEME), broker_options or {})
    return Archive(location)


def dataset_archive(data_dir: str) -> Archive:
    """Open the message archive in a data directory."""
    return Archive(table_path(data_dir, "topic_messages"))
