"""The lake: one append-only table per topic under ``output/``, with stream progress under ``checkpoints/``.

A Parquet table is a plain folder of data files. Hidden notes in it, which readers pass over, tell which mode of
ingestion writes it, which schemas its files have, and how far a backfill has come.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rowtide.functions.avro_schema import widest_type
from rowtide.functions.times import MICROSECOND, local_date
from rowtide.model import LOCAL_ZONE
from rowtide.operators.landed import ingested_between
from rowtide.operators.shapes import as_struct_type, empty_table
from rowtide.operators.skew import SkewedKeys
from rowtide.sources import folders, tables
from rowtide.sources.dataset import SCHEMAS

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Lake:
    """A data lake's root path, such as ``s3a://bucket``, and the output format of its streams."""

    root: str
    format: str = "parquet"

    def table(self, topic: str) -> str:
        """Return the path of a topic's landing table."""
        return f"{self.root}/output/{topic}"

    def replica(self, topic: str) -> str:
        """Return the path of a topic's current-state replica."""
        return f"{self.root}/replica/{topic}"

    def replication(self) -> Lake:
        """Return the nested lake where replication streams store their own progress and quarantined messages."""
        return Lake(f"{self.root}/replication")

    def checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{name}"

    def progress(self) -> str:
        """Return the path of the per-batch ingestion progress table."""
        return f"{self.root}/progress"

    def quarantine(self, topic: str) -> str:
        """Return the path of a topic's quarantine table, which holds messages that failed to decode."""
        return f"{self.root}/quarantine/{topic}"

    def replay(self, topic: str) -> str:
        """Return the path of the quarantined messages resubmitted to a topic's stream."""
        return f"{self.root}/replay/{topic}"


def claim_table(
    spark: SparkSession, lake: Lake, topic: str, mode: str, after_backfill: bool = False
) -> None:
    """Reserve a topic's table and checkpoint for one streaming ``mode``, or raise if another mode owns them.

    Resuming from another mode's checkpoint would skip messages that this mode has never ingested.
    """
    marker_path = f"{lake.table(topic)}/_mode"
    mode = f"{mode} ({lake.format})"
    owner = folders.read_text(spark, marker_path)
    has_checkpoint = folders.exists(spark, lake.checkpoint(topic))
    if owner == mode:
        if not has_checkpoint and folders.find(
            spark, lake.table(topic), "{_batches,_spark_metadata}/*"
        ):
            raise ValueError(
                f"{lake.table(topic)} has lost its checkpoint; a new checkpoint needs a new table"
            )
        return
    is_empty = not folders.find(spark, lake.table(topic), "[!._]*")
    resumes_from_backfill = (
        after_backfill and backfilled_offsets(spark, lake, topic) is not None
    )
    if owner or has_checkpoint or not (is_empty or resumes_from_backfill):
        raise ValueError(
            f"{lake.table(topic)} is written by {owner or 'another job'}; run {mode} in another lake"
        )
    folders.write_text(spark, marker_path, mode)


def record_schema(
    spark: SparkSession, lake: Lake, topic: str, schema: StructType
) -> None:
    """Record the schema of an upcoming write, unless the table's merged schema already covers it."""
    recorded = _read_recorded_schemas(spark, lake, topic)
    if not recorded or reduce(widest_type, [*recorded, schema]) != reduce(
        widest_type, recorded
    ):
        folders.write_text(
            spark,
            f"{lake.table(topic)}/_schemas/{len(recorded):06}.json",
            schema.toNullable().json(),
        )


def _read_recorded_schemas(
    spark: SparkSession, lake: Lake, topic: str
) -> list[StructType]:
    schema_paths = sorted(folders.find(spark, lake.table(topic), "_schemas/*.json"))
    return [
        StructType.fromJson(json.loads(folders.read_text(spark, path)))
        for path in schema_paths
    ]


def has_table(spark: SparkSession, lake: Lake, topic: str) -> bool:
    """Return whether a topic's table is readable, i.e. it has data files or a recorded schema."""
    return any(
        folders.find(spark, lake.table(topic), pattern)
        for pattern in ("_schemas/*.json", "[!._]*")
    )


def scan_lake(spark: SparkSession, lake: Lake, topic: str) -> DataFrame:
    """Read a lake table's committed rows using each column's widest type. Columns missing from a file are null."""
    reader = spark.read.format(lake.format)
    if lake.format == "parquet":
        schemas = _read_recorded_schemas(spark, lake, topic)
        reader = (
            reader.schema(reduce(widest_type, reversed(schemas)))
            if schemas
            else reader.option("mergeSchema", True)
        )
    return reader.load(lake.table(topic))


def rebuild_table(
    rows: DataFrame,
    lake: Lake,
    topic: str,
    last_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Overwrite a topic's Parquet table with ``rows`` and read it back.

    If ``rows`` covers each partition up to ``last_offsets``, a stream can resume from there. Raises if a stream
    owns the table, because its checkpoint would no longer match the table's contents.
    """
    spark, path = rows.sparkSession, lake.table(topic)
    if folders.exists(spark, lake.checkpoint(topic)):
        raise ValueError(f"{path} is written by a stream; rebuild it in another lake")
    metadata = (
        {}
        if last_offsets is None
        else {"backfilled": json.dumps(sorted(last_offsets.items()))}
    )
    written_df = tables.replace_table(rows, path, **metadata)
    record_schema(spark, lake, topic, rows.schema)
    return written_df


def backfilled_offsets(
    spark: SparkSession, lake: Lake, topic: str
) -> dict[int, int] | None:
    """Return the last backfilled offset of each partition, or None if no backfill is recorded."""
    offsets_json = folders.read_text(spark, f"{lake.table(topic)}/_backfilled")
    return None if offsets_json is None else dict(json.loads(offsets_json))


def compact_table(
    spark: SparkSession,
    lake: Lake,
    topic: str,
    target_lake: Lake,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table's committed rows into another lake, in files of up to about ``target_bytes``.

    Each task coalesces many small files into one, avoiding a shuffle. The table's stream can keep running.
    """
    df = scan_lake(spark, lake, topic)
    file_count = folders.size_in_bytes(spark, lake.table(topic)) // target_bytes + 1
    return rebuild_table(df.coalesce(file_count), target_lake, topic)


def list_objects(spark: SparkSession, lake: Lake, topic: str) -> DataFrame:
    """List the files under a lake table as ``object_key``, ``last_modified`` and ``file_bytes``.

    The listing ignores the table's commit log, so it includes uncommitted files. File contents are
    only fetched if the query uses them. Spark omits zero-byte files from every listing.
    """
    if not folders.exists(spark, lake.table(topic)):
        return empty_table(spark, SCHEMAS["lake_objects"])
    root = folders.qualify_path(spark, lake.root).rstrip("/")
    # Use a glob so that Spark lists the files directly instead of reading the file sink's metadata log.
    pattern = f"{folders.escape_glob(root)}/{{output}}/{folders.escape_glob(topic)}"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files.select(
        F.substr("path", F.lit(len(root) + 2)).alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("content").alias("file_bytes"),
        F.col("length").alias("size_bytes"),
    )


class DailyTable:
    """Ingested rows partitioned by local ``ingestion_date``, so that time-range reads can prune partitions.

    A write overwrites only the partitions present in its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        zone: str = LOCAL_ZONE,
    ):
        self.spark = spark
        self.path = path
        self.zone = zone
        self.schema = StructType(
            [*as_struct_type(schema), StructField("ingestion_date", DateType())]
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the date partitions in ``rows``. Small ones get one file; large ones are split across tasks."""
        df = rows.withColumn("ingestion_date", local_date("ingestion_ts", self.zone))
        tables.replace_partitions(
            SkewedKeys(df, ["ingestion_date"]).gather(df), self.path, "ingestion_date"
        )

    def read(self) -> DataFrame:
        """Read all date partitions."""
        return tables.read_parquet(self.spark, self.path, self.schema)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows ingested from ``start`` inclusive to ``end`` exclusive."""
        zone = ZoneInfo(self.zone)
        first_date = start.astimezone(zone).date()
        last_date = (end - MICROSECOND).astimezone(zone).date()
        return ingested_between(
            self.read().filter(F.col("ingestion_date").between(first_date, last_date)),
            start,
            end,
        )
