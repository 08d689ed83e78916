"""Simulate ingestion across restarts by delivering archived messages to the streams in two batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import instant
from rowtide.model import TOPICS, topic_name
from rowtide.operators.shapes import conform_to_schema, union_with_schema
from rowtide.sources.folders import new_folder
from rowtide.sources.lake import Lake
from rowtide.sources.messages import Archive, dataset_archive
from rowtide.sources.registry import Registry, read_registry
from rowtide.streaming.ingest import ingest_tables
from rowtide.streaming.quarantine import ingest_with_quarantine

STOP_AT = instant("2025-10-13")
UPGRADE_AT = instant("2025-10-20")


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Simulate stopping ingestion and restarting it twice, to show that no rows are lost or duplicated.

    Run 1 reads the messages sent before ``stop_at``, run 2 has no new input, and run 3 reads the rest. Returns one
    row per run and topic, with counts for the entire lake table after that run.
    """
    lake = Lake(new_folder(spark, "lake"))
    source = Archive(f"{lake.root}/inbox")
    registry = read_registry(spark, data_dir)
    messages = dataset_archive(data_dir).read(spark, TOPICS)
    before_cutoff = F.col("msg_ts") < stop_at

    batches = [messages.filter(before_cutoff), None, messages.filter(~before_cutoff)]
    snapshots = []
    for run_no, batch in enumerate(batches, start=1):
        if batch is not None:
            source.append(batch)
        # Reading a table lists its files eagerly, so later runs don't affect this snapshot.
        for topic, df in ingest_tables(spark, source, registry, lake, TOPICS).items():
            snapshots.append(
                df.withColumns({"run_no": F.lit(run_no), "topic": F.lit(topic)})
            )

    counts = (
        union_with_schema(spark, snapshots, "run_no int, topic string, id bigint")
        .groupBy("run_no", "topic")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(F.isnull("id")).alias("empty_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum(F.col("id").cast("decimal(38,0)")).alias("id_sum"),
        )
    )
    runs = spark.range(1, len(batches) + 1).select(
        F.col("id").cast("int"), F.explode(F.lit(list(TOPICS)))
    )
    return (
        runs.toDF("run_no", "topic").join(counts, ["run_no", "topic"], "left").fillna(0)
    )


def ingest_schema_upgrade(
    spark: SparkSession, data_dir: str, upgrade_at: datetime = UPGRADE_AT
) -> DataFrame:
    """Simulate schema evolution on the customers topic, where the producer upgrades before the consumer.

    Run 1 has only schema version 1 and quarantines the other messages sent before ``upgrade_at``. Run 2 has all
    versions: it replays the quarantined messages, reads the rest and adds the new column. Returns the lake
    table, with the ``run_no`` that ingested each row.
    """
    topic = topic_name("customers")
    lake = Lake(new_folder(spark, "lake"))
    source = Archive(f"{lake.root}/inbox")
    upgraded = read_registry(spark, data_dir)
    original = Registry.of(
        version for version in upgraded.versions if version.version_no == 1
    )
    messages = dataset_archive(data_dir).read(spark, [topic])
    before_cutoff = F.col("msg_ts") < upgrade_at

    for run_no, (registry, in_batch) in enumerate(
        [(original, before_cutoff), (upgraded, ~before_cutoff)], start=1
    ):
        source.append(messages.filter(in_batch))
        tables = ingest_with_quarantine(
            spark, source, registry, lake, [topic], tags={"run_no": F.lit(run_no)}
        )
    schema = "partition_no int, msg_offset bigint, id bigint, name string, email string, phone string, run_no int"
    return conform_to_schema(tables[topic], schema)
