"""Queries over a landed table, whose rows are source row images, each with an ``ingestion_ts``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import elapsed, local_hour, to_micros, utc_offset_minutes
from rowtide.operators.sequences import Sequences, previous
from rowtide.operators.shapes import top_row_per_key, reverse_order
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize


def ingested_between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows ingested from ``start`` inclusive to ``end`` exclusive. The filter is pushed down to the scan."""
    return df.filter((F.col("ingestion_ts") >= start) & (F.col("ingestion_ts") < end))


def batches(df: DataFrame) -> DataFrame:
    """Count rows per batch. A batch is identified by its ``ingestion_ts``."""
    return df.groupBy("ingestion_ts").agg(F.count("*").alias("landed_rows"))


def volume_by_local_hour(df: DataFrame, time_zone: str) -> DataFrame:
    """Count rows and batches per local hour. The UTC offset disambiguates an hour repeated by a DST change."""
    by_hour = batches(df).groupBy(
        local_hour("ingestion_ts", time_zone).alias("local_hour"),
        utc_offset_minutes("ingestion_ts", time_zone).alias("utc_offset_minutes"),
    )
    return by_hour.agg(
        F.sum("landed_rows").alias("landed_rows"), F.count("*").alias("batches")
    )


def find_ingestion_gaps(df: DataFrame, threshold: timedelta) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive batches, with the size of the batch after each gap."""
    batch_counts = materialize(batches(df))
    with_previous = Sequences(batch_counts, [], ["ingestion_ts"]).annotate(
        batch_counts, stalled_from=previous("ingestion_ts")
    )
    return with_previous.filter(
        elapsed("stalled_from", "ingestion_ts") > to_micros(threshold)
    ).select(
        "stalled_from",
        F.col("ingestion_ts").alias("resumed_at"),
        elapsed("stalled_from", "ingestion_ts", timedelta(seconds=1)).alias(
            "gap_seconds"
        ),
        F.col("landed_rows").alias("backlog_rows"),
    )


def latest_images(df: DataFrame) -> DataFrame:
    """Return the distinct row images in each id's latest batch, flagged ``ambiguous`` if there are several.

    One aggregation finds the minimum and maximum image of that batch. Only the few ids for which those
    differ are joined back to ``df``.
    """
    keyed = df.filter(F.isnotnull("id"))
    fields = [name for name in df.columns if name not in ("id", "ingestion_ts")]
    image = F.struct(*fields).alias("image")
    image_bounds = keyed.groupBy("id").agg(
        F.max(F.struct("ingestion_ts", image)).alias("last"),
        F.min(F.struct(reverse_order(F.unix_micros("ingestion_ts")), image))[
            "image"
        ].alias("least"),
        F.count("*").alias("landed_rows"),
    )
    is_ambiguous = (F.col("least") != F.col("last.image")).alias("ambiguous")
    latest = materialize(
        image_bounds.select(
            "id", "last.image.*", "last.ingestion_ts", is_ambiguous, "landed_rows"
        )
    )
    join_keys = ["id", "ingestion_ts"]
    ambiguous_images = skew_join(
        keyed, latest.filter("ambiguous").drop(*fields), join_keys, "inner"
    ).distinct()
    return latest.filter(~F.col("ambiguous")).unionByName(ambiguous_images)


def last_written_images(df: DataFrame) -> DataFrame:
    """Return the last written row image for each id. Requires the ``object_key`` and ``row_no`` columns."""
    write_order = F.struct("ingestion_ts", "object_key", "row_no")
    return top_row_per_key(df.filter(F.isnotnull("id")), ["id"], write_order)


def ingestion_audit(df: DataFrame) -> DataFrame:
    """Count rows, null ids, distinct ids and files per ``topic`` and batch. Requires the ``object_key`` column."""
    return df.groupBy("topic", "ingestion_ts").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.isnull("id")).alias("empty_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("object_key").alias("file_count"),
    )
