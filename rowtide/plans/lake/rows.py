"""Jobs that query the lake's orders table by ingestion time and by key."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.sums import total
from rowtide.functions.times import HOUR, instant, to_local_time
from rowtide.model import LOCAL_ZONE, ORDER_FIELDS
from rowtide.operators import landed
from rowtide.operators.constraints import check_unique
from rowtide.sources.dataset import read_table
from rowtide.sources.folders import new_folder
from rowtide.sources.lake import DailyTable

PERIOD_START = instant("2024-10-21", LOCAL_ZONE)
PERIOD_END = instant("2024-11-04", LOCAL_ZONE)


def ingested_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the orders ingested between ``start`` (inclusive) and ``end`` (exclusive).

    ``local_ts`` is the ingestion time as wall-clock time in ``zone``, regardless of the session time zone.
    """
    orders = landed.ingested_between(
        read_table(spark, data_dir, "lake_orders"), start, end
    )
    return orders.withColumn("local_ts", to_local_time("ingestion_ts", zone))


def partition_lake_by_day(
    spark: SparkSession, data_dir: str, out: str | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write the orders partitioned by local ingestion date, so date ranges can be read or overwritten independently.

    Returns each partition's row count, null id count, total units, and first and last batch timestamps.
    """
    orders = read_table(spark, data_dir, "lake_orders")
    table = DailyTable(spark, out or new_folder(spark, "daily"), orders.schema, zone)
    table.write(orders)
    return (
        table.read()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(F.isnull("id")).alias("empty_rows"),
            total("quantity").alias("units"),
            F.min("ingestion_ts").alias("first_ts"),
            F.max("ingestion_ts").alias("last_ts"),
        )
    )


def ingestion_by_local_hour(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count ingested rows and batches per local hour, for human-readable reports.

    The hour repeated when daylight saving time ends produces two rows, distinguished by ``utc_offset_minutes``.
    """
    return landed.volume_by_local_hour(read_table(spark, data_dir, "lake_orders"), zone)


def ingestion_stalls(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = 2 * HOUR
) -> DataFrame:
    """Detect ingestion outages, where consecutive batches are more than ``gap_threshold`` apart.

    ``backlog_rows`` is the size of the first batch after the outage.
    """
    return landed.find_ingestion_gaps(
        read_table(spark, data_dir, "lake_orders"), gap_threshold
    )


def lake_latest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the current orders from the append-only lake, using the row images in each id's latest batch.

    Rows within a batch are unordered, so an id with multiple distinct images in that batch is flagged ``ambiguous``.
    Deleted orders are still included. ``landed_rows`` counts the id's rows across all batches.
    """
    return landed.latest_images(read_table(spark, data_dir, "lake_orders"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations in the lake's orders table: duplicate ids and null ids.

    ``variants`` counts the distinct row images per id, so 1 means the rows are exact duplicates.
    """
    return check_unique(
        read_table(spark, data_dir, "lake_orders"),
        ["id"],
        primary=True,
        compare=ORDER_FIELDS,
    )
