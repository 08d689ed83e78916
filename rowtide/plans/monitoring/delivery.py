"""Delivery quality checks for the change logs of the three source tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import ORDER_FOREIGN_KEYS
from rowtide.operators import delivery
from rowtide.sources.dataset import LOG_NAMES, read_logs, read_table

LATE_AFTER = timedelta(minutes=10)


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by finding invalid state transitions in each row's history.

    ``anomaly`` is ``update_of_absent``, ``delete_of_absent``, ``insert_of_live`` or ``unknown_op``. Changes
    are evaluated in ``lsn`` order, so late arrival alone is not reported.
    """
    return delivery.sequence_anomalies(read_logs(spark, data_dir))


def late_changes(
    spark: SparkSession, data_dir: str, watermark_delay: timedelta = LATE_AFTER
) -> DataFrame:
    """Count ``resent``, ``overtaken`` and ``late`` deliveries to help tune watermarks.

    Returns one row per table and UTC capture date. A first delivery is ``overtaken`` if a newer change to the same
    row arrived before it, and ``late`` if it arrived behind a commit-time watermark of ``watermark_delay``.
    """
    return delivery.delivery_order_report(read_logs(spark, data_dir), watermark_delay)


def redelivery_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retention a stream needs to deduplicate redeliveries, so its state can be bounded.

    Each row counts a table's changes that need a retention of ``horizon_days`` to cover their last redelivery.
    ``changes_missed`` is the number of changes that would be emitted again if state expired after that many days.
    """
    return delivery.redelivery_delay_distribution(read_logs(spark, data_dir))


def orders_before_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order changes that a consumer enforcing foreign keys would have had to buffer.

    Returns one row per reference whose parent had not yet been captured. ``wait_ms`` is the delay until the parent
    was first captured, or null if it never was.
    """
    parents = {
        column: read_table(spark, data_dir, LOG_NAMES[table])
        for column, table in ORDER_FOREIGN_KEYS.items()
    }
    early_references = delivery.find_early_references(
        read_table(spark, data_dir, "order_log"), parents
    )
    return early_references.withColumnRenamed("id", "order_id")


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95, p99 and maximum lag between commit and capture.

    Returns one row per table and UTC commit date, excluding redeliveries and snapshot rows. The percentiles
    are approximate; the count and the maximum are exact.
    """
    return delivery.capture_lag(read_logs(spark, data_dir))
