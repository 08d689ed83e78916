"""Streaming jobs that derive event tables from the change logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import HOUR
from rowtide.model import ORDER_FIELDS
from rowtide.sources.dataset import read_table, stream_table
from rowtide.sources.folders import new_folder
from rowtide.streaming.events import (
    maintain_distinct_changes,
    maintain_enriched_orders,
    maintain_signup_orders,
)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the order log, appending each change to a table exactly once, on its first delivery.

    Rows are duplicates if they differ only in ``seq`` and ``captured_ts``. Deduplication state never expires.
    """
    log = stream_table(spark, data_dir, "order_log")
    changes = maintain_distinct_changes(
        log, out or new_folder(spark, "changes")
    ).result()
    return changes.select("id", "lsn", "tx_id", "op", "commit_ts", *ORDER_FIELDS)


def stream_enrich_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich each non-delete order change with customer and product details and append it to a table.

    The details and ``amount`` are derived from the dumps, and are null when a foreign key has no match.
    """
    customers, products = (
        read_table(spark, data_dir, name) for name in ("db_customers", "db_products")
    )
    log = stream_table(spark, data_dir, "order_log")
    return maintain_enriched_orders(
        log, customers, products, out or new_folder(spark, "enriched")
    ).result()


def stream_signup_orders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    conversion_window: timedelta = HOUR,
) -> DataFrame:
    """Find orders placed at most ``conversion_window`` after the customer signed up.

    Each match is written once, regardless of which side of the join arrives first.
    """
    customers, orders = (
        stream_table(spark, data_dir, name) for name in ("customer_log", "order_log")
    )
    return maintain_signup_orders(
        customers, orders, conversion_window, out or new_folder(spark, "signups")
    ).result()
