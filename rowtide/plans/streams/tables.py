"""Tables and views maintained incrementally from the change logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.dataset import stream_logs, stream_table
from rowtide.sources.folders import new_folder
from rowtide.streaming.keyed import BUCKETS
from rowtide.streaming.order_view import maintain_order_view
from rowtide.streaming.periods import maintain_periods
from rowtide.streaming.replica import maintain_state
from rowtide.streaming.sessions import maintain_sessions
from rowtide.streaming.totals import (
    maintain_change_counts,
    maintain_product_totals,
    maintain_topic_throughput,
)

SESSION_GAP = timedelta(minutes=30)


def stream_upsert_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a replica of the customers table by upserting from its change stream.

    The change with the highest ``lsn`` is kept for each customer, so late and duplicate changes can't overwrite
    newer data or restore a deleted customer.
    """
    log = stream_table(spark, data_dir, "customer_log").drop("tx_id", "captured_ts")
    customers = maintain_state(log, out or new_folder(spark, "customers")).result()
    return customers.select("id", "name", "email", "lsn", "commit_ts")


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain an SCD Type 2 price history table from the product change stream.

    Each distinct non-delete change opens a validity period, which the product's next change by ``lsn`` closes.
    A late change splits the existing period it falls in.
    """
    log = stream_table(spark, data_dir, "product_log").select(
        "id", "lsn", "seq", "op", "commit_ts", "price"
    )
    periods = maintain_periods(
        log, out or new_folder(spark, "prices"), buckets=num_buckets
    ).result()
    price_history = periods.withColumnsRenamed(
        {"id": "product_id", "commit_ts": "valid_from"}
    )
    return price_history.select("product_id", "lsn", "price", "valid_from", "valid_to")


def stream_order_details(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain a materialized view that joins the current state of orders, customers and products.

    Customer and product changes propagate to all related orders. Orders with an unknown or deleted parent are
    retained with null details.
    """
    logs = stream_logs(spark, data_dir)
    return maintain_order_view(
        logs, out or new_folder(spark, "order-view"), buckets=num_buckets
    ).result()


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    gap: timedelta = SESSION_GAP,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Sessionize each customer's new orders into a table, starting a new session after inactivity longer than ``gap``.

    Orders are assigned by commit time no matter how late they arrive, so a late order can merge two sessions.
    """
    log = stream_table(spark, data_dir, "order_log")
    return maintain_sessions(
        log, gap, out or new_folder(spark, "sessions"), buckets=num_buckets
    ).result()


def stream_product_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Incrementally maintain each product's current order count and total units by applying per-batch deltas.

    An update or delete first retracts the order's previous contribution. Products without orders are omitted.
    """
    log = stream_table(spark, data_dir, "order_log")
    return maintain_product_totals(
        log, out or new_folder(spark, "totals"), buckets=num_buckets
    ).result()


def stream_change_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain running counts for the three change logs by table, UTC commit hour and ``op``.

    ``deliveries`` counts all rows and ``changes`` counts distinct changes. Late rows count toward their commit hour.
    """
    return maintain_change_counts(
        stream_logs(spark, data_dir), out or new_folder(spark, "counts")
    ).result()


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain message and byte counts per topic over one-hour windows that slide every 15 minutes.

    Messages are assigned to windows by producer timestamp, no matter how late they arrive.
    """
    messages = stream_table(spark, data_dir, "topic_messages")
    return maintain_topic_throughput(
        messages, "1 hour", "15 minutes", out or new_folder(spark, "throughput")
    ).result()
