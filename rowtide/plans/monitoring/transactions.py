"""Jobs that analyze source transactions using the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.transactions import (
    dependent_transactions,
    largest_transaction,
    replay_groups,
    summarize_transactions,
    undoing_changes,
)
from rowtide.sources.dataset import read_logs, read_table


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source transaction across the change logs of all three tables.

    Each row has the transaction's change count per table and its LSN range. ``complete_ts`` is the earliest time
    a consumer could have applied it atomically.
    """
    count_columns = {
        "customers": "customer_changes",
        "products": "product_changes",
        "orders": "order_changes",
    }
    return summarize_transactions(read_logs(spark, data_dir), count_columns)


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order transactions for parallel replay while keeping each order's changes in sequence.

    Transactions that share an order, directly or transitively, form a group identified by its lowest ``tx_id``.
    Groups can be replayed in parallel, each in ``replay_no`` order.
    """
    return replay_groups(read_table(spark, data_dir, "order_log"))


def bad_transaction_impact(
    spark: SparkSession, data_dir: str, tx_id: int | None = None
) -> DataFrame:
    """List all transactions that depend, directly or transitively, on the writes of a faulty transaction.

    ``tx_id`` defaults to the transaction with the most changes. ``hops`` is the length of the shortest dependency
    path from it. A transaction depends on another if it makes the next change to an order that the other changed.
    """
    dependents = dependent_transactions(read_table(spark, data_dir, "order_log"), tx_id)
    return dependents.select(
        "tx_id", F.col("hops").cast("int"), F.col("row_count").alias("order_count")
    )


def undo_transaction(
    spark: SparkSession, data_dir: str, tx_id: int | None = None
) -> DataFrame:
    """Compute the compensating changes that revert a faulty order transaction, by default the largest one.

    Returns one row per order that differs from its state before the transaction. If ``later_changes`` is
    nonzero, applying the row would also overwrite changes made by other transactions.
    """
    log = read_table(spark, data_dir, "order_log").drop("commit_ts", "captured_ts")
    return undoing_changes(log, largest_transaction(log) if tx_id is None else tx_id)
