"""Reconstruct the state of the orders table from its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import instant
from rowtide.model import ORDER_FIELDS
from rowtide.operators.changelog import (
    is_delete,
    merge_batch,
    net_changes,
    recency,
    soft_deleted_state,
    state_as_of,
)
from rowtide.operators.shapes import top_row_per_key, prefixed_fields
from rowtide.sources.dataset import read_table
from rowtide.sources.folders import exists, new_folder
from rowtide.sources.tables import read_parquet, replace_table

MERGE_FROM = instant("2025-11-01")
WEEK_START = instant("2025-10-13")
WEEK_END = instant("2025-10-20")


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    merge_from: datetime = MERGE_FROM,
) -> DataFrame:
    """Merge one batch of changes into a stored orders table, as in a nightly incremental load.

    Changes captured before ``merge_from`` seed the target table and the rest form the batch. An older
    change never overwrites a newer one or restores a deleted order. Returns the merged table, where
    ``merge_action`` indicates whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    log = read_table(spark, data_dir, "order_log")
    columns = ["id", *ORDER_FIELDS, "lsn", "seq", "op"]
    in_batch = F.col("captured_ts") >= merge_from
    path = f"{out or new_folder(spark, 'merged')}/orders"
    if not exists(spark, path):
        replace_table(
            top_row_per_key(log.filter(~in_batch).select(*columns), ["id"], recency()),
            path,
        )
    batch = log.filter(in_batch).select(*columns)
    merged = replace_table(
        merge_batch(read_parquet(spark, path, batch.schema), batch), path
    )
    return merged.filter(~is_delete()).select(
        "id", *ORDER_FIELDS, "lsn", "merge_action"
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = WEEK_END
) -> DataFrame:
    """Return a point-in-time snapshot of the orders table as of ``moment``.

    Changes are selected by commit time, regardless of when they were captured. Each row includes the ``lsn`` and
    ``commit_ts`` of the change that produced it.
    """
    return state_as_of(read_table(spark, data_dir, "order_log"), moment)


def net_order_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Return the net changes needed to sync a consumer from ``start`` to ``end``.

    There is one row per order that differs between the two timestamps, with ``net_op`` and its old and new values.
    Changes that cancel out are omitted.
    """
    changes = net_changes(read_table(spark, data_dir, "order_log"), start, end)
    return changes.select(
        "id", "net_op", *prefixed_fields(["old", "new"], ORDER_FIELDS)
    )


def soft_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an orders table with soft deletes: deleted orders are flagged and retain their last values.

    Each row also includes the order's first and last change timestamps and its distinct change count.
    """
    return soft_deleted_state(read_table(spark, data_dir, "order_log"))
