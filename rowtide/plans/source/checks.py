"""Constraint checks, profiling and reconciliation for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import ORDER_FIELDS, ORDER_FOREIGN_KEYS
from rowtide.operators import constraints
from rowtide.operators.capture import capture_changes
from rowtide.operators.changelog import current_state
from rowtide.operators.profiling import profile_columns
from rowtide.operators.reconciliation import (
    compare_checksums,
    range_checksums,
    reconcile,
)
from rowtide.operators.shapes import prefixed_fields
from rowtide.sources.dataset import read_dumps, read_pending, read_table
from rowtide.sources.folders import new_folder
from rowtide.sources.tables import replace_table


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows in the orders dump, returning one row per foreign key violation.

    Null foreign keys are allowed and are not reported.
    """
    tables = read_dumps(spark, data_dir)
    parents = {column: tables[parent] for column, parent in ORDER_FOREIGN_KEYS.items()}
    return constraints.check_foreign_keys(tables["orders"], parents).toDF(
        "order_id", "column_name", "missing_id"
    )


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails that would violate the unique constraint when the pending customers are loaded.

    Returns one row per duplicate non-null email (exact match), with its row count and first occurrence in each of
    the existing and the pending customers.
    """
    existing = read_table(spark, data_dir, "db_customers")
    pending = read_pending(spark, data_dir, "customers")
    return constraints.find_unique_conflicts(existing, pending, ["email"])


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the three dumps to estimate the size and skew of a snapshot.

    All statistics are exact. ``top_count`` is the frequency of the most common value, and ``max_length`` is reported
    for string columns.
    """
    return profile_columns(read_dumps(spark, data_dir))


def capture_customer_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Capture changes by diffing two dumps of the customers table, without access to the transaction log.

    Writes a table with one envelope per changed id, containing ``op`` and the before and after images. Applying
    the changes to the older dump reproduces the newer one.
    """
    old, new = (
        read_table(spark, data_dir, name)
        for name in ("db_customers_old", "db_customers")
    )
    events = replace_table(
        capture_changes(old, new), f"{out or new_folder(spark, 'captured')}/events"
    )
    return events.select(
        "id", "op", *prefixed_fields(["before", "after"], ["name", "email"])
    )


def _order_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(
        read_table(spark, data_dir, "order_log").drop(
            "tx_id", "commit_ts", "captured_ts"
        )
    )


def reconcile_order_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica built from the change log against a source dump and list the orders to repair.

    ``finding`` is ``missing``, ``extra`` or ``different``, from the replica's perspective. The returned values
    come from the source.
    """
    return reconcile(
        _order_replica(spark, data_dir),
        read_table(spark, data_dir, "db_orders"),
        ORDER_FIELDS,
    )


def checksum_order_replica(
    spark: SparkSession, data_dir: str, range_size: int = 100
) -> DataFrame:
    """Find the id ranges in which the replica has drifted from the source, without a row-level join.

    Each side is aggregated to a row count and a checksum per ``range_size`` ids. Only ranges where ``agree`` is
    false need a row-level comparison or a new snapshot.
    """
    tables = _order_replica(spark, data_dir), read_table(spark, data_dir, "db_orders")
    return compare_checksums(
        *[range_checksums(df, ORDER_FIELDS, range_size) for df in tables]
    )
