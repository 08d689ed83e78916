"""Change history jobs for customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.history import (
    column_changes,
    erase_deleted_pii,
    linked_accounts,
    row_versions,
    versions_with_truncates,
    with_before_images,
)
from rowtide.operators.shapes import prefixed_fields
from rowtide.sources.dataset import read_table, table_path
from rowtide.sources.folders import new_folder
from rowtide.sources.tables import replace_table

PERSONAL_FIELDS = ("name", "email")


def restore_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the before image of each product change, since the source only sends after images.

    The before image comes from the change at ``previous_lsn``. It is null for a product's first change and
    after a delete.
    """
    log = read_table(spark, data_dir, "product_log").drop(
        "tx_id", "commit_ts", "captured_ts"
    )
    image_columns = prefixed_fields(["before", "after"], ["name", "price"])
    return with_before_images(log).select(
        "id", "lsn", "op", "previous_lsn", *image_columns
    )


def customer_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write customers as a slowly changing dimension (SCD Type 2), with one row per customer version.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current version. No-op
    updates don't create a version, and version numbering continues after a delete.
    """
    versions = row_versions(read_table(spark, data_dir, "customer_log"))
    return replace_table(versions, f"{out or new_folder(spark, 'history')}/customers")


def apply_truncates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the history and replica of tables that are occasionally truncated and reloaded.

    Events are ordered by LSN, so a late or redelivered truncate doesn't affect newer rows, and a newer truncate still
    applies to a late change. Both outputs are partitioned by table. Returns the history, whose open versions make up
    the replica.
    """
    out = out or new_folder(spark, "reloads")
    partition_columns = ["table_name"]
    versions = versions_with_truncates(read_table(spark, data_dir, "reload_changes"))
    # Spark writes empty strings to the null partition. Table names are never null, so restore the empty string.
    history = replace_table(versions, f"{out}/history", partition_columns).fillna(
        {"table_name": ""}
    )
    replace_table(
        history.filter(F.isnull("ended_by")).drop("valid_to", "ended_by"),
        f"{out}/replica",
        partition_columns,
    )
    return history


def customer_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit which transactions changed a customer's name or email, with one row per update and changed column.

    Each update is compared with the customer's previous change, and is skipped if that change is missing or is a
    delete.
    """
    return column_changes(read_table(spark, data_dir, "customer_log"))


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite the customer log with the PII of deleted customers erased from their history.

    Name and email are nulled in every row up to an id's last delete, including redeliveries; no rows are dropped.
    The written table is validated before it is returned. The owner of the original log is responsible for removing it.
    """
    redacted = erase_deleted_pii(
        read_table(spark, data_dir, "customer_log"), PERSONAL_FIELDS
    )
    written = replace_table(
        redacted, table_path(out or new_folder(spark, "erased"), "customer_log")
    )
    if not written.filter(
        F.col("erased") & F.coalesce(*PERSONAL_FIELDS).isNotNull()
    ).isEmpty():
        raise RuntimeError(
            "the rewritten log still holds personal data of deleted customers"
        )
    return written.select("seq", "id", "lsn", "op", *PERSONAL_FIELDS, "erased")


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify customers with multiple accounts by matching on current and historical emails.

    Links are transitive. Returns one row per id in the log, with the minimum id and size of its connected
    component.
    """
    return linked_accounts(read_table(spark, data_dir, "customer_log"))
