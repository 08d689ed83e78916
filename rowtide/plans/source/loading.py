"""Jobs that load pending rows into the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import TABLES
from rowtide.operators import loading
from rowtide.operators.constraints import assign_sequential_ids, insert_if_absent
from rowtide.operators.shapes import union_all
from rowtide.sources.dataset import read_pending, read_table, table_path
from rowtide.sources.folders import exists, new_folder
from rowtide.sources.tables import publish_tables, replace_table


def load_source_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Bulk insert the pending rows into the three tables, enforcing the same constraints as the database.

    A row's ``outcome`` is the first match among ``unknown_table``, ``bad_value``, ``duplicate_email``,
    ``orphan`` and ``inserted``. Inserted rows get serial ids in ``seq`` order, and an order may reference a
    parent inserted in the same load.

    Writes new versions of the three tables, creating any that are missing. Rejected rows are written to the
    ``refused`` table with their raw values and the rejection reason.
    """
    existing_names = [
        table for table in TABLES if exists(spark, table_path(data_dir, f"db_{table}"))
    ]
    existing_tables = {
        table: read_table(spark, data_dir, f"db_{table}") for table in existing_names
    }
    load_result = loading.load_pending(
        read_table(spark, data_dir, "pending_inserts"), existing_tables
    )
    publish_tables(
        {**load_result.tables, "refused": load_result.refused()},
        out or new_folder(spark, "database"),
    )
    values = [
        F.when(F.col("outcome") == loading.INSERTED, F.col(name)).alias(name)
        for name in ("price", "quantity")
    ]
    return load_result.outcomes.select(
        "seq", "table_name", "outcome", "new_id", *values
    )


def conform_types(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cast the pending rows' raw strings to the column types and report failures in ``violations``.

    Names and emails are limited to 100 characters, quantities to 32 bits, and prices to eight integer digits after
    rounding to cents. Valid rows are written to the ``fitting`` table with typed values, and invalid rows to
    ``unfit`` with their raw strings.
    """
    column_types = [loading.NAME, loading.EMAIL, loading.PRICE, loading.QUANTITY]
    typed_df = loading.conform_types(
        read_table(spark, data_dir, "pending_inserts"), column_types
    )
    valid_df = typed_df.filter(loading.is_valid_row()).drop(
        "price_text", "quantity_text", "violations"
    )
    invalid_df = typed_df.filter(~loading.is_valid_row())
    tables = publish_tables(
        {"fitting": valid_df, "unfit": invalid_df}, out or new_folder(spark, "typed")
    )
    return (
        union_all(tables.values())
        .select("seq", "price", "quantity", "violations")
        .fillna({"violations": ""})
    )


def insert_customers_if_absent(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert the pending customers into a new version of the table, with ``ON CONFLICT DO NOTHING`` semantics.

    On an email conflict, an existing row takes precedence, then the lowest ``seq``; null emails never conflict.
    In the result, existing rows have an ``id`` and inserted rows have a ``seq``.
    """
    incoming = read_pending(spark, data_dir, "customers").select("seq", "name", "email")
    merged = insert_if_absent(
        read_table(spark, data_dir, "db_customers"), incoming, ["email"], "seq"
    )
    return replace_table(
        merged.select("id", "seq", "name", "email"),
        f"{out or new_folder(spark, 'merged')}/customers",
    )


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign serial ids to the pending orders without moving all rows to a single partition.

    Ids are deterministic: they are consecutive in ``seq`` order and start after the maximum existing id.
    """
    orders = assign_sequential_ids(
        read_table(spark, data_dir, "db_orders"),
        read_pending(spark, data_dir, "orders"),
        "seq",
    )
    return orders.select("seq", "id", "customer_id", "product_id", "quantity_text")
