"""List, validate, preview, read and compact lake files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import UNIFIED_ROW_SCHEMA, ROW_SCHEMAS, TABLES, topic_name
from rowtide.operators import lake_files, landed
from rowtide.operators.checkpoints import batch_offsets
from rowtide.operators.sales import sales_by_product
from rowtide.sources.dataset import read_table
from rowtide.sources.folders import new_folder
from rowtide.sources.lake import TARGET_FILE_BYTES

# The widest schema across all files written to each lake table.
LAKE_SCHEMAS = {
    "customers": f"{ROW_SCHEMAS['customers']}, phone string, ingestion_ts timestamp",
    "products": f"{ROW_SCHEMAS['products']}, ingestion_ts timestamp",
    "orders": f"{ROW_SCHEMAS['orders']}, ingestion_ts timestamp",
}


def _read_data_files(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return lake_files.filter_data_files(
        read_table(spark, data_dir, "lake_objects"),
        [topic_name(table) for table in tables],
    )


def list_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's data files, excluding table metadata and checkpoints.

    ``recency`` ranks each topic's files from 1, newest first, with ties broken by path. Files are not opened, so
    corrupt files are listed too.
    """
    return lake_files.list_data_files(read_table(spark, data_dir, "lake_objects"))


def lake_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open every data file in the lake to detect corruption before it breaks downstream readers.

    A file's ``status`` is ``ok``, ``empty`` or ``unreadable``. For readable files, the result also includes the
    row count and id range.
    """
    files = lake_files.filter_data_files(read_table(spark, data_dir, "lake_objects"))
    return lake_files.file_health(files).drop("last_modified", "size_bytes")


def preview_latest_lake_file(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table: str = "orders",
    rows: int = 5,
) -> DataFrame:
    """Preview the first ``rows`` rows of a table's latest readable, non-empty file.

    Newer files that are empty or unreadable are reported in the ``passed_over`` table. If no file qualifies, the
    result is empty.
    """
    selection = lake_files.latest_nonempty_files(
        _read_data_files(spark, data_dir, table), LAKE_SCHEMAS[table]
    )
    lake_files.report_skipped_files(
        selection.passed_over, f"{out or new_folder(spark, 'preview')}/passed_over"
    )
    return lake_files.preview(selection.files, LAKE_SCHEMAS[table], rows)


def latest_nonempty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the latest readable, non-empty file of each of the three lake tables.

    ``row_no`` is the row's position within its file. Columns missing from a file are null.
    """
    schema = f"{UNIFIED_ROW_SCHEMA}, ingestion_ts timestamp"
    selection = lake_files.latest_nonempty_files(
        _read_data_files(spark, data_dir, *TABLES), schema
    )
    return lake_files.scan_readable_files(
        selection.files, schema, ["topic", "object_key"]
    )


def scan_readable_files(
    spark: SparkSession, data_dir: str, out: str | None = None, table: str = "customers"
) -> DataFrame:
    """Scan a lake table, tolerating corrupt files and schema drift.

    Each row includes its source file and position in that file; columns missing from a file are null. Files that
    are empty, corrupt or have incompatible types are reported in the ``passed_over`` table.
    """
    scan = lake_files.scan_with_status(
        _read_data_files(spark, data_dir, table), LAKE_SCHEMAS[table]
    )
    lake_files.report_skipped_files(
        scan.passed_over, f"{out or new_folder(spark, 'scan')}/passed_over"
    )
    return scan.rows


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every batch ingested into the three lake tables.

    A batch is the set of rows with the same topic and ``ingestion_ts``. Returns per-batch counts of rows, null ids,
    distinct ids and files.
    """
    files = _read_data_files(spark, data_dir, *TABLES)
    rows = lake_files.scan_readable_files(
        files, "id bigint, ingestion_ts timestamp", ["topic", "object_key"]
    )
    return landed.ingestion_audit(rows)


def checkpoint_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stream's offset history from its checkpoint, to detect idle periods and offset resets.

    Returns one row per topic, partition and checkpointed batch, with the batch's end offset and its
    ``advance`` since the previous checkpointed batch.
    """
    return batch_offsets(read_table(spark, data_dir, "lake_objects"))


def compact_lake_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    table: str = "orders",
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a lake table's small files into files of about ``target_bytes`` to speed up scans.

    The compacted table is written to a new directory and returned; the original files are left in place. The job
    fails on a row count mismatch, and reports unreadable files in the ``passed_over`` table.
    """
    out = out or new_folder(spark, "compaction")
    path = f"{out}/output/{topic_name(table)}"
    compaction = lake_files.compact_files(
        _read_data_files(spark, data_dir, table),
        LAKE_SCHEMAS[table],
        path,
        target_bytes,
    )
    lake_files.report_skipped_files(compaction.left_out, f"{out}/passed_over")
    return compaction.rows


def register_lake_tables(
    spark: SparkSession, data_dir: str, prefix: str = "landed_"
) -> None:
    """Register the three lake tables as temporary SQL views, such as ``landed_customers``."""
    for table, schema in LAKE_SCHEMAS.items():
        lake_files.scan_readable_files(
            _read_data_files(spark, data_dir, table), schema
        ).createOrReplaceTempView(prefix + table)


def lake_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product directly from the lake, using the most recently written image of each id.

    The lake doesn't reflect deletes, so deleted orders are still counted. The tables remain registered as the views
    ``landed_customers``, ``landed_products`` and ``landed_orders``.
    """
    register_lake_tables(spark, data_dir)
    return sales_by_product(
        **{
            table: landed.last_written_images(spark.table(f"landed_{table}"))
            for table in TABLES
        }
    )
