"""Readers for the tables in a data directory. Each is a ``<name>.parquet`` file or directory with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.model import CHANGE_HEADER_SCHEMA, MESSAGE_SCHEMA, ROW_SCHEMAS, TABLES
from rowtide.operators.shapes import union_with_label
from rowtide.sources import folders

LOG_NAMES = {
    "customers": "customer_log",
    "products": "product_log",
    "orders": "order_log",
}

_COMBINED_ROW_SCHEMA = (
    "table_name string, id bigint, name string, email string, price decimal(10,2), "
    "customer_id bigint, product_id bigint, quantity int"
)

SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "schema_versions": "schema_id bigint, subject string, version_no int, schema_json string",
    **{
        LOG_NAMES[table]: f"{CHANGE_HEADER_SCHEMA}, {ROW_SCHEMAS[table]}"
        for table in TABLES
    },
    **{f"db_{table}": ROW_SCHEMAS[table] for table in TABLES},
    "db_customers_old": ROW_SCHEMAS["customers"],
    "pending_inserts": (
        "seq bigint, table_name string, name string, email string, price_text string, "
        "customer_id bigint, product_id bigint, quantity_text string"
    ),
    "lake_orders": f"{ROW_SCHEMAS['orders']}, ingestion_ts timestamp",
    "lake_objects": "object_key string, last_modified timestamp, file_bytes binary",
    "lake_positions": "topic string, partition_no int, msg_offset bigint, destination string, ingestion_ts timestamp",
    "snap_rows": f"seq bigint, {_COMBINED_ROW_SCHEMA}",
    "snap_positions": "table_name string, lsn bigint, taken_ts timestamp",
    "reload_changes": f"{CHANGE_HEADER_SCHEMA}, {_COMBINED_ROW_SCHEMA}",
}

# Process a backlog in micro-batches of about this size, so a failure retries one batch rather than the whole run.
BATCH_BYTES = 256 * 2**30

# By default, a file stream skips new files dated over a week before the latest one, e.g. files restored from backup.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the data directory, including files added later."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or file as a stream, oldest file first."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a glob that matches only this file.
        parent_dir, _, file_name = folders.escape_glob(
            folders.qualify_path(spark, path)
        ).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)
        .parquet(path)
    )


def read_dumps(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the database dump of every captured table."""
    return {table: read_table(spark, data_dir, f"db_{table}") for table in TABLES}


def read_pending(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the pending inserts for one table."""
    return read_table(spark, data_dir, "pending_inserts").filter(
        F.col("table_name") == table
    )


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of all change logs, with the source table in ``table_name``."""
    return union_with_label(
        {table: read_table(spark, data_dir, log) for table, log in LOG_NAMES.items()},
        "table_name",
    )


def stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the union of all change logs, with the source table in ``table_name``."""
    return union_with_label(
        {table: stream_table(spark, data_dir, log) for table, log in LOG_NAMES.items()},
        "table_name",
    )
