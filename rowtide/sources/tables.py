"""Idempotent, fault-tolerant writes to plain Parquet directories that any tool can read.

Rows are written to a hidden staging directory and moved into place once the write completes. Nothing is deleted:
replaced data is kept under ``_replaced`` for the owner's retention job. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.operators.shapes import as_struct_type, empty_table
from rowtide.session import default_settings
from rowtide.sources import folders


def read_parquet(
    spark: SparkSession, path: str, schema: str | StructType, pattern: str | None = None
) -> DataFrame:
    """Read a table, or only the files or partitions matching the glob ``pattern``. A missing table reads as empty."""
    paths = (
        folders.find(spark, path, pattern)
        if pattern
        else [path] * folders.exists(spark, path)
    )
    if not paths:
        return empty_table(spark, schema)
    # Cap listing parallelism; by default Spark launches a task per directory just to list it.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        df = spark.read.load(
            list(map(folders.escape_glob, paths)), "parquet", schema, basePath=path
        )
    return df.select(*as_struct_type(schema).names)


def append_once(
    rows: DataFrame, path: str, number: int, partition_by: Sequence[str] = ()
) -> None:
    """Idempotently append batch ``number`` to a table. A retry only completes an earlier attempt's remaining steps."""
    if not has_batch(rows.sparkSession, path, number):
        folders.move(
            rows.sparkSession,
            _write_staging(rows, path, partition_by),
            f"{path}/_batches/{number}",
        )
    finalize_batch(rows.sparkSession, path, number, partition_by)


def finalize_batch(
    spark: SparkSession, path: str, number: int, partition_by: Sequence[str] = ()
) -> None:
    """Move a batch's remaining staged files into the table, if the batch was committed."""
    for file in folders.find(
        spark, f"{path}/_batches/{number}", "*/" * len(partition_by) + "part-*"
    ):
        *partition_dirs, file_name = file.split("/")[-1 - len(partition_by) :]
        folders.move(
            spark,
            file,
            "/".join([path, *partition_dirs, f"batch-{number}-{file_name}"]),
        )


def has_batch(spark: SparkSession, path: str, number: int) -> bool:
    """Return whether a batch is committed, in which case :func:`append_once` ignores new rows for it."""
    return folders.exists(spark, f"{path}/_batches/{number}")


def next_batch(spark: SparkSession, path: str) -> int:
    """Return a table's next batch number."""
    return max(
        (
            int(batch.rpartition("/")[2]) + 1
            for batch in folders.find(spark, path, "_batches/*")
        ),
        default=0,
    )


def read_batch(
    spark: SparkSession, path: str, schema: str | StructType, number: int
) -> DataFrame:
    """Read the rows that one batch appended to an unpartitioned table."""
    return read_parquet(spark, path, schema, f"batch-{number}-*")


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **notes: str
) -> DataFrame:
    """Overwrite a table with ``rows`` and read it back. Each entry in ``notes`` is saved as a hidden metadata file."""
    spark, (parent, name) = rows.sparkSession, _split_path(rows.sparkSession, path)
    finalize_replacement(spark, path)
    staging_dir = _write_staging(rows, parent, partition_by)
    for key, text in notes.items():
        folders.write_text(spark, f"{staging_dir}/_{key}", text)
    folders.move(spark, staging_dir, f"{parent}/_next/{name}")
    finalize_replacement(spark, path)
    return read_parquet(spark, path, rows.schema)


def finalize_replacement(spark: SparkSession, path: str) -> None:
    """Promote a table's fully staged replacement, if one exists."""
    parent, name = _split_path(spark, path)
    if folders.exists(spark, f"{parent}/_next/{name}"):
        _promote_staging(spark, f"{parent}/_next/{name}", parent)


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite the ``column`` partitions present in ``rows``, one at a time."""
    for partition in folders.find(
        rows.sparkSession, _write_staging(rows, path, [column]), f"{column}=*"
    ):
        _promote_staging(rows.sparkSession, partition, path)


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each table at ``folder/<name>`` in the given order, and read them back."""
    return {name: replace_table(df, f"{folder}/{name}") for name, df in tables.items()}


def _write_staging(rows: DataFrame, parent: str, partition_by: Sequence[str]) -> str:
    staging_dir = f"{parent}/_attempts/{uuid.uuid4().hex}"
    folders.write_parquet(rows, staging_dir, partition_by)
    return staging_dir


def _promote_staging(spark: SparkSession, folder: str, parent: str) -> None:
    name = folder.rpartition("/")[2]
    if folders.exists(spark, f"{parent}/{name}"):
        folders.move(
            spark, f"{parent}/{name}", f"{parent}/_replaced/{uuid.uuid4().hex}/{name}"
        )
    folders.move(spark, folder, f"{parent}/{name}")


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = folders.qualify_path(spark, path).rpartition("/")
    return parent, name
