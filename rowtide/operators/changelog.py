"""Derive a table's current state, point-in-time state and net changes from its change log.

A change log has the columns of ``CHANGE_HEADER_SCHEMA``, followed by the changed row's ``id`` and the rest of its
after image. Changes may be late, duplicated or lost; only ``lsn`` determines the order of a row's changes.
Multiple logs may be unioned, with a ``table_name`` column identifying the source table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rowtide.model import DELETE, INSERT, UPDATE
from rowtide.operators.shapes import top_row_per_key, reverse_order, union_with_label

# The id comes first because sorting is fastest when the leading key has high cardinality.
ROW_KEY = ("id", "table_name")

_METADATA_COLUMNS = (*ROW_KEY, "seq", "lsn", "tx_id", "op", "commit_ts", "captured_ts")


def row_fields(log: DataFrame) -> list[str]:
    """Return the names of the changed row's data columns, excluding its id."""
    return [name for name in log.columns if name not in _METADATA_COLUMNS]


def row_key(log: DataFrame) -> list[str]:
    """Return the names of the key columns that identify the changed row."""
    return [name for name in ROW_KEY if name in log.columns]


def is_delete() -> Column:
    """Return a predicate that matches deletes."""
    return F.col("op") == DELETE


def is_insert() -> Column:
    """Return a predicate that matches inserts."""
    return F.col("op") == INSERT


def row_image(log: DataFrame) -> Column:
    """Return the after image of the row's data columns as a struct, or null for a delete."""
    return F.when(~is_delete(), F.struct(*row_fields(log)))


def infer_op(before_col: str, after_col: str) -> Column:
    """Infer the operation from two differing row images. A null image means the row does not exist."""
    return (
        F.when(F.isnull(before_col), INSERT)
        .when(F.isnull(after_col), DELETE)
        .otherwise(UPDATE)
    )


def recency() -> Column:
    """Return a sort key for a row's changes: the highest ``lsn`` is the latest, with ties going to the first arrival."""
    return F.struct("lsn", reverse_order("seq").alias("arrival"))


def deduplicate_changes(log: DataFrame) -> DataFrame:
    """Deduplicate changes by row key and ``lsn``, keeping the first arrival.

    Unless the log has string columns, Spark uses hash aggregation and avoids a sort.
    """
    dedup_keys = [*row_key(log), "lsn"]
    first_value_aggs = [
        F.min_by(name, "seq").alias(name)
        for name in log.columns
        if name not in dedup_keys
    ]
    return log.groupBy(*dedup_keys).agg(*first_value_aggs).select(*log.columns)


def _group_changes_by_key(
    log: DataFrame, condition: Column | None = None
) -> GroupedData:
    """Group deduplicated changes by row key, optionally filtered by ``condition``. A ``live`` flag replaces ``op``."""
    changes = deduplicate_changes(log.withColumn("live", ~is_delete()).drop("op"))
    return (changes if condition is None else changes.filter(condition)).groupBy(
        *row_key(log)
    )


def _latest_value_aggs(
    columns: Sequence[str], condition: Column | None = None
) -> list[Column]:
    """Build aggregates that take ``columns`` from a row's latest deduplicated change matching ``condition``, if given."""
    lsn = F.col("lsn") if condition is None else F.when(condition, F.col("lsn"))
    return [F.max_by(name, lsn).alias(name) for name in columns]


def current_state(log: DataFrame) -> DataFrame:
    """Return the current table state: the latest change for each key, excluding deleted rows."""
    return top_row_per_key(log, row_key(log), recency()).filter(~is_delete())


def state_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table state after applying all changes committed at or before ``as_of``."""
    state_aggs = _latest_value_aggs([*row_fields(log), "lsn", "commit_ts", "live"])
    return (
        _group_changes_by_key(log, F.col("commit_ts") <= as_of)
        .agg(*state_aggs)
        .filter("live")
        .drop("live")
    )


def net_changes(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Collapse the changes from ``start`` (inclusive) to ``end`` (exclusive) into at most one per row.

    The result has ``net_op`` and the row images ``old`` and ``new``, which are null when the row does not exist.
    """

    def get_state_before(cutoff: datetime) -> Column:
        is_live, *fields = _latest_value_aggs(
            ["live", *row_fields(log)], F.col("commit_ts") < cutoff
        )
        return F.when(is_live, F.struct(*fields))

    grouped = _group_changes_by_key(log, F.col("commit_ts") < max(start, end))
    states = grouped.agg(
        get_state_before(start).alias("old"), get_state_before(end).alias("new")
    )
    return states.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "net_op", infer_op("old", "new")
    )


def soft_deleted_state(log: DataFrame) -> DataFrame:
    """Return the last known values of every row in the log, retaining deleted rows with a ``deleted`` flag."""
    return _group_changes_by_key(log).agg(
        *_latest_value_aggs(row_fields(log), F.col("live")),
        (~F.max_by("live", "lsn")).alias("deleted"),
        F.min_by("commit_ts", "lsn").alias("first_ts"),
        F.max_by("commit_ts", "lsn").alias("changed_ts"),
        F.count("*").alias("changes"),
    )


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``stored``, returning the latest change for each key.

    ``merge_action`` records whether the batch inserted, updated or kept the row. Deletes are retained so that
    stale changes in later batches cannot restore deleted rows.
    """
    keys = row_key(batch)
    in_batch = F.col("origin") == "batch"
    change = F.struct(*[name for name in batch.columns if name not in keys])
    changes = union_with_label({"stored": stored, "batch": batch}, "origin")
    merged = changes.groupBy(*keys).agg(
        F.max_by(change, recency()).alias("merged"),
        F.max_by(
            F.when(~is_delete(), F.col("seq")), F.when(~in_batch, recency())
        ).alias("stored_seq"),
    )
    action = F.when(F.isnull("stored_seq"), "inserted").when(
        F.col("stored_seq") == F.col("merged.seq"), "kept"
    )
    return merged.select(
        *keys, "merged.*", action.otherwise("updated").alias("merge_action")
    )
