"""Reconstruct source transactions from change logs and analyse their dependencies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changelog import (
    deduplicate_changes,
    is_delete,
    infer_op,
    row_image,
)
from rowtide.operators.graphs import shortest_path_lengths, group_linked_nodes
from rowtide.operators.history import change_order
from rowtide.operators.sequences import Sequences, count_after, following
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize


def summarize_transactions(logs: DataFrame, count_cols: Mapping[str, str]) -> DataFrame:
    """Return one summary row per transaction; ``complete_ts`` is the latest first-arrival time of its changes.

    ``count_cols`` maps each table to the output column that counts the transaction's changes to that table.
    """
    delete_flag = is_delete().alias("deletes")
    metadata = logs.select(
        "table_name",
        "id",
        "lsn",
        "seq",
        "tx_id",
        delete_flag,
        "commit_ts",
        "captured_ts",
    )
    return (
        deduplicate_changes(metadata)
        .filter(F.isnotnull("tx_id"))
        .groupBy("tx_id")
        .agg(
            *[
                F.count_if(F.col("table_name") == table).alias(name)
                for table, name in count_cols.items()
            ],
            F.count_if("deletes").alias("deletes"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("commit_ts").alias("commit_ts"),
            F.max("captured_ts").alias("complete_ts"),
        )
    )


def replay_groups(log: DataFrame) -> DataFrame:
    """Split transactions into groups that modify disjoint rows, and number them in commit order within each group."""
    changes = log.filter(F.isnotnull("tx_id"))
    commits = changes.groupBy("tx_id").agg(F.max("lsn").alias("last_lsn"))
    grouped = materialize(
        group_linked_nodes(changes, "tx_id", "id").join(commits, "tx_id")
    )
    return (
        Sequences(grouped, ["group_id"], ["last_lsn", "tx_id"])
        .number(grouped, "replay_no")
        .drop("last_lsn")
    )


def dependent_transactions(log: DataFrame, root_tx_id: int | None = None) -> DataFrame:
    """Find the transitive dependents of ``root_tx_id``, by default the transaction with the most changes.

    A transaction depends on another if it makes the next change to a row the other modified. The result has
    ``hops``, the length of the shortest dependency path, and ``row_count``, the number of rows it changed.
    """
    sequences = change_order(log)
    changes = sequences.without_copies(
        log.select("id", "lsn", "seq", "tx_id"), "seq"
    ).filter(F.isnotnull("tx_id"))
    with_next_tx = sequences.annotate(
        changes, other=following("tx_id"), promise=count_after()
    )
    edges = materialize(
        with_next_tx.select(F.col("tx_id").alias("node"), "id", "other", "promise")
    )

    candidates = (
        edges if root_tx_id is None else edges.filter(F.col("node") == root_tx_id)
    )
    root = candidates.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
    reachable = shortest_path_lengths(
        root, edges.filter(F.col("node") != F.col("other"))
    )
    affected = skew_join(edges, reachable, ["node"], "inner")
    return affected.groupBy(F.col("node").alias("tx_id"), "hops").agg(
        F.count_distinct("id").alias("row_count")
    )


def largest_transaction(log: DataFrame) -> int | None:
    """Return the id of the transaction with the most changes, breaking ties by lowest id."""
    changes = deduplicate_changes(log.select("id", "lsn", "seq", "tx_id")).filter(
        F.isnotnull("tx_id")
    )
    largest = changes.groupBy("tx_id").count().orderBy(F.desc("count"), "tx_id").first()
    return largest.tx_id if largest else None


def undoing_changes(log: DataFrame, tx_id: int | None) -> DataFrame:
    """Return the compensating changes that restore a transaction's rows to their state just before it.

    The result has ``undo_op``, the fields to restore, and ``later_changes``, the number of changes from other
    transactions that the rollback would overwrite. Rows already in their prior state are omitted.
    """
    is_target_tx = F.col("tx_id") == tx_id
    affected_ids = materialize(log.filter(is_target_tx).select("id").distinct())
    changes = materialize(
        deduplicate_changes(skew_join(log, affected_ids, ["id"], "semi"))
    )
    start_lsns = (
        changes.filter(is_target_tx).groupBy("id").agg(F.min("lsn").alias("start_lsn"))
    )

    is_before_tx = F.col("lsn") < F.col("start_lsn")
    row_images = (
        skew_join(changes, start_lsns, ["id"], "inner")
        .groupBy("id")
        .agg(
            F.max_by(row_image(log), "lsn").alias("present"),
            F.max_by(row_image(log), F.when(is_before_tx, F.col("lsn"))).alias(
                "restored"
            ),
            (F.count_if(~is_before_tx) - F.count_if(is_target_tx)).alias(
                "later_changes"
            ),
        )
    )
    changed = row_images.filter(~F.col("present").eqNullSafe(F.col("restored")))
    return changed.select(
        "id",
        infer_op("present", "restored").alias("undo_op"),
        "restored.*",
        "later_changes",
    )
