"""Row history derived from a change log: before images, version validity periods and PII erasure."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import TRUNCATE, UPDATE
from rowtide.operators.changelog import (
    deduplicate_changes,
    is_delete,
    row_fields,
    row_image,
    row_key,
)
from rowtide.operators.graphs import group_linked_nodes
from rowtide.operators.sequences import (
    SLICE,
    WindowAggregate,
    Sequences,
    count_before,
    following,
    previous,
)
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize


def change_order(log: DataFrame) -> Sequences:
    """Order each row's changes by log position."""
    return Sequences(log, row_key(log), ["lsn"])


def annotate_changes(log: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
    """Drop redeliveries and compute window ``aggregates`` over each row's changes, in one shuffle."""
    window = change_order(log)
    return window.annotate(window.without_copies(log, "seq"), **aggregates).drop(SLICE)


def _with_after_image(log: DataFrame) -> DataFrame:
    return log.withColumn("after", row_image(log)).drop(*row_fields(log))


def with_before_images(log: DataFrame) -> DataFrame:
    """Return each distinct change with ``previous_lsn`` and its ``before`` and ``after`` row images as structs.

    An image is null when the row doesn't exist: before its first known change and after a delete.
    """
    with_previous = annotate_changes(
        _with_after_image(log), predecessor=previous(F.struct("lsn", "after"))
    )
    before_columns = {
        "previous_lsn": F.col("predecessor.lsn"),
        "before": F.col("predecessor.after"),
    }
    return with_previous.withColumns(before_columns).drop("predecessor")


def row_versions(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history table: one row per version, from ``valid_from`` until ``valid_to``.

    A no-op change creates no version, and a delete only closes the current one.
    """
    window = change_order(log)
    changes = window.without_copies(
        _with_after_image(log).drop("tx_id", "captured_ts"), "seq"
    )
    with_previous = window.annotate(changes, predecessor=previous(F.struct("after")))
    modified = with_previous.filter(
        ~F.col("after").eqNullSafe(F.col("predecessor.after"))
    )
    periods = window.annotate(
        modified,
        earlier_versions=count_before(~is_delete()),
        valid_to=following("commit_ts"),
    )
    return periods.filter(~is_delete()).select(
        *row_key(log),
        (F.col("earlier_versions") + 1).alias("version_no"),
        "after.*",
        F.col("commit_ts").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def versions_with_truncates(log: DataFrame) -> DataFrame:
    """Build a history table from a multi-table log in which a truncate, which has no id, empties its table.

    Every distinct non-delete change opens a version. It ends at the row's next change or the table's next truncate
    by ``lsn`` (the truncate wins ties), and ``ended_by`` records the cause. Truncates are found with a sliced
    look-ahead window over each table's log, so the cost doesn't grow with their number.
    """
    is_truncate = F.col("op") == TRUNCATE
    cause = (
        F.when(is_truncate, "truncate").when(is_delete(), "delete").otherwise("change")
    )
    end_event = F.struct(
        "lsn", (~is_truncate).alias("yields"), "commit_ts", cause.alias("cause")
    )
    events = log.drop("tx_id", "captured_ts")
    truncates = deduplicate_changes(
        events.filter(is_truncate).select("table_name", "lsn", "seq", "op", "commit_ts")
    )
    changes = annotate_changes(
        events.filter(~is_truncate & F.isnotnull("id")),
        next_change=following(end_event),
    )

    timeline = materialize(union_all([changes.filter(~is_delete()), truncates]))
    table_window = Sequences(timeline, ["table_name"], ["lsn", ~is_truncate, "seq"])
    with_next_truncate = table_window.annotate(
        timeline, next_truncate=following(F.when(is_truncate, end_event))
    )
    end = F.least("next_change", "next_truncate")
    period = [
        F.col("commit_ts").alias("valid_from"),
        end["commit_ts"].alias("valid_to"),
    ]
    versions = with_next_truncate.filter(~is_truncate)
    return versions.select(
        "table_name",
        "id",
        "lsn",
        *row_fields(log),
        *period,
        end["cause"].alias("ended_by"),
    )


def column_changes(log: DataFrame) -> DataFrame:
    """List each changed field's old and new values as strings. Updates without a before image are skipped."""
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col("after")[name].cast("string").alias("new_value"),
        )
        for name in row_fields(log)
    ]
    updates = with_before_images(log.drop("captured_ts")).filter(
        (F.col("op") == UPDATE) & F.isnotnull("before")
    )
    exploded = updates.select(
        *row_key(log), "lsn", F.inline(F.array(*fields)), "tx_id", "commit_ts"
    )
    return exploded.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def update_patterns(logs: DataFrame) -> DataFrame:
    """Count updates that have a before image, by table and comma-separated ``changed_columns``."""
    changes = with_before_images(logs.drop("tx_id", "commit_ts", "captured_ts"))
    changed = [
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
        for name in row_fields(logs)
    ]
    updates = changes.filter((F.col("op") == UPDATE) & F.isnotnull("before"))
    patterns = updates.groupBy(
        "table_name", F.concat_ws(",", *changed).alias("changed_columns")
    )
    return patterns.agg(
        F.count("*").alias("updates"), F.count_distinct("id").alias("distinct_rows")
    )


def erase_deleted_pii(log: DataFrame, pii_fields: Sequence[str]) -> DataFrame:
    """Null out the PII fields of every change up to and including a row's last delete, and flag it as ``erased``."""
    keys = row_key(log)
    last_deletes = (
        log.filter(is_delete()).groupBy(*keys).agg(F.max("lsn").alias("deleted_at"))
    )
    is_erased = F.coalesce(F.col("lsn") <= F.col("deleted_at"), F.lit(False))
    columns = [
        (
            F.when(~is_erased, F.col(name)).alias(name)
            if name in pii_fields
            else F.col(name)
        )
        for name in log.columns
        if name != "erased"
    ]
    return skew_join(log, last_deletes, keys).select(
        *columns, is_erased.alias("erased")
    )


def linked_accounts(customer_log: DataFrame) -> DataFrame:
    """Group accounts that have ever used the same email, ignoring surrounding spaces and ASCII case."""
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    customer_emails = customer_log.select(
        F.col("id").alias("customer_id"), F.nullif(email, F.lit("")).alias("email")
    )
    return group_linked_nodes(customer_emails, "customer_id", "email")


def join_parent_as_of(
    events: DataFrame,
    parent_log: DataFrame,
    foreign_key: str,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """As-of join each change in ``events`` to its parent's latest change committed at or before it.

    The ``parent`` struct holds that change's ``lsn`` and, unless it is a delete, the parent's fields in
    ``after``. Both sides are unioned into one timeline per parent and the parent's changes are forward-filled,
    so the join never fans out. ``measure_on`` is a cheaper substitute for ``events`` when measuring skew.
    """
    version = F.struct("lsn", row_image(parent_log).alias("after"))

    def build_timeline(parents: DataFrame, children: DataFrame) -> DataFrame:
        versions = parents.select(
            F.col("id").alias(foreign_key), "commit_ts", "lsn", version.alias("parent")
        )
        return union_all(
            [
                versions.withColumn("is_event", F.lit(False)),
                children.withColumn("is_event", F.lit(True)),
            ]
        )

    skew_input = build_timeline(
        parent_log, events if measure_on is None else measure_on
    )
    window = Sequences(
        skew_input, [foreign_key], ["commit_ts", "is_event", "lsn", "id"]
    )
    forward_filled = window.annotate(
        build_timeline(deduplicate_changes(parent_log), events),
        parent=previous("parent"),
    )
    return forward_filled.filter("is_event").select(*events.columns, "parent")
