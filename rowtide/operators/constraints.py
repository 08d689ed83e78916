"""Database constraints as set operations: unique keys, foreign keys, insert-if-absent and sequential ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.sequences import Sequences
from rowtide.operators.shapes import (
    top_row_per_key,
    reverse_order,
    union_with_label,
    union_all,
)
from rowtide.operators.skew import skew_join


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [F.isnull(name) for name in columns])


def check_unique(
    df: DataFrame,
    keys: Sequence[str],
    primary: bool = False,
    compare: Sequence[str] = (),
) -> DataFrame:
    """Report unique constraint violations: ``duplicate`` for repeated keys and ``null_key`` for null primary keys.

    ``variants`` counts the distinct values of the ``compare`` columns per key, so 1 means the duplicates all match.
    """
    candidates = df if primary else df.filter(~_any_null(keys))
    variant_counts = candidates.groupBy(*keys, *compare).agg(
        F.count("*").alias("row_count")
    )
    key_counts = variant_counts.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("variants")
    )
    violation = F.when(_any_null(keys), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return key_counts.select(
        *keys, violation.alias("violation"), "row_count", "variants"
    ).filter(F.isnotnull("violation"))


def find_unique_conflicts(
    stored: DataFrame, pending: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report non-null keys that occur more than once across stored rows (with ``id``) and pending rows (with ``seq``)."""
    combined = union_all(
        [stored.select(*keys, "id"), pending.select(*keys, "seq")]
    ).filter(~_any_null(keys))
    key_counts = combined.groupBy(*keys).agg(
        F.count("id").alias("stored_rows"),
        F.count("seq").alias("pending_rows"),
        F.min("id").alias("first_id"),
        F.min("seq").alias("first_seq"),
    )
    return key_counts.filter(F.col("stored_rows") + F.col("pending_rows") > 1)


def unpivot_foreign_keys(
    df: DataFrame, fk_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot foreign key columns into ``column_name`` and ``parent_id``, dropping null references."""
    return df.unpivot(list(keep), list(fk_cols), "column_name", "parent_id").filter(
        F.isnotnull("parent_id")
    )


def check_foreign_keys(
    child: DataFrame, parents: Mapping[str, DataFrame], key: str = "id"
) -> DataFrame:
    """Return the child's ``key``, ``column_name`` and ``parent_id`` for each reference to a missing parent.

    ``parents`` maps each foreign key column to its parent table. Null foreign keys are not violations.
    """
    ids_by_column = {
        column: parent.select(F.col("id").alias("parent_id"))
        for column, parent in parents.items()
    }
    parent_ids = union_with_label(ids_by_column, "column_name")
    orphans = skew_join(
        unpivot_foreign_keys(child, list(parents), [key]),
        parent_ids,
        ["column_name", "parent_id"],
        "anti",
    )
    return orphans.select(key, "column_name", "parent_id")


def filter_non_conflicting_rows(
    target: DataFrame, incoming: DataFrame, unique_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the incoming rows whose unique key is not in ``target`` or in an earlier incoming row.

    ``order_by`` must be an integer column. Rows with null keys never conflict and are not shuffled.
    """
    deduplicated = top_row_per_key(
        incoming.filter(~_any_null(unique_cols)), unique_cols, reverse_order(order_by)
    )
    existing_keys = target.select(*unique_cols).distinct()
    return incoming.filter(_any_null(unique_cols)).unionByName(
        deduplicated.join(existing_keys, list(unique_cols), "anti")
    )


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, unique_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return ``target`` with the incoming rows inserted in order, as with ``ON CONFLICT DO NOTHING``."""
    return union_all(
        [target, filter_non_conflicting_rows(target, incoming, unique_cols, order_by)]
    )


def assign_sequential_ids(
    target: DataFrame, incoming: DataFrame, order_by: str
) -> DataFrame:
    """Assign consecutive ``id`` values to incoming rows in order, starting after the maximum id in ``target``.

    Ranges of ``order_by`` are numbered in parallel.
    """
    max_id = target.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return Sequences(incoming, [], [order_by]).number(incoming, "id", first=max_id + 1)
