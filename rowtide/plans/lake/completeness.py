"""Check lake completeness by reconciling it against the source topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.completeness import (
    completeness_by_partition,
    filter_discrepancies,
    reconcile_offsets,
)
from rowtide.sources.dataset import read_table
from rowtide.sources.folders import materialize, new_folder
from rowtide.sources.registry import read_registry
from rowtide.sources.tables import replace_table


def lake_completeness(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check per topic partition that every archived message was written exactly once, to the lake or to quarantine.

    Messages are matched by offset, so missing and duplicate rows don't cancel out. Tombstones and deletes are
    ``exempt``. The ``findings`` table lists every missing, duplicate, misrouted and unmatched offset.
    """
    messages, lake_positions = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "lake_positions")
    )
    reconciled = materialize(
        reconcile_offsets(messages, read_registry(spark, data_dir), lake_positions)
    )
    replace_table(
        filter_discrepancies(reconciled),
        f"{out or new_folder(spark, 'completeness')}/findings",
    )
    return completeness_by_partition(reconciled)
