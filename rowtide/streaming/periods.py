"""SCD Type 2 validity periods, maintained from a streaming change log and corrected for late-arriving changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changelog import is_delete
from rowtide.operators.history import annotate_changes
from rowtide.operators.sequences import following
from rowtide.operators.skew import skew_join
from rowtide.streaming.keyed import BUCKETS, KeyedTable, hash_bucket
from rowtide.streaming.runner import MaintainedTable, cached, for_each_batch


def maintain_periods(
    log: DataFrame, base_path: str, interval: str | None = None, buckets: int = BUCKETS
) -> MaintainedTable:
    """Store every distinct change with ``valid_to``, the commit time of the next change to the same row.

    Deletes are stored but excluded from reads. A row's history is recomputed only from the change preceding the
    batch's earliest, so in-order changes update one stored period regardless of the history's length.
    """
    schema = f"{log.schema.toDDL()}, valid_to timestamp"
    bucket = hash_bucket("id", buckets)
    table = KeyedTable(
        log.sparkSession,
        f"{base_path}/periods",
        schema,
        ["id", "lsn"],
        live=~is_delete(),
        bucket=bucket,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(batch),
            cached(table.entries(batch.select("id"), before=batch_id)) as stored,
            cached(
                batch.unionByName(
                    _affected_changes(stored, batch).select(*batch.columns)
                )
            ) as changes,
        ):
            table.merge(
                annotate_changes(changes, valid_to=following("commit_ts")), batch_id
            )

    return MaintainedTable(
        for_each_batch(log, process_batch, f"{base_path}/checkpoint", interval),
        table.read,
    )


def _affected_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored changes whose period the batch may close, and those that may close the batch's periods."""
    earliest = batch.groupBy("id").agg(F.min("lsn").alias("earliest"))
    previous_lsn = F.max(F.when(F.col("lsn") < F.col("earliest"), F.col("lsn")))
    start_lsns = skew_join(
        stored.select("id", "lsn"), earliest, ["id"], "inner"
    ).groupBy("id")
    start_lsns = start_lsns.agg(
        F.coalesce(previous_lsn, F.min("earliest")).alias("anchor")
    )
    return skew_join(stored, start_lsns, ["id"], "inner").filter(
        F.col("lsn") >= F.col("anchor")
    )
