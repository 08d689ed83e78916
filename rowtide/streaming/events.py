"""Event streams derived from change logs: deduplicated changes, enriched orders, and orders soon after signup.

These streams accept arbitrarily late data, so they have no watermark and their state grows with the
changes seen. State is stored on disk and partitioned by the full change record to avoid hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import elapsed, to_micros, period_index
from rowtide.model import ORDER_FIELDS
from rowtide.operators.changelog import is_delete, is_insert
from rowtide.operators.sales import ORDER_DETAILS, with_order_details
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.sources.tables import append_once, read_batch, read_parquet
from rowtide.streaming.keyed import KeyedTable
from rowtide.streaming.runner import MaintainedTable, append_to_files, for_each_batch


def _deduplicate_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each task's Arrow batches, keeping the minimum of every other column.

    Spark's streaming deduplication has no map-side combine. It shuffles all duplicates of a row to the same
    task, so a heavily duplicated row would cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            deduplicated = groups.aggregate([(name, "min") for name in value_cols])
            yield from deduplicated.rename_columns([*keys, *value_cols]).select(
                batch.column_names
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, including across restarts."""
    return _deduplicate_within_partitions(df, df.columns).dropDuplicates()


def maintain_distinct_changes(
    log: DataFrame, folder: str, interval: str | None = None
) -> MaintainedTable:
    """Deduplicate an at-least-once change log into a table, appending each change on first arrival, however late."""
    return _append(deduplicate_stream(log.drop("seq", "captured_ts")), folder, interval)


def maintain_enriched_orders(
    order_log: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> MaintainedTable:
    """Append each non-delete order change, enriched from the static customer and product tables."""
    orders = order_log.filter(~is_delete()).select(
        "seq", F.col("id").alias("order_id"), *ORDER_FIELDS
    )
    path = f"{folder}/events"
    schema = f"{orders.schema.toDDL()}, {ORDER_DETAILS}"

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(with_order_details(batch_df, customers, products), path, batch_id)

    query = for_each_batch(orders, enrich_batch, f"{folder}/checkpoint", interval)
    return MaintainedTable(
        query, lambda: read_parquet(orders.sparkSession, path, schema)
    )


def maintain_signup_orders(
    customer_log: DataFrame,
    order_log: DataFrame,
    window: timedelta,
    folder: str,
    interval: str | None = None,
) -> MaintainedTable:
    """Maintain a table of orders placed at most ``window`` after the customer's signup, regardless of arrival order.

    A stream-stream join would keep every order in executor state indefinitely. Instead, both sides are stored in a
    state table by period and customer, with each signup under both periods its window overlaps. Each batch is joined
    only to state with the same keys. ``window`` is also the period length and must not change between restarts.
    """
    spark = order_log.sparkSession
    period = period_index("commit_ts", window)
    join_keys = ["period", "customer_id"]
    signups = customer_log.filter(is_insert()).select(
        F.explode(F.array(period, period + 1)), "id", "commit_ts"
    )
    orders = order_log.filter(is_insert() & F.isnotnull("customer_id")).select(
        period, "customer_id", "commit_ts", "id"
    )
    events = union_all(
        [
            orders.toDF(*join_keys, "ordered_ts", "order_id"),
            signups.toDF(*join_keys, "signup_ts"),
        ]
    )
    state_table = KeyedTable(spark, f"{folder}/filed", events.schema, events.columns)
    match_cols = ["customer_id", "signup_ts", "order_id", "ordered_ts"]
    matches = KeyedTable(
        spark, f"{folder}/events", events.select(*match_cols).schema, match_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_df.distinct(), batch_id)
        new_events = read_batch(spark, state_table.path, state_table.schema, batch_id)
        candidates = (
            state_table.entries(new_events.select(*join_keys))
            if batch_id
            else new_events
        )
        orders_df = candidates.drop("signup_ts").dropna()
        signups_df = candidates.select(*join_keys, "signup_ts").dropna()
        joined_df = skew_join(orders_df, signups_df, join_keys, "inner")
        matches.merge(
            joined_df.filter(
                elapsed("signup_ts", "ordered_ts").between(0, to_micros(window))
            ),
            batch_id,
        )

    return MaintainedTable(
        for_each_batch(events, process_batch, f"{folder}/checkpoint", interval),
        matches.read,
    )


def _append(df: DataFrame, folder: str, interval: str | None) -> MaintainedTable:
    query = append_to_files(df, f"{folder}/events", f"{folder}/checkpoint", interval)
    return MaintainedTable(
        query,
        lambda: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/events"),
    )
