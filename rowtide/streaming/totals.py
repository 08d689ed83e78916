"""Running totals over streams, materialized as tables. Each batch writes only the totals that it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import utc_hour
from rowtide.operators.changelog import is_delete, recency
from rowtide.operators.shapes import top_row_per_key, union_all
from rowtide.streaming.events import deduplicate_stream
from rowtide.streaming.keyed import BUCKETS, KeyedTable, hash_bucket
from rowtide.streaming.replica import state_table
from rowtide.streaming.runner import (
    MaintainedTable,
    cached,
    for_each_batch,
    for_each_update,
)


def maintain_change_counts(
    logs: DataFrame, base_path: str, interval: str | None = None
) -> MaintainedTable:
    """Count deliveries and distinct changes per table, commit hour and operation."""
    group_keys = ["table_name", "hour_start", "op"]
    deliveries = logs.select(
        "table_name", utc_hour("commit_ts").alias("hour_start"), "op", "id", "lsn"
    )
    flagged = union_all(
        [deliveries, deduplicate_stream(deliveries).withColumn("is_first", F.lit(True))]
    )
    counts = flagged.groupBy(*group_keys).agg(
        F.count_if(F.isnull("is_first")).alias("deliveries"),
        F.count("is_first").alias("changes"),
    )
    return _store_aggregate(counts, group_keys, base_path, interval)


def maintain_topic_throughput(
    messages: DataFrame,
    window_duration: str,
    slide_duration: str,
    base_path: str,
    interval: str | None = None,
) -> MaintainedTable:
    """Count each topic's messages and bytes in windows of ``window_duration`` that start every ``slide_duration``."""
    size = F.coalesce(F.length("msg_value"), F.lit(0)).cast("bigint")
    sizes = messages.select(
        "topic",
        "msg_ts",
        F.isnull("msg_value").alias("is_tombstone"),
        size.alias("size"),
    )
    windows = sizes.groupBy(
        "topic",
        F.window("msg_ts", window_duration, slide_duration)["start"].alias(
            "window_start"
        ),
    ).agg(
        F.count("*").alias("messages"),
        F.count_if("is_tombstone").alias("tombstones"),
        F.sum("size").alias("value_bytes"),
        F.max("size").alias("largest_value"),
    )
    return _store_aggregate(windows, ["topic", "window_start"], base_path, interval)


def _store_aggregate(
    aggregates: DataFrame, keys: list[str], base_path: str, interval: str | None
) -> MaintainedTable:
    """Upsert each batch's updated aggregates into a table. Late rows are counted, so state is never evicted."""
    table = KeyedTable(
        aggregates.sparkSession, f"{base_path}/totals", aggregates.schema, keys
    )
    return MaintainedTable(
        for_each_update(aggregates, table.merge, f"{base_path}/checkpoint", interval),
        table.read,
    )


def maintain_product_totals(
    order_log: DataFrame,
    base_path: str,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> MaintainedTable:
    """Maintain each product's active order count and units as orders are inserted, updated, reassigned and deleted.

    Each order's latest change in a batch is added to the totals. If the order already exists, the older of that
    change and the stored one is retracted. Each batch reads only the buckets containing its orders and products.
    """
    spark = order_log.sparkSession
    changes = order_log.select("id", "lsn", "seq", "op", "product_id", "quantity")
    orders = state_table(
        spark, f"{base_path}/orders", changes.schema, hash_bucket("id", buckets)
    )
    totals_schema = "product_id bigint, order_count bigint, units bigint"
    has_orders = F.col("order_count") > 0
    by_product = hash_bucket("product_id", buckets)
    totals = KeyedTable(
        spark,
        f"{base_path}/totals",
        totals_schema,
        ["product_id"],
        live=has_orders,
        bucket=by_product,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(top_row_per_key(batch, ["id"], recency())) as incoming:
            orders.merge(incoming, batch_id)
            superseded = _superseded_changes(
                incoming, orders.entries(incoming.select("id"), before=batch_id)
            )
            with cached(
                _sum_deltas(_order_deltas(incoming, 1), _order_deltas(superseded, -1))
            ) as deltas:
                totals.merge(
                    _sum_deltas(
                        deltas,
                        totals.entries(deltas.select("product_id"), before=batch_id),
                    ),
                    batch_id,
                )

    return MaintainedTable(
        for_each_batch(changes, process_batch, f"{base_path}/checkpoint", interval),
        totals.read,
    )


def _superseded_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the older change for each id present in both DataFrames."""
    change = F.struct(recency().alias("recency"), *incoming.columns)
    joined = incoming.select("id", change.alias("arrived")).join(
        stored.select("id", change.alias("known")), "id"
    )
    return joined.select(F.least("arrived", "known").alias("older")).select("older.*")


def _order_deltas(orders: DataFrame, sign: int) -> DataFrame:
    active_orders = orders.filter(~is_delete() & F.isnotnull("product_id"))
    units = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))
    return active_orders.select(
        "product_id", F.lit(sign).alias("order_count"), (sign * units).alias("units")
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    products = union_all(deltas).groupBy("product_id")
    return products.agg(
        F.sum("order_count").alias("order_count"), F.sum("units").alias("units")
    )
