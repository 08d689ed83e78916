"""A materialized view of orders joined to customers and products, updated incrementally as all three tables change.

A replica of the three tables is stored alongside the view, split into indexes named by the ``shelf`` column. Each table
is indexed by id. Orders are also indexed by customer and product, so a changed parent's orders are found without a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import ORDER_FIELDS, ORDER_FOREIGN_KEYS, ROW_SCHEMAS
from rowtide.operators.changelog import ROW_KEY, is_delete, recency
from rowtide.operators.sales import ORDER_DETAILS, with_order_details
from rowtide.operators.shapes import top_row_per_key, union_with_label
from rowtide.streaming.keyed import BUCKETS, KeyedTable, hash_bucket
from rowtide.streaming.runner import MaintainedTable, cached, for_each_batch

_INDEX_KEY = ["filed_id", "shelf"]
_ORDER_INDEX_PREFIX = "orders_of_"


def maintain_order_view(
    logs: DataFrame, base_path: str, interval: str | None = None, buckets: int = BUCKETS
) -> MaintainedTable:
    """Maintain the view from the union of the customer, product and order change logs.

    Each batch rejoins only the orders that changed, or whose customer or product changed.
    """
    spark = logs.sparkSession
    primary_index_cols = {"filed_id": F.col("id"), "shelf": F.col("table_name")}
    changes = logs.drop("tx_id", "commit_ts", "captured_ts").withColumns(
        primary_index_cols
    )
    bucket = F.concat_ws("-", "shelf", hash_bucket("filed_id", buckets))
    replica = KeyedTable(
        spark,
        f"{base_path}/tables",
        changes.schema,
        [*_INDEX_KEY, "id"],
        recency(),
        bucket=bucket,
    )
    schema = f"{ROW_SCHEMAS['orders']}, {ORDER_DETAILS}, op string"
    view = KeyedTable(spark, f"{base_path}/view", schema, ["id"], live=~is_delete())
    is_order = F.col("table_name") == "orders"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(top_row_per_key(batch, ROW_KEY, recency())) as latest_changes:
            incoming = latest_changes.filter(is_order)
            parents = latest_changes.filter(~is_order)
            with cached(
                _reindex_orders(
                    incoming.unionByName(
                        replica.entries(incoming.select(*_INDEX_KEY), batch_id)
                    )
                )
            ) as indexed:
                replica.merge(parents.unionByName(indexed), batch_id)
                if batch_id == 0:
                    view.merge(_join_parent_details(incoming, parents), batch_id)
                    return
                affected = indexed.filter(F.col("shelf") == "orders").unionByName(
                    _orders_for_parents(replica, parents)
                )
                with cached(affected.dropDuplicates(["id"])) as orders:
                    parent_keys = {
                        table: orders.select(fk).toDF("filed_id")
                        for fk, table in ORDER_FOREIGN_KEYS.items()
                    }
                    with cached(
                        replica.entries(union_with_label(parent_keys, "shelf"))
                    ) as referenced_parents:
                        view.merge(
                            _join_parent_details(orders, referenced_parents), batch_id
                        )

    query = for_each_batch(changes, process_batch, f"{base_path}/checkpoint", interval)
    return MaintainedTable(
        query, lambda: view.read().drop("op").withColumnRenamed("id", "order_id")
    )


def _index_keys() -> Column:
    """Return an array of an order's primary and secondary index keys."""
    indexes = {
        "id": "orders",
        **{fk: _ORDER_INDEX_PREFIX + table for fk, table in ORDER_FOREIGN_KEYS.items()},
    }
    return F.array(
        *[
            F.struct(F.col(key).alias("filed_id"), F.lit(name).alias("shelf"))
            for key, name in indexes.items()
        ]
    )


def _reindex_orders(versions: DataFrame) -> DataFrame:
    """Index each order's latest version under its old and new keys, so a former parent's entry is superseded."""
    latest = F.max_by(F.struct(*versions.drop(*_INDEX_KEY).columns), recency()).alias(
        "newer"
    )
    orders = versions.groupBy("id").agg(
        latest,
        F.array_distinct(F.flatten(F.collect_list(_index_keys()))).alias("places"),
    )
    return orders.select("newer.*", F.inline("places")).filter(F.isnotnull("filed_id"))


def _orders_for_parents(replica: KeyedTable, parents: DataFrame) -> DataFrame:
    indexed = replica.entries(
        parents.select(
            "filed_id", F.concat(F.lit(_ORDER_INDEX_PREFIX), "shelf").alias("shelf")
        )
    )
    return indexed.filter(F.array_contains(_index_keys(), F.struct(*_INDEX_KEY)))


def _join_parent_details(orders: DataFrame, parents: DataFrame) -> DataFrame:
    """Enrich ``orders`` with details of the non-deleted customers and products in ``parents``."""
    active = [
        parents.filter(~is_delete() & (F.col("table_name") == table))
        for table in ORDER_FOREIGN_KEYS.values()
    ]
    return with_order_details(orders.select("id", *ORDER_FIELDS, "op"), *active)
