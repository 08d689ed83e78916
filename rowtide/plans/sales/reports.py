"""Sales reports from the captured tables and their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import LOCAL_ZONE
from rowtide.operators import sales
from rowtide.operators.baskets import find_frequent_pairs
from rowtide.operators.changelog import is_insert
from rowtide.sources.dataset import read_dumps, read_table
from rowtide.sources.folders import new_folder
from rowtide.sources.tables import replace_table


def order_value_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each new order using the product price as of the order's commit time.

    The price comes from the latest product change committed at or before the order, identified by ``price_lsn``.
    It is null if the product was unknown, deleted or unpriced at that time.
    """
    orders, products = (
        read_table(spark, data_dir, name) for name in ("order_log", "product_log")
    )
    return sales.price_orders_as_of_commit(orders, products)


def revenue_rollup(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Roll up revenue from non-deleted orders, at current prices, to ``day``, ``month`` and ``total`` levels.

    Each order uses its latest values and is attributed to the date of its first change in ``zone``. ``unpriced``
    counts the orders missing a quantity or a price.
    """
    orders, products = (
        read_table(spark, data_dir, name) for name in ("order_log", "db_products")
    )
    return sales.revenue_by_period(orders, products, zone)


def top_products_per_week(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products of each UTC week, ranked by units in new orders.

    Ties are broken by lowest product id. Later updates and deletes of the orders are ignored.
    """
    orders, products = (
        read_table(spark, data_dir, name) for name in ("order_log", "db_products")
    )
    return sales.weekly_best_sellers(orders, products, top_n)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order count, units, distinct products, spend and most ordered product.

    Spend uses current prices and excludes orders missing a quantity or a price. Customers without orders have
    zero counts and totals.
    """
    return sales.customer_summary(**read_dumps(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: product pairs that co-occur in at least two baskets.

    A basket is one customer's new orders in a single transaction. A ``lift`` above 1 means the pair occurs more
    often than expected by chance.
    """
    basket_keys = ["tx_id", "customer_id"]
    new_orders = (
        read_table(spark, data_dir, "order_log")
        .filter(is_insert())
        .dropna(subset=[*basket_keys, "product_id"])
    )
    pairs = find_frequent_pairs(new_orders, basket_keys, "product_id")
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the share of each UTC week's new customers who ordered ``week_no`` weeks later.

    Cohorts only include customers whose signup is in the change log. Weeks with no active customers are omitted.
    """
    customers, orders = (
        read_table(spark, data_dir, name) for name in ("customer_log", "order_log")
    )
    return sales.cohort_retention(customers, orders)


def approx_active_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct buyer counts at ``day``, ``week`` and ``total`` levels, to within a few percent.

    Stores one small sketch per UTC day. Longer periods are computed by merging sketches, without rereading the log.
    """
    sketches = sales.daily_buyer_sketches(read_table(spark, data_dir, "order_log"))
    return sales.buyers_by_period(
        replace_table(sketches, f"{out or new_folder(spark, 'buyers')}/summaries")
    )
