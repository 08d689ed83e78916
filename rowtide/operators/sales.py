"""Sales metrics from the shop's tables and change logs. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.sums import sum_money, total
from rowtide.functions.times import local_date, utc_date, utc_week
from rowtide.operators.changelog import (
    deduplicate_changes,
    is_delete,
    is_insert,
    recency,
)
from rowtide.operators.history import join_parent_as_of
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

ORDER_DETAILS = "customer_name string, email string, product_name string, price decimal(10,2), amount decimal(21,2)"

# A sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def amount() -> Column:
    """Return the order amount: quantity times price."""
    return (F.col("quantity") * F.col("price")).cast("decimal(21,2)")


def _prices(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "price")


def _sales_by(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"), F.sum("quantity").alias("units")
    )


def _explode_grains(**period_starts: Column) -> Column:
    """Explode each row into one row per ``grain``, with the corresponding ``period_start``."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))


def with_order_details(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich orders with the ``ORDER_DETAILS`` columns, which are null where a foreign key is null or unmatched."""
    customer_dim = customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email"
    )
    product_dim = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price"
    )
    joined = skew_join(
        skew_join(orders, customer_dim, ["customer_id"]),
        product_dim,
        ["product_id"],
        measure_on=orders,
    )
    return joined.select(
        *orders.columns,
        "customer_name",
        "email",
        "product_name",
        "price",
        amount().alias("amount"),
    )


def price_orders_as_of_commit(
    order_log: DataFrame, product_log: DataFrame
) -> DataFrame:
    """Price each new order using the product price as of the order's commit."""
    changes = order_log.select(
        "id",
        "lsn",
        "seq",
        is_insert().alias("is_new"),
        "commit_ts",
        "product_id",
        "quantity",
    )
    prices = product_log.select("id", "lsn", "seq", "op", "commit_ts", "price")
    priced = join_parent_as_of(
        deduplicate_changes(changes).filter("is_new"),
        prices,
        "product_id",
        changes.filter("is_new"),
    )
    return priced.select(
        F.col("id").alias("order_id"),
        "lsn",
        F.col("commit_ts").alias("ordered_ts"),
        "product_id",
        "quantity",
        F.col("parent.lsn").alias("price_lsn"),
        "parent.after.price",
    ).withColumn("amount", amount())


def revenue_by_period(
    order_log: DataFrame, products: DataFrame, time_zone: str
) -> DataFrame:
    """Aggregate non-deleted orders by the local day and month of their first change, plus a grand total."""
    latest = F.max_by(
        F.struct(is_delete().alias("deleted"), "product_id", "quantity"), recency()
    )
    first_ts = F.min_by("commit_ts", F.struct("lsn", "seq"))
    orders = order_log.groupBy("id").agg(
        latest.alias("latest"), first_ts.alias("first_ts")
    )
    active_orders = orders.select(
        local_date("first_ts", time_zone).alias("day"), "latest.*"
    ).filter(~F.col("deleted"))
    # Pre-aggregate to at most one row per product and day, so the price join has no hot key.
    daily_sales = active_orders.groupBy("day", "product_id").agg(
        F.count("*").alias("order_count"),
        F.count("quantity").alias("quantified"),
        F.sum("quantity").alias("units"),
    )
    priced_count = F.when(F.isnotnull("price"), F.col("quantified")).otherwise(0)
    metrics = daily_sales.join(_prices(products), "product_id", "left").select(
        _explode_grains(
            day=F.col("day"), month=F.trunc("day", "month"), total=F.lit(None)
        ),
        "order_count",
        "units",
        (F.col("units") * F.col("price")).alias("revenue"),
        (F.col("order_count") - priced_count).alias("unpriced"),
    )
    total_placeholder = order_log.sparkSession.range(1).select(
        F.lit("total").alias("grain")
    )
    return (
        union_all([metrics, total_placeholder])
        .groupBy("grain", "period_start")
        .agg(
            total("order_count").alias("order_count"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            total("unpriced").alias("unpriced"),
        )
    )


def weekly_best_sellers(
    order_log: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products for each UTC week, ranked by units in new orders."""
    week_start = utc_week("commit_ts").alias("week_start")
    changes = order_log.select(
        "id",
        "lsn",
        "seq",
        is_insert().alias("is_new"),
        week_start,
        "product_id",
        "quantity",
    )
    new_orders = (
        deduplicate_changes(changes)
        .filter("is_new")
        .dropna(subset=["product_id", "quantity"])
    )
    weekly_sales = _sales_by(new_orders, "product_id", "week_start")
    # Spark applies the row_number limit in each task before the shuffle, so no task ranks a whole week.
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.desc("units"), "product_id")
    )
    top_products = weekly_sales.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    enriched = top_products.join(
        products.select(F.col("id").alias("product_id"), "name"), "product_id", "left"
    )
    return enriched.select(
        "week_start", "place", "product_id", "name", "units", "order_count"
    )


def customer_summary(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each customer's order count, units, distinct product count, spend and most ordered product."""
    keyed_orders = orders.filter(F.isnotnull("customer_id"))
    sales = _sales_by(keyed_orders, "customer_id", "product_id")
    product_sort_key = F.when(
        F.isnotnull("product_id"), F.struct(-F.col("order_count"), "product_id")
    )
    metrics = (
        skew_join(sales, _prices(products), ["product_id"], measure_on=keyed_orders)
        .groupBy("customer_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            F.count("product_id").alias("distinct_products"),
            sum_money(F.col("units") * F.col("price")).alias("spend"),
            F.min(product_sort_key)["product_id"].alias("favourite_product_id"),
        )
    )
    summary = customers.select(F.col("id").alias("customer_id"), "name").join(
        metrics, "customer_id", "left"
    )
    return summary.fillna(0, ["order_count", "units", "distinct_products", "spend"])


def sales_by_product(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each product's order count, number of buyers found in ``customers``, units and revenue."""
    sales = materialize(
        _sales_by(orders.filter(F.isnotnull("product_id")), "product_id", "customer_id")
    )
    known_customers = customers.select(
        F.col("id").alias("customer_id"), F.lit(True).alias("is_known")
    )
    metrics = (
        skew_join(sales, known_customers, ["customer_id"])
        .groupBy("product_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("is_known").alias("buyers"),
            F.sum("units").alias("units"),
        )
    )
    report = products.select(F.col("id").alias("product_id"), "name", "price").join(
        metrics, "product_id", "left"
    )
    zero_filled = report.fillna(0, ["order_count", "buyers", "units"])
    return zero_filled.withColumn(
        "revenue", (F.col("units") * F.col("price")).cast("decimal(38,2)")
    )


def cohort_retention(customer_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Compute the fraction of each weekly signup cohort that placed an order in each week from signup onwards."""
    signups = customer_log.filter(is_insert()).groupBy(F.col("id").alias("customer_id"))
    cohorts = signups.agg(utc_week(F.min("commit_ts")).alias("cohort_week"))
    new_orders = order_log.filter(is_insert() & F.isnotnull("customer_id"))
    active_weeks = new_orders.select(
        "customer_id", utc_week("commit_ts").alias("week")
    ).distinct()
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    activity = active_weeks.join(cohorts, "customer_id").filter(
        F.col("week") >= F.col("cohort_week")
    )
    counts = activity.groupBy("cohort_week", week_no).agg(
        F.count("*").alias("active_customers")
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def daily_buyer_sketches(order_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the customers who placed orders on each UTC ``day``."""
    new_orders = order_log.filter(is_insert() & F.isnotnull("customer_id"))
    by_day = new_orders.groupBy(utc_date("commit_ts").alias("day"))
    return by_day.agg(F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"))


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, per week and overall using only the daily sketches."""
    periods = sketches.select(
        _explode_grains(
            day=F.col("day"), week=F.trunc("day", "week"), total=F.lit(None)
        ),
        "sketch",
    )
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return periods.groupBy("grain", "period_start").agg(buyer_count.alias("customers"))
