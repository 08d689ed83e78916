"""Shop datasets for experiments and test environments, either synthetic or sampled from a real database."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.draws import random_fraction, random_integer, random_word
from rowtide.model import ORDER_FOREIGN_KEYS
from rowtide.operators.constraints import filter_non_conflicting_rows
from rowtide.operators.sequences import Sequences
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

# Word lists for synthetic names, email addresses and products. The domains are reserved for examples.
_GIVEN_NAMES = "Ada Bruno Chiara Dmitri Elif Farid Greta Hugo Ines Jonas Keiko Lars Mira Noor Oskar Priya".split()
_FAMILY_NAMES = "Abara Berg Costa Duval Eze Fischer Gupta Horvat Ito Jansen Kowal Lind Moreau Novak Ortiz Park".split()
_MAIL_DOMAINS = "example.com example.net example.org".split()
_PRODUCT_NAMES = "apron basket candle desk easel funnel globe hammock jug kettle lamp mirror notebook oven".split()

_MAX_PRICE_CENTS = 99_999
_MAX_QUANTITY = 5

# Callback that takes a table name and new rows, and returns the full table after the insert. It may reassign their ids.
Insert = Callable[[str, DataFrame], DataFrame]


def generate_tables(
    spark: SparkSession,
    customers: int = 5,
    products: int = 5,
    orders: int = 10,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Generate the three tables with the given row counts, satisfying all their constraints.

    Each value is derived from the row id and the seed, so no shuffle or cross-table lookup is needed.
    """
    return {
        "customers": _generate_customers(spark, range(1, customers + 1), seed),
        "products": _generate_products(spark, range(1, products + 1), seed),
        "orders": _generate_orders(
            spark, range(1, orders + 1), customers, products, seed
        ),
    }


def top_up_tables(
    stored: Mapping[str, DataFrame],
    row_counts: Mapping[str, int],
    insert: Insert,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Insert ``row_counts`` synthetic rows into the three tables, parents first, and return the updated tables.

    Customers whose email already exists are skipped. Orders reference existing and new parents uniformly, even
    if their ids have gaps: the parents are numbered consecutively and each order picks a random row number.
    """
    spark = stored["orders"].sparkSession

    def next_ids(table: str) -> range:
        first_id = (stored[table].agg(F.max("id")).first()[0] or 0) + 1
        return range(first_id, first_id + row_counts[table])

    customers = filter_non_conflicting_rows(
        stored["customers"],
        _generate_customers(spark, next_ids("customers"), seed),
        ["email"],
        "id",
    )
    products = _generate_products(spark, next_ids("products"), seed)
    updated = {
        "customers": insert("customers", customers),
        "products": insert("products", products),
    }

    parents = {
        column: materialize(updated[table].select("id"))
        for column, table in ORDER_FOREIGN_KEYS.items()
    }
    raw_orders = orders = _generate_orders(
        spark, next_ids("orders"), *[ids.count() for ids in parents.values()], seed
    )
    for column, ids in parents.items():
        id_lookup = (
            Sequences(ids, [], ["id"]).number(ids, "place").toDF("parent_id", column)
        )
        orders = skew_join(orders, id_lookup, [column], "inner", measure_on=raw_orders)
        orders = orders.withColumn(column, F.col("parent_id")).select(
            *raw_orders.columns
        )
    return {**updated, "orders": insert("orders", orders)}


def _generate_rows(spark: SparkSession, ids: range, **columns: Column) -> DataFrame:
    return spark.range(ids.start, ids.stop).withColumns(columns)


def _generate_customers(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    given = random_word("id", seed, "given", _GIVEN_NAMES)
    family = random_word("id", seed, "family", _FAMILY_NAMES)
    mailbox = F.lower(F.concat_ws(".", given, family, "id"))
    domain = random_word("id", seed, "domain", _MAIL_DOMAINS)
    return _generate_rows(
        spark,
        ids,
        name=F.concat_ws(" ", given, family),
        email=F.concat_ws("@", mailbox, domain),
    )


def _generate_products(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    cents = random_integer("id", seed, "price", 1, _MAX_PRICE_CENTS).cast(
        "decimal(10,0)"
    )
    name = random_word("id", seed, "product name", _PRODUCT_NAMES)
    return _generate_rows(
        spark, ids, name=name, price=(cents / 100).cast("decimal(10,2)")
    )


def _generate_orders(
    spark: SparkSession, ids: range, customers: int, products: int, seed: int
) -> DataFrame:
    """Generate orders with random foreign keys from 1 to the number of ``customers`` and ``products``."""
    if ids and not (customers and products):
        raise ValueError("orders need at least one customer and one product")
    return _generate_rows(
        spark,
        ids,
        customer_id=random_integer("id", seed, "customer", 1, customers),
        product_id=random_integer("id", seed, "product", 1, products),
        quantity=random_integer("id", seed, "quantity", 1, _MAX_QUANTITY).cast("int"),
    )


def sample_tables(
    tables: Mapping[str, DataFrame], fraction: float, seed: int
) -> dict[str, DataFrame]:
    """Sample customers with probability ``fraction``, keeping exactly their orders and those orders' products.

    For a given seed, sampling depends only on the customer id, so orders can be filtered before the join,
    and a larger fraction yields a superset.
    """
    customers = tables["customers"].filter(
        random_fraction("id", seed, "sample") < fraction
    )
    sampled_orders = tables["orders"].filter(
        random_fraction("customer_id", seed, "sample") < fraction
    )
    customer_ids = customers.select(F.col("id").alias("customer_id"))
    orders = skew_join(sampled_orders, customer_ids, ["customer_id"], "semi").select(
        *sampled_orders.columns
    )
    products = tables["products"].join(
        orders.select(F.col("product_id").alias("id")).distinct(), "id", "semi"
    )
    return {"customers": customers, "products": products, "orders": orders}
