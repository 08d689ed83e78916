"""Synthetic and sampled source databases for experiments and test environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.samples import generate_tables, sample_tables, top_up_tables
from rowtide.operators.shapes import union_with_label
from rowtide.sources.dataset import read_dumps, read_table
from rowtide.sources.folders import new_folder
from rowtide.sources.tables import publish_tables, replace_table


def generate_sample_tables(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate a synthetic test database that matches the source's scale and satisfies all its constraints.

    Given n customers in the dump, writes three tables with n customers, n products and 2n orders. The output is
    deterministic for a given n and ``seed``.
    """
    num_customers = read_table(spark, data_dir, "db_customers").count()
    tables = generate_tables(
        spark,
        customers=num_customers,
        products=num_customers,
        orders=2 * num_customers,
        seed=seed,
    )
    return union_with_label(
        publish_tables(tables, out or new_folder(spark, "generated")), "table_name"
    )


def top_up_source_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    growth: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Append synthetic rows to a copy of the database, for tests that need new inserts alongside real data.

    Each table gains ``growth`` times its row count (at least one row), with ids above its current maximum. New orders
    sample uniformly from all existing and new customers and products. Returns the union of the three written tables.
    """
    existing_tables, out = read_dumps(spark, data_dir), out or new_folder(
        spark, "grown"
    )

    def append_rows(table: str, new_rows: DataFrame) -> DataFrame:
        return replace_table(
            existing_tables[table].unionByName(new_rows), f"{out}/{table}"
        )

    new_row_counts = {
        table: max(1, round(growth * df.count()))
        for table, df in existing_tables.items()
    }
    return union_with_label(
        top_up_tables(existing_tables, new_row_counts, append_rows, seed), "table_name"
    )


def sample_customers_with_orders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    probability: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Subset the database for a test environment: sampled customers, all their orders, and the products ordered.

    Each customer is sampled with the given ``probability``, deterministically for a given ``seed``. Writes the
    three sampled tables with all columns and returns their row ids.
    """
    tables = sample_tables(read_dumps(spark, data_dir), probability, seed)
    return union_with_label(
        publish_tables(tables, out or new_folder(spark, "sample")), "table_name"
    ).select("table_name", "id")
