"""Column profiling for source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowtide.operators.shapes import conform_to_schema, union_with_label


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact row, null and distinct counts, top value frequency and maximum string length.

    Every table is scanned once, and all columns share one shuffle by value.
    """
    cells = union_with_label(
        {name: _unpivot_cells(df) for name, df in tables.items()}, "table_name"
    )
    group_keys = ["table_name", "column_name"]
    value_counts = cells.groupBy(*group_keys, "is_text", "value").agg(
        F.sum("weight").alias("rows")
    )
    is_null = F.isnull("value")
    row_count = F.col("rows")
    return value_counts.groupBy(*group_keys).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(row_count)).alias("top_count"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).alias("max_length"),
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot a table to one string value per cell. A zero-weight placeholder row keeps an empty table's columns."""
    placeholder = conform_to_schema(
        df.sparkSession.range(1).select(), df.schema
    ).withColumn("_weight", F.lit(0))
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
            F.col(field.name).cast("string").alias("value"),
        )
        for field in df.schema
    ]
    weighted = df.withColumn("_weight", F.lit(1)).unionByName(placeholder)
    return weighted.select(F.inline(F.array(*cells)), F.col("_weight").alias("weight"))
