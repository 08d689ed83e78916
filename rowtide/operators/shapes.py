"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_struct_type(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in as_struct_type(schema)
        ]
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return conform_to_schema(
        spark.range(0).select().limit(0), as_struct_type(schema).toNullable()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_schema(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str | StructType
) -> DataFrame:
    """Conform DataFrames to ``schema`` and union them. Return an empty DataFrame if there are none."""
    dfs = list(dfs)
    return (
        union_all(conform_to_schema(df, schema) for df in dfs)
        if dfs
        else empty_table(spark, schema)
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, recording each row's source table name in ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def top_row_per_key(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Return the row with the highest ``sort_key`` for each key.

    Each task partially aggregates its own rows first, so a hot key adds only one row per task to the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    top_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sort_key).alias("_best")
    )
    return top_rows.select(*keys, "_best.*").select(*df.columns)


def reverse_order(number: Column | str) -> Column:
    """Reverse the ordering of an integer column, for use in a sort key. Unlike negation, this can't overflow."""
    return F.bitwise_not(number)


def prefixed_fields(structs: Sequence[str], fields: Sequence[str]) -> list[Column]:
    """Flatten the given ``fields`` of each struct into columns named ``<struct>_<field>``."""
    return [
        F.col(struct)[field].alias(f"{struct}_{field}")
        for struct in structs
        for field in fields
    ]
