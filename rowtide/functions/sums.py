"""Exact sum aggregations that return 0 instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum an integer column, defaulting to 0."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts as ``decimal(38,2)``, defaulting to 0."""
    return total(column).cast("decimal(38,2)")
