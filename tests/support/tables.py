"""Helpers for collecting results as Python dicts and comparing them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rowtide.sources.dataset import SCHEMAS, table_path

Row = dict[str, Any]


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def stored_rows(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables present in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def comparable(value: Any) -> Any:
    """Normalize a value to a hashable form for comparison, dropping null fields."""
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, Mapping):
        return tuple(
            sorted(
                (name, comparable(item))
                for name, item in value.items()
                if item is not None
            )
        )
    return tuple(map(comparable, value)) if isinstance(value, list | tuple) else value


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: Iterable[Row]
) -> None:
    """Assert that rows match, ignoring order but counting duplicates. A missing field is treated as null."""
    actual_counts = Counter(
        map(
            comparable,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(comparable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
