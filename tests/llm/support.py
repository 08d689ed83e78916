"""Small test corpora. All text is generated from random syllables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.llm.tables import SCHEMAS
from rowtide.operators.shapes import as_struct_type
from rowtide.sources.dataset import table_path

_SYLLABLES = "ba be ko ku la li mo mu na ne ra ri sa so ta tu vé zü".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    _salt bucket cluster count first grade gram key label language lines page part pivot rank row score secrets
    shard site size start tile total words
""".split()


def random_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = as_struct_type(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return with_conflicting_columns(
        make_table(spark, enumerate(texts), "doc_id bigint, text string")
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add unused columns whose names collide with the operators' own and whose type can't be hashed or compared."""
    dummy_map = F.create_map(F.lit("a"), F.lit(1))
    return rows.withColumns(
        {name: dummy_map for name in _CONFLICTING_COLUMNS if name not in rows.columns}
    )


def corpus_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()
