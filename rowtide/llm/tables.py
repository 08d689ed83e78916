"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's columns listed in ``SCHEMAS``, keeping the types stored in its Parquet files."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)
