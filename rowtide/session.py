"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default INT96 Parquet timestamps are slow to write and lack statistics, preventing data skipping by time.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# These settings don't affect results. They force skew join optimization, cache the generated code for all of a
# stream's plans across micro-batches, speed up plan construction, and disable the Spark UI by default.
RECOMMENDED_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def storage_settings(
    lake_format: str, s3_endpoint: str | None = None
) -> dict[str, str]:
    """Return the Spark settings for the Delta extension and catalog and for an S3-compatible endpoint, as needed."""
    settings = {}
    if lake_format == "delta":
        settings["spark.sql.extensions"] = "io.delta.sql.DeltaSparkSessionExtension"
        settings["spark.sql.catalog.spark_catalog"] = (
            "org.apache.spark.sql.delta.catalog.DeltaCatalog"
        )
    if s3_endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return settings


def build_session(
    app_name: str = "rowtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master, memory and jars come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
