"""Keyed streaming state, stored as a merge-on-read Parquet table to which every batch appends its changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.operators.shapes import (
    as_struct_type,
    top_row_per_key,
    empty_table,
    conform_to_schema,
)
from rowtide.operators.skew import SkewedKeys, skew_join
from rowtide.sources import folders, tables
from rowtide.streaming.runner import cached

BATCH_NO, BUCKET = "batch_no", "bucket"

# A batch reads every bucket containing its keys, so large tables need many more. The count is fixed by the first batch.
BUCKETS = 64


def hash_bucket(key: str, buckets: int) -> Column:
    """Return the bucket partition value for each row, based on the hash of ``key``."""
    return F.format_string(f"%d-of-{buckets}", F.pmod(F.xxhash64(key), F.lit(buckets)))


class KeyedTable:
    """A table of row versions, tagged with their batch number and resolved to one current version per key.

    The current version has the highest ``precedence`` or, by default, the latest batch number. If it isn't ``live``,
    it acts as a tombstone: the key is hidden and stale changes are still ignored. Tables used for key lookups are
    partitioned by ``bucket``, a :func:`hash_bucket` of a key column, so a lookup reads only the partitions it needs.
    """

    COMPACT_EVERY = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        precedence: Column | None = None,
        live: Column | None = None,
        bucket: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct_type(schema)
        self.keys = list(keys)
        self.precedence = precedence
        self.live = F.lit(True) if live is None else live
        self.bucket = bucket
        self._partition_by = [] if bucket is None else [BUCKET]
        self._stored = StructType([*self.schema, StructField(BATCH_NO, LongType())])
        tables.finalize_replacement(spark, path)

    def merge(self, changes: DataFrame, number: int) -> None:
        """Upsert a batch idempotently. If the table has no precedence, keys in ``changes`` must be unique."""
        self._begin(number)
        entries = conform_to_schema(changes, self.schema).withColumn(
            BATCH_NO, F.lit(number).cast("bigint")
        )
        entries = entries if self.precedence is None else self._deciding(entries)
        if self.bucket is None:
            tables.append_once(self._filed(entries), self.path, number)
        else:
            with cached(entries):
                tables.append_once(
                    self._filed(entries), self.path, number, self._partition_by
                )

    def read(self) -> DataFrame:
        """Read the current version of each key, excluding tombstones."""
        stored = self._read()
        is_single_batch = tables.next_batch(self.spark, self.path) == 1
        return (
            (stored if is_single_batch else self._deciding(stored))
            .drop(BATCH_NO)
            .filter(self.live)
        )

    def entries(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the current versions, including tombstones, that match the key columns in ``keys_df``.

        A batch that may be retried should pass its own number as ``before`` to read the state that preceded it.
        """
        if before == 0:
            return empty_table(self.spark, self.schema)
        if before is not None:
            self._begin(before)
        stored = self._near(keys_df).filter(
            F.lit(True) if before is None else F.col(BATCH_NO) < before
        )
        return self._deciding(
            skew_join(stored, keys_df.distinct(), keys_df.columns, "semi")
        ).drop(BATCH_NO)

    def _begin(self, number: int) -> None:
        """Validate the batch number and periodically compact the table, before the batch reads from it."""
        expected = tables.next_batch(self.spark, self.path)
        if number < expected - 1:
            raise ValueError(
                f"{self.path} is at batch {expected - 1} and can't take batch {number}; "
                "a stream with a new checkpoint needs a new table"
            )
        if number >= expected > 0 and number % self.COMPACT_EVERY == 0:
            tables.replace_table(
                self._filed(self._deciding(self._read())), self.path, self._partition_by
            )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        """Prune the scan to the keys' buckets or, since files are sorted by key, to the first key column's range."""
        if self.bucket is None:
            first_key = self.keys[0]
            return self._read().filter(
                F.col(first_key).between(
                    *keys_df.agg(F.min(first_key), F.max(first_key)).first()
                )
            )
        (bucket_names,) = keys_df.agg(F.collect_set(self.bucket)).first()
        if not bucket_names:
            return empty_table(self.spark, self._stored)
        existing = folders.find(self.spark, self.path, f"{BUCKET}=*")
        if len({name.rpartition("-of-")[2] for name in [*bucket_names, *existing]}) > 1:
            raise ValueError(f"{self.path} was started with another number of buckets")
        return self._read(f"{BUCKET}={{{','.join(bucket_names)}}}")

    def _read(self, pattern: str | None = None) -> DataFrame:
        return tables.read_parquet(self.spark, self.path, self._stored, pattern)

    def _deciding(self, entries: DataFrame) -> DataFrame:
        return top_row_per_key(
            entries,
            self.keys,
            F.col(BATCH_NO) if self.precedence is None else self.precedence,
        )

    def _filed(self, entries: DataFrame) -> DataFrame:
        if self.bucket is not None:
            entries = entries.withColumn(BUCKET, self.bucket)
            entries = SkewedKeys(entries, [BUCKET]).gather(entries)
        return entries.sortWithinPartitions(*self._partition_by, *self.keys)
