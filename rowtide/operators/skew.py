"""Hot key detection and salted joins that avoid sending all of a key's rows to one task.

Hot keys are detected from a sample sized by cluster parallelism rather than data volume. The sample only
affects how work is distributed, never the results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A slice is the fraction of all rows that one task can process without becoming a straggler.
SLICES_PER_TASK = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
HOT_SAMPLES = 2 * SAMPLES_PER_SLICE

_NOT_HASHABLE = re.compile(r"\b(map<|variant\b)")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks this cluster uses for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
        spark.sparkContext.defaultParallelism,
    )


def partition_per_core(df: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame to one partition per core, to avoid writing many small files."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, which limits hot keys to half the number of slices."""
    sample_size = SAMPLES_PER_SLICE * min(
        SLICES_PER_TASK * task_count(df.sparkSession), MAX_SLICES
    )
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


class SkewedKeys:
    """Joins and repartitioning on potentially skewed keys.

    ``measure_on`` is sampled at most once, and never for a broadcast join. It can be any cheap DataFrame
    with the same key distribution as the fact table.
    """

    def __init__(self, measure_on: DataFrame, keys: Sequence[str]):
        self.measure_on = measure_on
        self.keys = list(keys)

    def join(
        self, fact_df: DataFrame, dim_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``fact_df`` to ``dim_df``, which has few rows per key; ``how`` is left, inner, semi or anti.

        If ``dim_df`` is small enough, Spark broadcasts it. Otherwise the fact rows of each hot key, including null,
        are salted across several tasks, and only that key's dimension rows are replicated to them.
        """
        if fits_broadcast(dim_df):
            return fact_df.join(dim_df, self.keys, how)
        return self._salted_join(fact_df, dim_df, how)

    def shuffled_join(
        self, fact_df: DataFrame, dim_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join like :meth:`join`, but never broadcast ``dim_df``. Use when it grows with the fact table."""
        return self._salted_join(fact_df, dim_df, how, "merge")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key for writing, salting hot keys across several partitions."""
        num_partitions = task_count(df.sparkSession)
        if self._salts is None:
            return df.repartition(num_partitions, *self.keys)
        return (
            self._salted(df)
            .repartition(num_partitions, *self.keys, "_salt")
            .drop("_salt")
        )

    def _salted_join(
        self, fact_df: DataFrame, dim_df: DataFrame, how: str, hint: str | None = None
    ) -> DataFrame:
        salt_cols = [] if self._salts is None else ["_salt"]
        if salt_cols:
            dim_df = dim_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
            )
            fact_df = self._salted(fact_df)
        return fact_df.join(
            dim_df.hint(hint) if hint else dim_df, [*self.keys, *salt_cols], how
        ).drop(*salt_cols)

    def _salted(self, df: DataFrame) -> DataFrame:
        """Salt by hashing each row with its partition id, which spreads duplicates and is stable on task retry."""
        hash_cols = [
            F.col(name).cast("string") if _NOT_HASHABLE.search(dtype) else name
            for name, dtype in df.dtypes
        ]
        return df.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), self._salts)
        )

    @cached_property
    def _salts(self) -> Column | None:
        """The number of salt buckets per key: its slice count rounded up to a power of two. None if no key is hot."""
        schema = self.measure_on.schema
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(schema[name].dataType) for name in self.keys]
        )
        counts = sample_for_skew(self.measure_on).groupBy(key_hash).count()
        keys_by_salt_count = defaultdict(list)
        for key, sample_count in counts.filter(F.col("count") >= HOT_SAMPLES).collect():
            keys_by_salt_count[
                2 ** (sample_count // SAMPLES_PER_SLICE - 1).bit_length()
            ].append(key)
        cases = [
            F.when(key_hash.isin(*hot_keys), salt_count)
            for salt_count, hot_keys in keys_by_salt_count.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Run a single :class:`SkewedKeys` join. If ``fact_df`` is expensive, pass ``measure_on`` to sample instead."""
    return SkewedKeys(fact_df if measure_on is None else measure_on, keys).join(
        fact_df, dim_df, how
    )
