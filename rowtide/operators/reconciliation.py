"""Reconcile a replica with its source, either row by row or more cheaply with checksums over id ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(
    replica: DataFrame, source: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the ids whose rows differ between a replica and a source snapshot, with the source values.

    ``finding`` marks the replica row as ``missing``, ``extra`` or ``different``. For ``different`` rows,
    ``differing`` lists the mismatched fields.
    """
    replica_df = replica.select(
        "id", F.col("lsn").alias("replica_lsn"), F.struct(*fields).alias("copied")
    )
    source_df = source.select("id", F.struct(*fields).alias("original"))
    finding = (
        F.when(F.isnull("copied"), "missing")
        .when(F.isnull("original"), "extra")
        .otherwise("different")
    )
    diff_fields = [
        F.when(~F.col("copied")[name].eqNullSafe(F.col("original")[name]), name)
        for name in fields
    ]
    return (
        replica_df.join(source_df, "id", "full")
        .filter(~F.col("copied").eqNullSafe(F.col("original")))
        .select(
            "id",
            finding.alias("finding"),
            F.when(finding == "different", F.concat_ws(",", *diff_fields)).alias(
                "differing"
            ),
            "replica_lsn",
            "original.*",
        )
    )


def range_checksums(df: DataFrame, fields: Sequence[str], range_size: int) -> DataFrame:
    """Compute the ``row_count`` and a 64-bit ``checksum`` for each range of ``range_size`` ids. Ids must be unique.

    The checksum is independent of row order, so each task can partially aggregate before the shuffle.
    """
    # xxhash64 skips nulls, so hash a null flag per field; otherwise swapping a value with a null would go undetected.
    row_hash = F.xxhash64(
        "id", *[expr for name in fields for expr in (F.isnull(name), F.col(name))]
    )
    ranges = df.groupBy(
        (F.col("id") - F.pmod("id", F.lit(range_size))).alias("first_id")
    )
    return ranges.agg(
        F.count("*").alias("row_count"), F.bit_xor(row_hash).alias("checksum")
    )


def compare_checksums(replica: DataFrame, source: DataFrame) -> DataFrame:
    """Compare two tables' :func:`range_checksums`; ``agree`` indicates whether each non-empty range matches."""
    replica_df = replica.toDF("first_id", "replica_rows", "replica_checksum")
    source_df = source.toDF("first_id", "source_rows", "source_checksum")
    joined = replica_df.join(source_df, "first_id", "full").fillna(
        0, ["replica_rows", "source_rows"]
    )
    is_match = F.struct("replica_rows", "replica_checksum") == F.struct(
        "source_rows", "source_checksum"
    )
    return joined.select(
        "first_id", "replica_rows", "source_rows", is_match.alias("agree")
    )
