"""Completeness checks that verify each archived message reached its expected destination exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import PARTITION_COLUMNS, POSITION_COLUMNS
from rowtide.operators.decoding import group_compatible_topics, decode_by_schema_id
from rowtide.operators.shapes import union_all
from rowtide.sources.messages import filter_topics
from rowtide.sources.registry import Registry

LAKE, QUARANTINE = "lake", "quarantine"

_GOOD = "landed_once"
_BAD = ("missing", "doubled", "misplaced")
_STRAY = "stray"


def get_expected_destinations(messages: DataFrame, registry: Registry) -> DataFrame:
    """Return each message's destination as ``due``: quarantine if undecodable, lake if it has an after image, or null."""
    unregistered = messages.filter(~F.col("topic").isin(*registry.topics()))
    classified_dfs = [
        unregistered.withColumn("due", F.when(F.isnotnull("msg_value"), QUARANTINE))
    ]
    expected_destination = F.when(F.isnotnull("value_error"), QUARANTINE).when(
        F.isnotnull("envelope.after"), LAKE
    )
    for topic_group in group_compatible_topics(registry, registry.topics()):
        decoded = decode_by_schema_id(
            filter_topics(messages, topic_group), registry, topic_group, ["after"]
        )
        classified_dfs.append(decoded.withColumn("due", expected_destination))
    return union_all(
        df.select("topic", *POSITION_COLUMNS, "due") for df in classified_dfs
    )


def reconcile_offsets(
    messages: DataFrame, registry: Registry, landed: DataFrame
) -> DataFrame:
    """Reconcile archived messages against the offsets and ``destination`` of the ``landed`` rows.

    Returns one row per topic, partition and offset in either input. ``finding`` is ``landed_once``, ``missing``,
    ``doubled`` or ``misplaced`` if a row is expected, ``stray`` if rows landed unexpectedly, and null otherwise.
    Both sides are counted in one aggregation, so heavily duplicated offsets are pre-aggregated before the shuffle.
    """
    expected = get_expected_destinations(messages, registry).withColumn(
        "is_message", F.lit(True)
    )
    offset_counts = (
        union_all([expected, landed.select("topic", *POSITION_COLUMNS, "destination")])
        .groupBy("topic", *POSITION_COLUMNS)
        .agg(
            F.count("is_message").alias("messages"),
            F.bool_or(F.col("due") == LAKE).alias("due_in_lake"),
            F.count_if(F.isnull("is_message")).alias("landed_rows"),
            *[
                F.count_if(F.col("destination") == destination).alias(
                    f"in_{destination}"
                )
                for destination in (LAKE, QUARANTINE)
            ],
        )
    )
    landed_count = F.col("landed_rows")
    expected_in_lake = F.col("due_in_lake")
    finding = (
        F.when(expected_in_lake.isNull(), F.when(landed_count > 0, _STRAY))
        .when(landed_count == 0, "missing")
        .when(landed_count > 1, "doubled")
        .when(
            F.when(expected_in_lake, F.col("in_lake")).otherwise(F.col("in_quarantine"))
            == 0,
            "misplaced",
        )
        .otherwise(_GOOD)
    )
    expected_destination = F.when(expected_in_lake, LAKE).when(
        ~expected_in_lake, QUARANTINE
    )
    return offset_counts.withColumns(
        {"due": expected_destination, "finding": finding}
    ).drop("due_in_lake")


def filter_discrepancies(findings: DataFrame) -> DataFrame:
    """Return only the findings that require a repair."""
    return findings.filter(F.col("finding") != _GOOD).drop("messages")


def completeness_by_partition(findings: DataFrame) -> DataFrame:
    """Count findings per topic partition. A partition is ``complete`` if it has no discrepancies."""
    finding = F.col("finding")
    return findings.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        F.zeroifnull(F.sum(F.when(F.isnull("due"), F.col("messages")))).alias("exempt"),
        *[F.count_if(finding == name).alias(name) for name in (_GOOD, *_BAD)],
        F.zeroifnull(F.sum(F.when(finding == _STRAY, F.col("landed_rows")))).alias(
            "stray_rows"
        ),
        (F.count_if(finding != _GOOD) == 0).alias("complete"),
    )
