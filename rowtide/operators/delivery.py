"""Delivery quality metrics for changes that are lost, duplicated, out of order, late, or ahead of their parent rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, elapsed, to_micros, utc_date
from rowtide.model import DELETE, INSERT, SNAPSHOT, UPDATE
from rowtide.operators.changelog import deduplicate_changes, is_delete
from rowtide.operators.constraints import unpivot_foreign_keys
from rowtide.operators.history import annotate_changes
from rowtide.operators.sequences import Sequences, max_before, min_after, previous
from rowtide.operators.shapes import union_with_label
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

_MILLISECOND = timedelta(milliseconds=1)
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def sequence_anomalies(logs: DataFrame) -> DataFrame:
    """Return changes whose operation is invalid after the row's previous one, which indicates a lost change."""
    op = F.col("op")
    was_live = F.coalesce(F.col("previous_op") != DELETE, F.lit(False))
    anomaly = (
        F.when((op == UPDATE) & ~was_live, "update_of_absent")
        .when((op == DELETE) & ~was_live, "delete_of_absent")
        .when((op == INSERT) & was_live, "insert_of_live")
        .when(~op.isin(SNAPSHOT, INSERT, UPDATE, DELETE), "unknown_op")
    )
    with_previous = annotate_changes(
        logs.select("table_name", "id", "lsn", "op", "seq"), previous_op=previous("op")
    )
    return (
        with_previous.drop("seq")
        .withColumn("anomaly", anomaly)
        .filter(F.isnotnull("anomaly"))
    )


def delivery_order_report(logs: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Count redelivered, out-of-order and late changes per table and capture date.

    A first delivery is ``overtaken`` if a newer change to the same row arrived before it. It is ``late`` if any earlier
    arrival was committed more than ``watermark_delay`` after it, so a consumer with that watermark would drop it.
    """
    capture_date = utc_date("captured_ts").alias("capture_date")
    deliveries = logs.select(
        "table_name", "id", "lsn", "seq", "commit_ts", capture_date
    )
    with_watermark = Sequences(logs, ["table_name"], ["seq"]).annotate(
        deliveries, watermark=max_before("commit_ts")
    )
    is_late = elapsed("commit_ts", "watermark") > to_micros(watermark_delay)
    flagged = materialize(
        with_watermark.withColumn("is_late", is_late).drop("commit_ts", "watermark")
    )
    first_arrivals = annotate_changes(flagged, newer_change_seq=min_after("seq"))

    group_keys = ["table_name", "capture_date"]
    first_arrival_counts = first_arrivals.groupBy(*group_keys).agg(
        F.count("*").alias("first_arrivals"),
        F.count_if(F.col("newer_change_seq") < F.col("seq")).alias("overtaken"),
        F.count_if("is_late").alias("late"),
    )
    totals = deliveries.groupBy(*group_keys).agg(F.count("*").alias("deliveries"))
    redelivery_count = (F.col("deliveries") - F.col("first_arrivals")).alias("resent")
    return (
        totals.join(first_arrival_counts, group_keys, "left")
        .fillna(0)
        .select(*group_keys, "deliveries", redelivery_count, "overtaken", "late")
    )


def redelivery_delay_distribution(logs: DataFrame) -> DataFrame:
    """Count each table's redelivered changes by the delay from first to last delivery, rounded up to whole days.

    ``changes_missed`` counts the changes with a longer delay. The window runs over day buckets, not individual changes.
    """
    changes = logs.groupBy("id", "table_name", "lsn").agg(
        (F.count("*") - 1).alias("copies"),
        (-elapsed(F.max("captured_ts"), F.min_by("captured_ts", "seq"), DAY)).alias(
            "horizon_days"
        ),
    )
    delay_buckets = changes.filter(F.col("copies") > 0).groupBy(
        "table_name", "horizon_days"
    )
    histogram = delay_buckets.agg(
        F.count("*").alias("changes"), F.sum("copies").alias("copies")
    )
    delay_desc_window = Window.partitionBy("table_name").orderBy(F.desc("horizon_days"))
    return histogram.withColumn(
        "changes_missed", F.sum("changes").over(delay_desc_window) - F.col("changes")
    )


def find_early_references(
    child_log: DataFrame, parent_logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key references that arrived before the parent row's first change, with the wait time.

    ``parent_logs`` maps each foreign key column to its parent's log. ``wait_ms`` is null if the parent never arrived.
    """
    fk_cols = list(parent_logs)
    projected = child_log.select(
        "id", "lsn", "seq", (~is_delete()).alias("live"), "captured_ts", *fk_cols
    )
    changes = deduplicate_changes(projected).filter("live")
    parent_arrivals = (
        union_with_label(
            {
                column: log.select("id", "captured_ts")
                for column, log in parent_logs.items()
            },
            "column_name",
        )
        .groupBy("column_name", F.col("id").alias("parent_id"))
        .agg(F.min("captured_ts").alias("parent_ts"))
    )
    references = unpivot_foreign_keys(
        changes, fk_cols, keep=["id", "lsn", "captured_ts"]
    )
    joined = skew_join(
        references,
        parent_arrivals,
        ["column_name", "parent_id"],
        measure_on=unpivot_foreign_keys(child_log, fk_cols),
    )
    wait_ms = elapsed("captured_ts", "parent_ts", _MILLISECOND).alias("wait_ms")
    early_references = joined.filter(
        F.isnull("parent_ts") | (F.col("parent_ts") > F.col("captured_ts"))
    )
    return early_references.select(
        "id", "lsn", "column_name", "parent_id", "parent_ts", wait_ms
    )


def capture_lag(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate percentiles of the lag from commit to first capture, per table and commit date.

    The relative rank error is at most ``1 / accuracy``. Snapshot rows are excluded.
    """
    lag = F.when(
        F.col("op") != SNAPSHOT, elapsed("commit_ts", "captured_ts", _MILLISECOND)
    ).alias("lag")
    changes = deduplicate_changes(
        logs.select(
            "table_name", "id", "lsn", "seq", lag, utc_date("commit_ts").alias("day")
        )
    )
    daily_groups = changes.filter(F.isnotnull("lag")).groupBy(
        "table_name", F.col("day").alias("commit_date")
    )
    summary = daily_groups.agg(
        F.count("*").alias("changes"),
        F.percentile_approx("lag", list(_LAG_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("lag").alias("max_ms"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(_LAG_QUANTILES)
    ]
    return summary.select("table_name", "commit_date", "changes", *quantiles, "max_ms")
