"""Customer purchase sessions, maintained from the stream of order changes.

Spark's ``session_window`` needs a watermark, which drops late orders, and sorts all of a customer's orders
in one task. Instead, each batch is pre-aggregated to one span per customer and gap-sized tumbling window, since
orders in the same window always share a session. Spans are then merged with stored sessions within the gap, so
the rows per customer are bounded by the number of windows and stored orders are never recounted.

A placement is one insert event for an order. An id that is deleted and reinserted has several.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import elapsed, to_micros, period_index
from rowtide.operators.changelog import is_insert
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.streaming.keyed import BUCKETS, KeyedTable, hash_bucket
from rowtide.streaming.runner import MaintainedTable, cached, for_each_batch

_ORDER_KEY = ["id", "customer_id"]
_PLACEMENT_KEY = [*_ORDER_KEY, "commit_ts"]
_SESSION_KEY = ["customer_id", "session_start"]
_PLACEMENT_SCHEMA = "id bigint, customer_id bigint, commit_ts timestamp"
_SESSION_SCHEMA = "customer_id bigint, session_start timestamp, session_end timestamp, order_count bigint, placements bigint"


def maintain_sessions(
    order_log: DataFrame,
    gap: timedelta,
    base_path: str,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> MaintainedTable:
    """Sessionize each customer's new orders; inactivity longer than ``gap`` starts a new session.

    A late order can merge two sessions. An id inserted twice in a session counts as one order. Each batch
    reads only the buckets containing its orders and customers.
    """
    spark, by_order, by_customer = order_log.sparkSession, *[
        hash_bucket(key, buckets) for key in _ORDER_KEY
    ]
    placements = KeyedTable(
        spark,
        f"{base_path}/placements",
        _PLACEMENT_SCHEMA,
        _PLACEMENT_KEY,
        bucket=by_order,
    )
    repeats = KeyedTable(
        spark,
        f"{base_path}/repeats",
        _PLACEMENT_SCHEMA,
        _PLACEMENT_KEY,
        bucket=by_customer,
    )
    has_orders = F.col("placements") > 0
    sessions = KeyedTable(
        spark,
        f"{base_path}/sessions",
        _SESSION_SCHEMA,
        _SESSION_KEY,
        live=has_orders,
        bucket=by_customer,
    )

    def process_batch(batch: DataFrame, number: int) -> None:
        with (
            cached(batch.distinct()) as incoming,
            cached(placements.entries(incoming.select(*_ORDER_KEY), number)) as stored,
        ):
            unseen = incoming.join(stored, _PLACEMENT_KEY, "anti")
            placements.merge(unseen, number)
            repeats.merge(_filter_repeated_orders(stored.unionByName(unseen)), number)
            with (
                cached(
                    _merge_spans(
                        _sessionize(unseen, gap),
                        _read_affected_sessions(sessions, unseen, gap, number),
                        gap,
                    )
                ) as merged,
                cached(repeats.entries(unseen.select("customer_id"))) as repeated,
            ):
                sessions.merge(_with_order_counts(merged, repeated, gap), number)

    inserts = order_log.filter(is_insert() & F.isnotnull("customer_id")).select(
        *_PLACEMENT_KEY
    )
    query = for_each_batch(inserts, process_batch, f"{base_path}/checkpoint", interval)
    return MaintainedTable(query, lambda: sessions.read().drop("placements"))


def _filter_repeated_orders(placements: DataFrame) -> DataFrame:
    """Return the placements of orders that were inserted more than once."""
    return skew_join(
        placements,
        placements.groupBy(*_ORDER_KEY).count().filter(F.col("count") > 1),
        _ORDER_KEY,
        "semi",
    )


def _sessionize(placements: DataFrame, gap: timedelta) -> DataFrame:
    periods = placements.groupBy(
        "customer_id", period_index("commit_ts", gap).alias("period")
    ).agg(
        F.min("commit_ts").alias("session_start"),
        F.max("commit_ts").alias("session_end"),
        F.count("*").alias("placements"),
    )
    return periods.drop("period")


def _read_affected_sessions(
    sessions: KeyedTable, placements: DataFrame, gap: timedelta, number: int
) -> DataFrame:
    """Read the stored sessions that end no earlier than ``gap`` before their customer's first new placement."""
    earliest = placements.groupBy("customer_id").agg(
        F.min("commit_ts").alias("first_ts")
    )
    stored = sessions.entries(earliest.select("customer_id"), before=number).filter(
        sessions.live
    )
    affected = stored.join(earliest, "customer_id").filter(
        elapsed("session_end", "first_ts") <= to_micros(gap)
    )
    return affected.drop("first_ts", "order_count")


def _merge_spans(
    spans: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge spans at most ``gap`` apart. A stored session merged into another leaves a tombstone with zero placements."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        elapsed(max_previous_end, "session_start") > to_micros(gap), F.lit(True)
    )
    flagged = spans.unionByName(stored_sessions).withColumn(
        "opening", F.when(is_new_session, F.col("session_start"))
    )
    assigned = flagged.withColumn("session_start", F.max("opening").over(window))
    tombstones = stored_sessions.select(*_SESSION_KEY, F.lit(0).alias("placements"))
    merged = union_all([assigned, tombstones]).groupBy(*_SESSION_KEY)
    return merged.agg(
        F.max("session_end").alias("session_end"),
        F.sum("placements").alias("placements"),
    )


def _with_order_counts(
    sessions: DataFrame, repeats: DataFrame, gap: timedelta
) -> DataFrame:
    """Add ``order_count``: each session's placement count minus the duplicate order ids within it."""
    if repeats.isEmpty():
        return sessions.withColumn("order_count", F.col("placements"))
    covered_period = F.explode(
        F.sequence(period_index("session_start", gap), period_index("session_end", gap))
    )
    session_periods = sessions.select(*_SESSION_KEY, covered_period.alias("period"))
    repeats_with_period = repeats.withColumn("period", period_index("commit_ts", gap))
    matched = skew_join(
        repeats_with_period, session_periods, ["customer_id", "period"], "inner"
    )
    duplicate_counts = matched.groupBy(*_SESSION_KEY).agg(
        (F.count("*") - F.count_distinct("id")).alias("surplus")
    )
    order_count = F.col("placements") - F.coalesce("surplus", F.lit(0))
    return sessions.join(duplicate_counts, _SESSION_KEY, "left").withColumn(
        "order_count", order_count
    )
