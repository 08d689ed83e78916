"""Change volume metrics for the captured tables.

The windows here run over hourly or daily aggregates, so their size is bounded by the time range covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, period_index, period_start, utc_date
from rowtide.model import SNAPSHOT
from rowtide.operators.changelog import deduplicate_changes, is_delete, row_key
from rowtide.operators.history import annotate_changes
from rowtide.operators.sequences import previous

_BASELINE_DAYS = 7


def daily_sizes(logs: DataFrame) -> DataFrame:
    """Count changes, added rows, removed rows and end-of-day live rows per table and day."""
    projected = logs.select(
        "table_name",
        "id",
        "lsn",
        "seq",
        (~is_delete()).alias("is_live"),
        utc_date("commit_ts").alias("commit_date"),
    )
    changes = annotate_changes(projected, was_live=previous("is_live")).fillna(
        {"was_live": False}
    )
    daily_counts = changes.groupBy("table_name", "commit_date").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("is_live") & ~F.col("was_live")).alias("added"),
        F.count_if(~F.col("is_live") & F.col("was_live")).alias("removed"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("commit_date")
    return daily_counts.withColumn(
        "live_rows", F.sum(F.col("added") - F.col("removed")).over(cumulative_window)
    )


def hourly_changes(logs: DataFrame) -> DataFrame:
    """Count distinct non-snapshot changes per table and ``hour_no`` (hours since the epoch)."""
    keys = row_key(logs)
    change_hour = F.when(
        F.col("op") != SNAPSHOT, period_index("commit_ts", HOUR)
    ).alias("hour_no")
    changes = deduplicate_changes(logs.select(*keys, "lsn", "seq", change_hour)).filter(
        F.isnotnull("hour_no")
    )
    return changes.groupBy(*keys[1:], "hour_no").agg(F.count("*").alias("changes"))


def volume_spikes(logs: DataFrame, factor: float, min_changes: int) -> DataFrame:
    """Return the hours whose change count is at least ``min_changes`` and exceeds ``factor`` times the baseline.

    The baseline is the median for the same hour over the previous seven days, so each table's first week is skipped.
    """
    lookback = 24 * _BASELINE_DAYS
    hour_no = F.col("hour_no")
    window = (
        Window.partitionBy("table_name", F.pmod(hour_no, F.lit(24)))
        .orderBy(hour_no)
        .rangeBetween(-lookback, -1)
    )
    # Hours without changes have no row. They would sort last, so the median is 0 if its index is out of bounds.
    counts_desc = F.sort_array(F.collect_list("changes").over(window), asc=False)
    hourly_counts = hourly_changes(logs).withColumns(
        {
            "first_hour": F.min(hour_no).over(Window.partitionBy("table_name")),
            "baseline": F.coalesce(F.get(counts_desc, _BASELINE_DAYS // 2), F.lit(0)),
        }
    )
    is_spike = (F.col("changes") >= min_changes) & (
        F.col("changes") > factor * F.col("baseline")
    )
    spikes = hourly_counts.filter(
        (hour_no >= F.col("first_hour") + lookback) & is_spike
    )
    return spikes.select(
        "table_name",
        period_start(hour_no, HOUR).alias("hour_start"),
        "changes",
        "baseline",
    )
