"""Forecast hourly change volume for sizing the ingestion cluster."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, period_start
from rowtide.operators.volume import hourly_changes
from rowtide.sources.folders import materialize


def forecast_hourly_changes(
    log: DataFrame, train_start: datetime, start: datetime, hours: int
) -> DataFrame:
    """Forecast ``hours`` hours from ``start``, a UTC midnight, training only on [``train_start``, ``start``).

    Each hourly forecast is the weekday's baseline total times that hour's share of daily volume. The baseline is a
    recency-weighted median over all weeks, so it tracks growth and ignores spikes; the shares come from all days.
    Returns ``hour_start``, ``predicted`` and, for comparison, the ``actual`` count.
    """
    train_start_hour, start_hour = (
        int(dt.timestamp()) // 3600 for dt in (train_start, start)
    )
    hour_no = F.col("hour_no")
    counts = materialize(hourly_changes(log))

    def build_hourly_series(first: int, end: int) -> DataFrame:
        filled = (
            log.sparkSession.range(first, end)
            .toDF("hour_no")
            .join(counts, "hour_no", "left")
            .fillna(0)
        )
        return filled.withColumns(
            {"hour_of_day": hour_no % 24, "weekday": _day_index(hour_no) % 7}
        )

    by_day = build_hourly_series(train_start_hour, start_hour).groupBy(
        "weekday", _day_index(hour_no).alias("day_no")
    )
    week_no = F.floor((F.col("day_no") - train_start_hour // 24) / 7) + 1
    by_weekday = by_day.agg(F.sum("changes").alias("changes")).groupBy("weekday")
    baseline = by_weekday.agg(
        F.percentile("changes", 0.5, week_no * week_no).alias("day_total")
    )

    train_counts = counts.filter(hour_no.between(train_start_hour, start_hour - 1))
    hour_totals = train_counts.groupBy((hour_no % 24).alias("hour_of_day")).agg(
        F.sum("changes").alias("hour_total")
    )
    hour_share = F.col("hour_total") / train_counts.agg(F.sum("changes")).scalar()

    horizon = (
        build_hourly_series(start_hour, start_hour + hours)
        .join(baseline, "weekday", "left")
        .join(hour_totals, "hour_of_day", "left")
    )
    return horizon.select(
        period_start(hour_no, HOUR).alias("hour_start"),
        F.col("changes").alias("actual"),
        F.coalesce(F.col("day_total") * hour_share, F.lit(0.0)).alias("predicted"),
    )


def _day_index(hour_no: Column) -> Column:
    return F.floor(hour_no / 24)
