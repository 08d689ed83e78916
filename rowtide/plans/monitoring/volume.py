"""Change volume metrics and forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import instant
from rowtide.models.forecast import forecast_hourly_changes
from rowtide.operators.history import update_patterns
from rowtide.operators.volume import daily_sizes, volume_spikes
from rowtide.sources.dataset import read_logs, read_table

LEARN_FROM = instant("2025-09-01")
FORECAST_FROM = instant("2025-11-17")


def daily_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row counts for the three tables from their change logs, without querying the database.

    Returns one row per table and UTC day with changes. ``live_rows`` is the running sum of ``added`` minus
    ``removed``, which are based on whether each id existed before its change.
    """
    return daily_sizes(read_logs(spark, data_dir))


def change_volume_spikes(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_changes: int = 5
) -> DataFrame:
    """Flag each hour in which a table's change count exceeds ``factor`` times its baseline.

    ``baseline`` is the median for the same hour over the previous seven days. Hours with fewer than
    ``min_changes`` changes and hours in a table's first week are skipped.
    """
    return volume_spikes(read_logs(spark, data_dir), factor, min_changes)


def update_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by the columns they modify, to show how much source traffic is avoidable.

    Returns one row per table and set of columns changed together. The row for the empty set counts no-op
    updates.
    """
    return update_patterns(read_logs(spark, data_dir))


def forecast_change_volume(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = LEARN_FROM,
    forecast_from: datetime = FORECAST_FROM,
    horizon_hours: int = 168,
) -> DataFrame:
    """Forecast hourly order changes for ``horizon_hours`` from ``forecast_from``, for ingestion capacity planning.

    The model is trained only on data between ``train_from`` and ``forecast_from``. Each row also includes the
    ``actual`` count.
    """
    return forecast_hourly_changes(
        read_table(spark, data_dir, "order_log"),
        train_from,
        forecast_from,
        horizon_hours,
    )
