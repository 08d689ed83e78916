"""Date and timestamp arithmetic. All functions use an explicit time zone and ignore the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.model import LOCAL_ZONE

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def instant(text: str, zone: str = "UTC") -> datetime:
    """Parse an ISO date or timestamp. Values without an offset are interpreted as local time in ``zone``."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def _floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide by ``unit`` using integer arithmetic to avoid floating-point precision loss."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, unit_micros), unit_micros
    )


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded toward negative infinity."""
    diff_micros = F.unix_micros(end) - F.unix_micros(start)
    return diff_micros if unit == MICROSECOND else _floor_to_units(diff_micros, unit)


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing ``ts``, counted from the Unix epoch."""
    return _floor_to_units(F.unix_micros(ts), duration)


def period_start(number: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_index`."""
    return F.timestamp_micros(number * to_micros(duration))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return period_start(period_index(ts, HOUR), HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_date(ts), "week")


def _utc_wall_time(ts: Column | str) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_wall_time(ts))


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return to_local_time(ts, zone).cast("date")


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, truncated to the hour."""
    return _utc_wall_time(utc_hour(F.from_utc_timestamp(ts, zone)))


def utc_offset_minutes(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC offset of ``zone`` at ``ts`` in minutes, positive when ahead of UTC."""
    return elapsed(ts, F.from_utc_timestamp(ts, zone), timedelta(minutes=1)).cast("int")
