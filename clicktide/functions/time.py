"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(duration)} microseconds"


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + micros(duration))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``ts``, negative before 1970."""
    ts_micros = unix_micros(ts)
    period_micros = lit(micros(duration))
    return call_function(
        "div", ts_micros - pmod(ts_micros, period_micros), period_micros
    )


def period_index_to_timestamp(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index.cast("long") * micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    return period_index_to_timestamp(period_index(ts, duration), duration)


def period_end(ts: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing ``ts``."""
    return period_index_to_timestamp(period_index(ts, duration) + 1, duration)


def get_neighboring_periods(
    indices: Iterable[int],
    duration: timedelta,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> list[int]:
    """Return the sorted period indices covering the given periods, extended by the margins.

    Each period is extended backward by ``before`` and forward by ``after``.
    """
    offsets = range(-before // duration, 1 - (-after // duration))
    return sorted({index + offset for index in indices for offset in offsets})


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return pmod(period_index(ts, HOUR), lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / micros(SECOND)


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp in UTC, such as ``2025-03-04 09:05:00.0``.

    Uses ``to_csv`` because ``date_format`` does not accept a time zone.
    """
    return to_csv(
        struct(ts), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.S"}
    )
