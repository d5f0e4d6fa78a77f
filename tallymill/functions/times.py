"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as a Spark interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_time(ts: Column, period: timedelta) -> Column:
    """Round ``ts`` down to the start of its UTC-aligned period."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(period)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def in_time_range(ts: Column, duration: timedelta, end: datetime) -> Column:
    """Check whether ``ts`` is in ``(end - duration, end]``. Supports predicate pushdown. A naive ``end`` is UTC."""
    end = end.astimezone(UTC) if end.tzinfo else end.replace(tzinfo=UTC)
    return (ts > lit(end - duration)) & (ts <= lit(end))
