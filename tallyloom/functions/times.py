"""UTC time arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // _MICROSECOND


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Inverse of :func:`epoch_micros`."""
    return _EPOCH + micros * _MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from ``dt``. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def period_number(ts: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    micros = F.unix_micros(ts)
    period_micros = F.lit(duration // _MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_number`."""
    return F.timestamp_micros(period_index * (duration // _MICROSECOND))


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, timedelta(days=1)).cast("int"))


def assume_utc(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to a timestamp, interpreting it as UTC."""
    since_epoch = wall_clock - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def is_later_by(end_ts: Column, start_ts: Column, threshold: timedelta) -> Column:
    """Check whether ``end_ts`` is more than ``threshold`` after ``start_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > threshold // _MICROSECOND
