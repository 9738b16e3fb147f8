"""UTC calendar arithmetic on timestamps."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName
from agendario.functions.numbers import floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta.resolution


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.lit(as_utc(moment))


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(MILLISECOND))


def time_bucket(ts: ColumnOrName, interval: timedelta) -> Column:
    """Return the bucket index of ``ts``: the number of full intervals since the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(interval))


def truncate_timestamp(ts: ColumnOrName, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its ``interval``-sized bucket."""
    return F.timestamp_micros(time_bucket(ts, interval) * to_micros(interval))


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def local_day(ts: ColumnOrName, time_zone: str) -> Column:
    """The date of ``ts`` in a time zone such as ``America/Argentina/Cordoba``."""
    return utc_day(ts if time_zone == "UTC" else F.from_utc_timestamp(ts, time_zone))


def utc_week(ts: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.date_sub(F.next_day(utc_day(ts), "Monday"), 7)


def format_iso_millis(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ISO 8601 in UTC with milliseconds, e.g. ``2024-01-05T03:07:01.190Z``."""
    units = [(HOUR, 24), (MINUTE, 60), (SECOND, 60), (MILLISECOND, 1000)]
    time_parts = [
        F.pmod(time_bucket(ts, unit), F.lit(modulus)) for unit, modulus in units
    ]
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ", utc_day(ts).cast("string"), *time_parts
    )
