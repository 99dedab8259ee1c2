"""Time helpers.

Readings carry local wall-clock time as ``TIMESTAMP_NTZ``; publication and
arrival times are instants (``TIMESTAMP``).  The helpers here convert between
the two without depending on the session time zone, and keep time filters in
a form that the Parquet reader can push down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month first, 12-hour clock, fixed width: ``03/11/2024 01:05:00 PM``.
FEED_TIME_PATTERN = r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"

# The feed's wall clock is UTC-5.
FEED_UTC_OFFSET_HOURS = -5

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(text: Column | str) -> Column:
    """Parse ``MM/DD/YYYY HH:MI:SS AM|PM`` into ``TIMESTAMP_NTZ``.

    The whole text must match; anything else (empty text, ISO text, unpadded
    fields, a date that does not exist) gives NULL instead of an error.
    12 AM is hour 0 and 12 PM is hour 12.
    """
    s = _col(text)
    valid = s.rlike(FEED_TIME_PATTERN)
    hour12 = F.substring(s, 12, 2).cast("int")
    hour24 = (hour12 % 12) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 7, 4).cast("int"),
        F.substring(s, 1, 2).cast("int"),
        F.substring(s, 4, 2).cast("int"),
        hour24,
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("int"),
    )
    return F.when(valid, parsed)


def wall_clock_as_utc(ts: Column | str) -> Column:
    """Read a wall-clock ``TIMESTAMP_NTZ`` as if it were a UTC instant.

    Fractions of a second are kept.
    """
    fraction = (F.date_part(F.lit("SECOND"), _col(ts)) * 1_000_000).cast("long") % 1_000_000
    return F.timestamp_micros(F.unix_timestamp(_col(ts)) * 1_000_000 + fraction)


def wall_clock_to_instant(ts: Column | str, utc_offset_hours: int = FEED_UTC_OFFSET_HOURS) -> Column:
    """The instant of a wall-clock time kept at a fixed UTC offset."""
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)) - F.lit(utc_offset_hours * 3600))


def instant_to_utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant as ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def month_start(ts: Column | str) -> Column:
    """First day of the month as a ``DATE``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_floor(ts: Column | str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to its hour, keeping the NTZ type."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_of_week_sunday_first(ts: Column | str) -> Column:
    """Weekday number with Sunday 0 and Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def month_name_padded(ts: Column | str) -> Column:
    """English month name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_col(ts), "MMMM"), 9, " ")


def _ntz_literal(value: _dt.datetime | _dt.date) -> Column:
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.expr(f"timestamp_ntz'{value:%Y-%m-%d %H:%M:%S}'")


def in_half_open_range(ts: Column | str, start: _dt.datetime | _dt.date, end: _dt.datetime | _dt.date) -> Column:
    """``start <= ts < end`` on a wall-clock column.

    Written as two comparisons against typed literals so that the Parquet
    scan receives them as pushed filters.
    """
    c = _col(ts)
    return (c >= _ntz_literal(start)) & (c < _ntz_literal(end))


def in_year(ts: Column | str, year: int) -> Column:
    """Wall-clock year equals ``year``, as a pushable half-open range."""
    return in_half_open_range(ts, _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1))
