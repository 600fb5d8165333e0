"""Time-of-day expressions.

Reading timestamps are wall-clock values (``TIMESTAMP_NTZ``), so hours, dates
and seconds of day are taken as written, without any time-zone shift.  Bins
restart at local midnight; they are not epoch-aligned tumbling windows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Parsed from text so the session time zone never shifts it.
_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour, 0-23."""
    return F.hour(_col(ts))


def calendar_date(ts: Column | str) -> Column:
    """Wall-clock calendar date."""
    return F.to_date(_col(ts))


def second_of_day(ts: Column | str) -> Column:
    """Seconds since midnight, 0-86399; fractions of a second are dropped."""
    t = _col(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def time_bin(seconds: Column | str, bin_seconds: int | Column) -> Column:
    """Zero-based, half-open bin of the day: ``seconds div bin_seconds``.

    A width that does not divide 86400 leaves a short last bin.  Both operands
    are exact integers below 2**53, so the floor of their quotient is exact.
    """
    width = F.lit(bin_seconds) if isinstance(bin_seconds, int) else bin_seconds
    return F.floor(_col(seconds) / width).cast("int")


def day_of_year(ts: Column | str) -> Column:
    """Ordinal day of the year, 1-366."""
    return F.dayofyear(_col(ts))


def slot_timestamp(day: Column | str, hour: Column | str, zoned: bool = False) -> Column:
    """Timestamp at ``hour``:00:00 on calendar date ``day``.

    Wall-clock (``TIMESTAMP_NTZ``) by default; with ``zoned`` the local time
    is placed in the session time zone (``TIMESTAMP``), where a time inside a
    daylight-saving gap moves forward.
    """
    d = _col(day)
    build = F.make_timestamp if zoned else F.make_timestamp_ntz
    return build(F.year(d), F.month(d), F.dayofmonth(d), _col(hour), F.lit(0), F.lit(0))


def window_start(day: Column | str, bin_index: Column | str, bin_seconds: int) -> Column:
    """Wall-clock start of bin ``bin_index`` on ``day``."""
    return F.timestamp_add(
        "SECOND", _col(bin_index) * F.lit(bin_seconds), _col(day).cast("timestamp_ntz")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, read as UTC.

    Independent of the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
