"""Zone-independent time expressions.

Epoch seconds are UTC.  All conversions here are arithmetic on the epoch or
on zone-less (``TIMESTAMP_NTZ``) values, so results never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def epoch_day_zero() -> Column:
    return F.lit(_dt.date(1970, 1, 1))


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: _dt.datetime | str | Column) -> Column:
    """A literal (or column) as a zone-less timestamp."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def epoch_to_ts(c) -> Column:
    """Epoch seconds (UTC) to a zone-less UTC timestamp."""
    return F.timestamp_add("SECOND", col_(c).cast("long"), epoch_ntz())


def ts_to_epoch(c) -> Column:
    """Zone-less UTC timestamp to whole epoch seconds (floor)."""
    return F.timestamp_diff("SECOND", epoch_ntz(), col_(c))


def epoch_date(c) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_add(epoch_day_zero(), F.floor(col_(c) / F.lit(86400)).cast("int"))


def epoch_hour(c) -> Column:
    """UTC hour (0-23) of epoch seconds."""
    return F.floor(F.pmod(col_(c), F.lit(86400)) / F.lit(3600)).cast("int")


def parse_iso(c) -> Column:
    """ISO text, with or without a trailing ``Z``, as a zone-less timestamp.

    Unparsable text gives NULL.
    """
    text = F.regexp_replace(F.trim(col_(c)), r"[Zz]$", "")
    return text.try_cast("timestamp_ntz")


def date_of(ts) -> Column:
    return F.to_date(col_(ts))


def minus_days(ts: Column, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-int(days)), ts)


def minus_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(-int(hours)), ts)


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def local_seconds(c, tz: str) -> Column:
    """Epoch seconds moved by the zone's offset at that instant.

    Dates and hours taken from the result are local time, daylight saving
    included.  Instants beyond the range of timestamps are not moved.
    """
    seconds = col_(c).cast("long")
    moved = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz))
    return F.when(F.abs(seconds) < 100_000_000_000, moved).otherwise(seconds)
