"""Time-bucket helpers that do not depend on the session time zone.

All arithmetic is on microseconds since the epoch, so a minute, an hour or a
UTC day is the same whatever zone the session renders timestamps in, and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def truncate(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def trunc_minute(ts: Column) -> Column:
    return truncate(ts, MINUTE_US)


def trunc_hour(ts: Column) -> Column:
    return truncate(ts, HOUR_US)


def utc_unix_date(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_unix_date(ts))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(HOUR_US)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week with Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_unix_date(ts) + F.lit(3), F.lit(7))


def minute_id(ts: Column) -> Column:
    """Identity of a scored minute: its start in microseconds since the epoch."""
    return F.unix_micros(ts)


def utc(value) -> Column:
    """A fixed instant from ISO text, a date, a datetime or microseconds since the epoch; without an offset it is UTC.

    Neither the session's time zone nor that of the Python process plays a part.
    """
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))


def at_most(limit: int, most: int) -> int:
    """``limit`` itself, or an error if it is larger than a reader may ask for."""
    if int(limit) > most:
        raise ValueError(f"limit {limit} is over {most}")
    return int(limit)
