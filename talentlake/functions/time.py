"""Instants and batch-time parts.

Batch stamps and publication times are ISO-8601 text with an offset
(``2026-06-04T00:00:00+00:00``, ``2026-03-01T09:15:00+0300``, optional
microseconds).  They are kept as text in the tables and compared as instants,
so ``05:00+05:00`` equals ``00:00+00:00`` and text order never decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(text: Column) -> Column:
    """ISO-8601 text with an offset as a timestamp (an instant); NULL when the
    text does not parse."""
    return text.try_cast("timestamp")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, independent of the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def iso_utc_minute(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:00+00:00`` of an instant cut to the minute, in UTC."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm"), F.lit(":00+00:00"))


def batch_location(ts: Column, suffix: str = ".json") -> Column:
    """``year=YYYY/month=MM/day=DD/HHMM.json`` of a batch instant, in UTC."""
    wall = utc_wall_clock(ts)
    return F.concat(
        F.lit("year="), F.date_format(wall, "yyyy"),
        F.lit("/month="), F.date_format(wall, "MM"),
        F.lit("/day="), F.date_format(wall, "dd"),
        F.lit("/"), F.date_format(wall, "HHmm"), F.lit(suffix),
    )


def week_start_utc(ts: Column) -> Column:
    """Monday, as a UTC date, of the week holding the instant."""
    return F.date_trunc("week", utc_wall_clock(ts)).cast("date")
