"""UTC-explicit time expressions.

Spark parses, formats and takes dates of timestamps in the session time zone.
The payloads and stored tables are defined in UTC, so these helpers work on
epoch values and explicit ``UTC`` zones instead, which is exact in every
session zone, daylight-saving changes included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}
_DAY_MICROS = 86_400_000_000


def make_utc(year: Column, month: Column, day: Column, hour: Column, minute: Column,
             second: Column) -> Column:
    """A timestamp from UTC calendar fields; null when they name no valid time."""
    return F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"),
                                minute.cast("int"), second.cast("decimal(8,6)"), F.lit("UTC"))


def _epoch_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, as a zone-free TIMESTAMP_NTZ."""
    day = utc_date(ts)
    of_day = F.unix_micros(ts) - _epoch_day(ts) * F.lit(_DAY_MICROS)
    hour = F.floor(of_day / F.lit(3_600_000_000))
    minute = F.floor((of_day % F.lit(3_600_000_000)) / F.lit(60_000_000))
    second = ((of_day % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"),
                                minute.cast("int"), second)


def format_utc(ts: Column, fmt: str) -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(utc_wall_clock(ts), fmt)


def truncate_utc(ts: Column, unit: str) -> Column:
    """Truncate to a whole ``second``, ``minute`` or ``hour`` since the epoch."""
    step = _UNIT_MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_literal(value: str) -> Column:
    """A timestamp constant; text without a zone is read as UTC."""
    text = str(value).strip()
    if not re.search(r"(Z|[+-]\d{2}:?\d{2}|UTC)$", text):
        text = text + "Z"
    return F.lit(text).cast("timestamp")
