"""As-of times and look-back windows.

Views take an explicit ``as_of`` rather than reading the wall clock, so the
same query gives the same answer when replayed. ``as_of`` may be a timestamp
string (UTC wall clock), ``None`` for the current time, or ``"latest"`` for the newest value of
a column in the input (the clock of an archived table).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_literal


def latest_value(df: DataFrame, column: str) -> int | None:
    """The newest value of a timestamp column in epoch microseconds (one
    scalar to the driver)."""
    row = df.agg(F.unix_micros(F.max(column)).alias("m")).first()
    return row["m"] if row else None


def as_of_column(as_of, df: DataFrame | None = None, column: str | None = None) -> Column:
    """The as-of time as a constant timestamp column."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str) and as_of == "latest":
        if df is None or column is None:
            raise ValueError("as_of='latest' needs the frame and column it refers to")
        value = latest_value(df, column)
        return F.timestamp_micros(F.lit(value).cast("long"))
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(as_of, Column):
        return as_of
    return utc_literal(str(as_of))


def cutoff(as_of: Column, hours: int) -> Column:
    """``as_of - hours``; constant-folded by the optimizer, so a comparison
    with a stored column reaches the Parquet scan as a pushed filter."""
    return as_of - F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def lookback(df: DataFrame, ts: str, hours: int = 24, as_of: Column | None = None) -> DataFrame:
    """Rows with ``ts >= as_of - hours``: inclusive lower bound, no upper bound.

    Rows with a null ``ts`` never pass.
    """
    ref = as_of if as_of is not None else F.current_timestamp()
    return df.where(F.col(ts) >= cutoff(ref, hours))
