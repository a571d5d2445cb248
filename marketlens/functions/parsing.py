"""Strict parsing of numbers, times and message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import make_utc, utc_date

#: A plain decimal number as JSON or a numeric string writes it: optional
#: sign, digits with an optional fraction (or a bare fraction) and an optional
#: exponent. Words such as NaN or Infinity and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Digits only, as a share volume must be written.
DIGITS_PATTERN = r"^[0-9]+\z"

#: Publication times: yyyyMMdd'T'HHmmss, exactly fifteen characters.
COMPACT_SECONDS_PATTERN = r"^[0-9]{8}T[0-9]{6}\z"

#: Request windows: yyyyMMdd'T'HHmm, exactly thirteen characters.
COMPACT_MINUTES_PATTERN = r"^[0-9]{8}T[0-9]{4}\z"

#: Fetch times are written to the minute.
COMPACT_MINUTES_FORMAT = "yyyyMMdd'T'HHmm"

#: ISO dates of a trading day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def single_json(text: Column | str) -> Column:
    """Whether a text is one JSON value with nothing after it.

    JSON readers stop at the end of the first value. As the only element of an array, or
    the only field of an object, a value with anything behind it is malformed or one of
    several. An array goes into an object and all else into an array, so that a surplus
    closing bracket can't end the outer value. White space around the value is left to the
    reader: taking it off means a copy of the whole text for each use.
    """
    t = _c(text)
    opens, closes = t.rlike(r"^[ \r\n\t]*\["), t.rlike(r"\][ \r\n\t]*\z")
    in_object = (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), t, F.lit("}")))) == 1) & closes
    in_array = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & ~closes
    return F.coalesce(F.when(opens, in_object).otherwise(in_array), F.lit(False))


def json_string(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string; null for every other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def finite_decimal(text: Column | str) -> Column:
    """The double value of a decimal written as text, or null.

    Null when the text is not a plain decimal or when its value overflows a
    double (for example ``1e400``).
    """
    t = _c(text)
    value = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def whole_epoch_millis(text: Column | str) -> Column:
    """A whole number of epoch milliseconds as a timestamp, or null.

    The value must be a finite decimal with no fractional part that a timestamp (64-bit
    microseconds) can hold, with room for windows and shifts.
    """
    value = finite_decimal(text)
    whole = value.isNotNull() & (value == F.floor(value)) & (F.abs(value) < F.lit(9.2e15))
    return F.when(whole, F.timestamp_millis(value.cast("long")))


def compact_seconds_time(text: Column | str) -> Column:
    """Parse yyyyMMdd'T'HHmmss (exactly fifteen characters) in UTC, or null."""
    t = _c(text)
    parts = [F.substring(t, start, length) for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))]
    # Seconds run to 59; a field of 60 is not rolled over into the next minute.
    return F.when(t.rlike(COMPACT_SECONDS_PATTERN) & (parts[5].cast("int") < 60), make_utc(*parts))


def compact_minutes_time(text: Column | str) -> Column:
    """Parse yyyyMMdd'T'HHmm (exactly thirteen characters) in UTC, or null."""
    t = _c(text)
    parts = [F.substring(t, start, length) for start, length in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))]
    return F.when(t.rlike(COMPACT_MINUTES_PATTERN), make_utc(*parts, F.lit(0)))


def digits_long(text: Column | str) -> Column:
    """A string of ASCII digits as a long, or null (also on overflow)."""
    t = _c(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))


def iso_date(text: Column | str) -> Column:
    """Parse yyyy-MM-dd to a date, or null."""
    t = _c(text)
    parts = [F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)]
    zero = F.lit(0)
    return F.when(t.rlike(DATE_PATTERN), utc_date(make_utc(*parts, zero, zero, zero)))
