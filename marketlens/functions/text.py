"""Text cleaning and display formatting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed from both ends by the sanitiser: tab, LF, VT, FF, CR,
#: U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
#: U+2029, U+202F, U+205F and U+3000 (the characters Python's str.strip drops).
EDGE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: Curly quotes and their straight replacements, pairwise.
CURLY_QUOTES = "\u201c\u201d\u2018\u2019"
STRAIGHT_QUOTES = "\"\"''"

#: ASCII control characters removed by the sanitiser; tab, LF and CR stay.
CONTROL_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sanitize_text(text: Column | str, escape_double: bool = False,
                  max_len: int | None = None) -> Column:
    """Clean free text before it goes to a text model.

    In order: null becomes ``""``; white space is trimmed from both ends;
    curly double and single quotes become straight; ASCII control characters
    other than tab, LF and CR are removed; optionally each ``"`` is escaped as
    ``\\"``; optionally the first ``max_len`` characters are kept. Trimming
    runs before control removal, so white space may reappear at the edges, and
    a cut after escaping may leave a trailing backslash.
    """
    out = F.coalesce(_c(text).cast("string"), F.lit(""))
    out = F.btrim(out, F.lit(EDGE_WHITESPACE))
    out = F.translate(out, CURLY_QUOTES, STRAIGHT_QUOTES)
    out = F.regexp_replace(out, CONTROL_CHARS_PATTERN, "")
    if escape_double:
        out = F.replace(out, F.lit('"'), F.lit('\\"'))
    if max_len is not None:
        out = F.substring(out, 1, int(max_len))
    return out


def preview(text: Column | str, limit: int) -> Column:
    """Shorten text longer than ``limit`` characters to ``limit`` plus ``...``."""
    t = _c(text)
    return (F.when(F.char_length(t) > limit, F.concat(F.substring(t, 1, limit), F.lit("...")))
            .otherwise(t))


def display_case(text: Column | str) -> Column:
    """Title-case a label: a letter that starts the text or follows a non-letter
    is upper-cased, every other letter lower-cased (``somewhat-bullish`` gives
    ``Somewhat-Bullish``)."""
    pieces = F.split(F.lower(_c(text)), r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")


def fixed_decimals(value: Column | str, places: int) -> Column:
    """A number rounded half-even from its exact binary value to ``places``
    decimals, without thousands separators; null reads ``nan``."""
    v = _c(value)
    return F.coalesce(F.replace(F.format_number(v, places), F.lit(","), F.lit("")), F.lit("nan"))


def signed_percent(value: Column | str, places: int = 2) -> Column:
    """``+1.23%`` style text; the sign is that of the unrounded value."""
    v = _c(value)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, fixed_decimals(F.abs(v), places), F.lit("%"))


def dollar_price(value: Column | str) -> Column:
    """``$30123.46`` style text."""
    return F.concat(F.lit("$"), fixed_decimals(value, 2))
