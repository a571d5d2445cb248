"""Kline messages to typed ticks, with every unusable message kept as a reject.

A tick is a message whose bytes are valid UTF-8 JSON with an object ``k``
holding non-null ``t`` (whole epoch milliseconds), ``s`` (non-empty text) and
``o``, ``c``, ``h``, ``l``, ``v`` (finite decimals, quoted or bare). Other keys
are ignored. Each other message gets exactly one reason, the first that
applies:

``bad_utf8``       the bytes are not valid UTF-8
``bad_json``       the text is not one JSON object
``not_kline``      the object has no ``k``, or ``k`` is not an object
``missing_field``  one of the seven fields is absent or null, or ``s`` is empty
``bad_number``     ``t`` is not whole, or a price or volume is not a finite decimal

A symbol that is not a JSON string counts as missing.

The classification is one pass of built-in expressions (one ``from_json`` with
a pruned schema), so it runs inside whole-stage code generation and works the
same on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import finite_decimal, json_string, single_json, whole_epoch_millis
from ..functions.plan import materialize
from ..schemas import KLINE_PAYLOAD_DDL

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

PRICE_FIELDS = {"o": "open", "c": "close", "h": "high", "l": "low", "v": "volume"}


def classify_klines(messages: DataFrame) -> DataFrame:
    """Every message with its tick columns and a ``reject_reason`` (null for ticks).

    Output: ``message_id, publish_time, symbol, open, close, high, low,
    volume, event_time, quote_volume, reject_reason``. Tick columns are null on
    rejects; ``quote_volume`` is also null on ticks without a usable ``q``.
    """
    text = F.col("data").cast("string")
    parsed = materialize(messages, ["message_id", "publish_time"],
                         _utf8=F.is_valid_utf8(text),
                         _j=F.when(single_json(text), F.from_json(text, KLINE_PAYLOAD_DDL, _JSON_OPTIONS)))
    k = F.col("_j.k")
    fields = {name: k.getField(name) for name in ("t", "s", "o", "c", "h", "l", "v")}
    fields["s"] = json_string(fields["s"])
    values = parsed.select("message_id", "publish_time", "_utf8", "_j",
                           *[c.alias(f"_{n}") for n, c in fields.items()],
                           *[finite_decimal(fields[src]).alias(out) for src, out in PRICE_FIELDS.items()],
                           whole_epoch_millis(fields["t"]).alias("event_time"),
                           finite_decimal(k.getField("q")).alias("quote_volume"))

    any_missing = F.col("_s") == ""
    for name in fields:
        any_missing = any_missing | F.col(f"_{name}").isNull()
    any_bad_number = F.col("event_time").isNull()
    for out in PRICE_FIELDS.values():
        any_bad_number = any_bad_number | F.col(out).isNull()

    # A corrupt record is either malformed JSON or a valid object whose "k" is
    # not an object. The corrupt-record column holds the text of exactly those
    # rare rows, so only they pay for the second check.
    not_object = F.col("_j").isNull() | (
        F.col("_j._corrupt").isNotNull() & F.json_object_keys(F.col("_j._corrupt")).isNull())
    reason = (F.when(~F.col("_utf8"), "bad_utf8")
              .when(not_object, "bad_json")
              .when(k.isNull(), "not_kline")
              .when(any_missing, "missing_field")
              .when(any_bad_number, "bad_number"))
    tick_cols = {"symbol": F.col("_s"), **{c: F.col(c) for c in PRICE_FIELDS.values()},
                 "event_time": F.col("event_time"), "quote_volume": F.col("quote_volume")}
    ok = reason.isNull()
    classified = values.select("message_id", "publish_time", reason.alias("reject_reason"),
                               *[F.when(ok, c).alias(n) for n, c in tick_cols.items()])
    # A second barrier: filters on the reason then test one column instead of
    # re-deriving every field inside the predicate.
    out_cols = [*tick_cols, "reject_reason"]
    return materialize(classified, ["message_id", "publish_time"], **{c: F.col(c) for c in out_cols})


TICK_COLUMNS = ["message_id", "symbol", "open", "close", "high", "low", "volume", "event_time"]


def ticks_from(classified: DataFrame, *extra: str) -> DataFrame:
    """The tick rows of :func:`classify_klines`, with ``extra`` columns of it."""
    return classified.where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS, *extra)


def rejects_from(classified: DataFrame) -> DataFrame:
    """The reject rows of :func:`classify_klines`: message_id, publish_time, reason."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("message_id", "publish_time", F.col("reject_reason").alias("reason")))


def parse_klines(messages: DataFrame) -> DataFrame:
    """Typed ticks, one per valid kline message row (repeats included)."""
    return ticks_from(classify_klines(messages))


def kline_rejects(messages: DataFrame) -> DataFrame:
    """One row per message row that is not a tick, with its reason."""
    return rejects_from(classify_klines(messages))

