"""News messages to rows of the eleven-column news table.

A news message is usable when its bytes are valid UTF-8 and parse as a JSON
array; ``[]`` gives no rows. Message-level rejects (one row, position null):
``bad_utf8``, ``bad_json`` (not JSON at all) and ``not_array`` (JSON, but not an
array). Element-level rejects, first that applies: ``bad_record`` (not an
object), ``bad_time`` (``time_published`` missing, null or not exactly
yyyyMMdd'T'HHmmss) and ``bad_score`` (``sentiment_score`` present, non-null and
not numeric).

Payloads are parsed once into Spark's VARIANT type, which keeps every element
whatever its shape, so each dirty case gets its own reason; all work is
row-local and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import compact_seconds_time, finite_decimal, single_json
from ..functions.plan import materialize
from ..schemas import NEWS_COLUMNS, NEWS_RECORD_FIELDS

#: Stored publication times carry this wall-clock shift, in hours.
STORED_SHIFT_HOURS = 8


def _field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "string")


def news_id(symbol: Column, url: Column, time_published: Column, fetched_at: Column) -> Column:
    """A deterministic article id: equal for equal ``(symbol, url,
    time_published, fetched_at)`` and different otherwise. Each part is
    length-prefixed (null marked apart from empty) before hashing, so the
    encoding is unambiguous."""
    parts = [F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("~"))
             for p in (symbol, url, time_published, fetched_at)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def _repeated_keys(text: Column) -> Column:
    """The elements of an array in which an object repeats a key, which VARIANT refuses.

    Such an object is read by its record fields, the last value of each.
    """
    fields = ", ".join(f"{name} STRING" for name in NEWS_RECORD_FIELDS)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.transform(F.from_json(text, "array<string>", options), lambda e: F.coalesce(
        F.try_parse_json(e), F.try_parse_json(F.to_json(F.from_json(e, fields, options))), F.parse_json(F.lit("null"))))


def classify_news_messages(messages: DataFrame) -> DataFrame:
    """Message rows with the parsed array and a message-level reason."""
    text = F.col("data").cast("string")
    utf8 = F.is_valid_utf8(text)
    df = materialize(messages, ["message_id", "publish_time", "data"],
                     _v=F.try_parse_json(F.when(utf8 & single_json(text), text)), _utf8=utf8)
    df = materialize(df, ["message_id", "publish_time", "_v", "_utf8"],
                     elements=F.when(F.col("_v").isNotNull(), F.try_variant_get("_v", "$", "array<variant>"))
                     .when(F.col("_utf8") & single_json(text), _repeated_keys(text)),
                     # VARIANT also refuses an object that repeats a key, though it is JSON.
                     _json=F.col("_v").isNotNull() | (F.col("_utf8") & single_json(text) & F.json_object_keys(text).isNotNull()))
    reason = (F.when(~F.col("_utf8"), "bad_utf8")
              .when(~F.coalesce("_json", F.lit(False)) & F.col("elements").isNull(), "bad_json")
              .when(F.col("elements").isNull(), "not_array"))
    return df.select("message_id", "publish_time", "elements", reason.alias("message_reason"))


def _elements_and_other_messages(messages: DataFrame) -> DataFrame:
    """One pass over the messages: a row per element of each usable message,
    plus one row (position null) per message that is rejected or has no elements."""
    msgs = classify_news_messages(messages)
    return msgs.select("message_id", "publish_time", "message_reason",
                       F.posexplode_outer(F.when(F.col("message_reason").isNull(), F.col("elements")))
                       .alias("position", "_e"))


def news_elements(messages: DataFrame) -> DataFrame:
    """One row per element of each usable message, with raw fields and the
    element-level reason (null for good records)."""
    exploded = _elements_and_other_messages(messages).where(F.col("position").isNotNull())
    return _element_fields(exploded)


def _element_fields(exploded: DataFrame) -> DataFrame:
    e = F.col("_e")
    is_object = F.schema_of_variant(e).startswith("OBJECT")
    raw = {name: F.when(is_object, _field(e, name)) for name in
           ("symbol", "headline", "url", "title", "summary", "source", "time_published",
            "sentiment", "sentiment_score", "fetched_at")}
    df = materialize(exploded, ["message_id", "publish_time", "message_reason"],
                     position=F.col("position").cast("int"), _is_object=is_object, **raw)
    published = compact_seconds_time("time_published")
    score = finite_decimal("sentiment_score")
    reason = (F.when(F.col("position").isNull(), F.lit(None).cast("string"))
              .when(~F.col("_is_object"), "bad_record")
              .when(published.isNull(), "bad_time")
              .when(F.col("sentiment_score").isNotNull() & score.isNull(), "bad_score"))
    return df.withColumn("element_reason", reason)


def explode_news(messages: DataFrame) -> DataFrame:
    """``message_id, position, symbol, url, time_published`` per element of a
    usable message; non-object elements give nulls."""
    return news_elements(messages).select("message_id", "position", "symbol", "url", "time_published")


def to_news_rows(elements: DataFrame, shift: int = STORED_SHIFT_HOURS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Good elements as news-table rows, model columns null, with ``extra`` columns behind them."""
    good = elements.where(F.col("element_reason").isNull())
    blank = F.lit("")
    published = compact_seconds_time("time_published")
    if shift:
        published = published + F.make_dt_interval(F.lit(0), F.lit(int(shift)))
    score = finite_decimal("sentiment_score")
    return good.select(
        news_id(F.col("symbol"), F.col("url"), F.col("time_published"), F.col("fetched_at")).alias("news_id"),
        F.coalesce("symbol", blank).alias("symbol"),
        F.coalesce("title", blank).alias("title"),
        F.coalesce("summary", blank).alias("description"),
        F.coalesce("url", blank).alias("url"),
        F.coalesce("source", blank).alias("source"),
        published.alias("published_at"),
        F.coalesce("sentiment", blank).alias("alphavantage_sentiment"),
        F.coalesce(score, F.lit(0.0)).alias("alphavantage_sentiment_score"),
        F.lit(None).cast("string").alias("finbert_sentiment"),
        F.lit(None).cast("double").alias("finbert_score"), *extra,
    ).select(*NEWS_COLUMNS, *extra)


def parse_news(messages: DataFrame) -> DataFrame:
    """Every element of the messages, for :func:`rows_from` and :func:`rejects_from`.

    A message that is rejected or has no elements gives one row without a position, so the first
    elements and these rows together are the messages.
    """
    return _element_fields(_elements_and_other_messages(messages))


def rows_from(parsed: DataFrame) -> DataFrame:
    """Unscored news-table rows of :func:`parse_news`."""
    return to_news_rows(parsed.where(F.col("position").isNotNull()))


def rejects_from(parsed: DataFrame) -> DataFrame:
    """``message_id, publish_time, position, reason`` of everything that gives no row."""
    reason = F.coalesce("message_reason", "element_reason").alias("reason")
    return parsed.select("message_id", "publish_time", "position", reason).where(F.col("reason").isNotNull())


def news_rows(messages: DataFrame) -> DataFrame:
    """News messages to unscored news-table rows."""
    return to_news_rows(news_elements(messages))


def news_rejects(messages: DataFrame) -> DataFrame:
    """``message_id, publish_time, position, reason`` for every rejected
    message (position null) and element."""
    return rejects_from(parse_news(messages))
