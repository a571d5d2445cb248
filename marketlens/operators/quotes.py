"""Archived stock-quote responses to typed quotes.

A response is a quote when its body is a JSON object whose ``Global Quote``
object holds ``05. price`` (a finite decimal string), ``06. volume`` (digits
only) and ``07. latest trading day`` (yyyy-MM-dd). Other responses get one
reason, the first that applies: ``bad_json``, ``no_quote`` (absent, not an
object or empty, as in quota notes), ``bad_price``, ``bad_volume``,
``bad_date``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import digits_long, finite_decimal, iso_date, json_string, single_json
from ..functions.plan import materialize
from ..schemas import QUOTE_BODY_DDL

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false",
                 "allowSingleQuotes": "false"}


def classify_quotes(responses: DataFrame) -> DataFrame:
    """Every response row with quote columns and ``reject_reason``.

    Bodies are read with an explicit schema (``schemas.QUOTE_BODY_DDL``).
    Telling a malformed body from an object whose quote has the wrong shape,
    and an empty quote from one missing its fields, needs a second look at
    the text; only those rare rows take it.
    """
    df = materialize(responses, ["response_id", "symbol", "fetched_at", "body"],
                     _j=F.when(single_json("body"), F.from_json("body", QUOTE_BODY_DDL, _JSON_OPTIONS)))
    quote = F.col("_j").getField("Global Quote")
    found = {name: quote.getField(name) for name in ("05. price", "06. volume", "07. latest trading day")}
    raw = {name: json_string(value) for name, value in found.items()}
    price = finite_decimal(raw["05. price"])
    volume = digits_long(raw["06. volume"])
    day = iso_date(raw["07. latest trading day"])
    is_object = F.col("_j").isNotNull() & (
        F.col("_j._corrupt").isNull() | F.json_object_keys("body").isNotNull())
    all_absent = reduce(Column.__and__, [value.isNull() for value in found.values()])
    empty_quote = F.coalesce(F.size(F.json_object_keys(F.get_json_object("body", "$['Global Quote']"))),
                             F.lit(0)) == 0
    reason = (F.when(~is_object, "bad_json")
              .when(quote.isNull() | (all_absent & empty_quote), "no_quote")
              .when(price.isNull(), "bad_price")
              .when(volume.isNull(), "bad_volume")
              .when(day.isNull(), "bad_date"))
    out = df.select("response_id", "symbol", "fetched_at", price.alias("price"),
                    volume.alias("volume"), day.alias("timestamp"), reason.alias("reject_reason"))
    cols = ["price", "volume", "timestamp", "reject_reason"]
    return materialize(out, ["response_id", "symbol", "fetched_at"], **{c: F.col(c) for c in cols})


def quotes_from(classified: DataFrame) -> DataFrame:
    """The quotes of :func:`classify_quotes`: response_id, symbol, price, volume, timestamp."""
    return (classified.where(F.col("reject_reason").isNull())
            .select("response_id", "symbol", "price", "volume", "timestamp"))


def rejects_from(classified: DataFrame) -> DataFrame:
    """The rejects of :func:`classify_quotes`: response_id, symbol, reason."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("response_id", "symbol", F.col("reject_reason").alias("reason")))


def parse_quotes(responses: DataFrame) -> DataFrame:
    """One quote per accepted response row."""
    return quotes_from(classify_quotes(responses))


def quote_rejects(responses: DataFrame) -> DataFrame:
    """One row per rejected response row, with its reason."""
    return rejects_from(classify_quotes(responses))


def daily_quotes(responses: DataFrame) -> DataFrame:
    """Per symbol and trading day: the number of quotes fetched, and the price
    and volume of the latest fetch (ties to the largest response id)."""
    q = classify_quotes(responses).where(F.col("reject_reason").isNull())
    last = F.max(F.struct("fetched_at", "response_id", "price", "volume"))
    return (q.groupBy("symbol", "timestamp")
            .agg(F.count(F.lit(1)).alias("n_quotes"), last.alias("_last"))
            .select("symbol", "timestamp", "n_quotes", F.col("_last.price").alias("price"),
                    F.col("_last.volume").alias("volume"),
                    F.col("_last.fetched_at").alias("last_fetched_at")))
