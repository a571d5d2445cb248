"""Archived news-provider responses: flattening, rejects, producer messages
and the watch-list relevance ranking.

A response is usable when its body parses as a JSON object; a missing or
non-array ``feed`` gives no rows. Bodies are read with an explicit nested
schema (``schemas.FEED_BODY_DDL``). Each feed element with non-null ``title``
and ``url`` becomes one record stamped with the requested symbol and the fetch
minute, as the news producer publishes it. Flattening maps over the feed
array inside each row, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import COMPACT_MINUTES_FORMAT, compact_minutes_time, compact_seconds_time, finite_decimal, json_string, single_json
from ..functions.plan import materialize
from ..functions.time import format_utc, utc_date
from ..schemas import FEED_BODY_DDL, NEWS_RECORD_FIELDS
from .news import STORED_SHIFT_HOURS, news_id

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false",
                 "allowSingleQuotes": "false"}
_ARTICLE_FIELDS = ("title", "url", "time_published", "summary", "source",
                   "overall_sentiment_score", "overall_sentiment_label")

_TICKER_SCORES = ("relevance_score", "ticker_sentiment_score")

RECORD_COLUMNS = list(NEWS_RECORD_FIELDS)


def _s(element: Column, name: str) -> Column:
    return element.getField(name)


def _article_from_variant(e: Column) -> Column:
    """A feed element of any shape as an article struct; fields that are not
    there (or an element that is not an object) read as null."""
    def text(v, path):
        return F.try_variant_get(v, path, "string")
    tickers = F.transform(F.try_variant_get(e, "$.ticker_sentiment", "array<variant>"),
                          lambda t: F.struct(F.try_variant_get(t, "$.ticker", "variant").alias("ticker"),
                                             *[text(t, f"$.{name}").alias(name) for name in _TICKER_SCORES]))
    return F.struct(*[text(e, f"$.{name}").alias(name) for name in _ARTICLE_FIELDS],
                    tickers.alias("ticker_sentiment"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``usable`` (body is a JSON object) and ``feed`` (its
    articles, null when missing or not an array).

    Bodies are read with the explicit nested schema. A body that is a valid
    object but breaks the schema's shape (say, a feed element that is not an
    object) is re-read as VARIANT and mapped onto the same article struct, so
    it still yields its usable articles.
    """
    keep = [c for c in responses.columns if c != "body"]
    df = materialize(responses, keep, _j=F.when(single_json("body"), F.from_json("body", FEED_BODY_DDL, _JSON_OPTIONS)))
    strict = F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()
    # The corrupt-record column holds the body of every row the schema rejects.
    variant = F.try_parse_json(F.col("_j._corrupt"))
    loose_usable = F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()
    loose_feed = F.transform(F.try_variant_get(variant, "$.feed", "array<variant>"), _article_from_variant)
    usable = F.when(strict, F.lit(True)).otherwise(F.coalesce(loose_usable, F.lit(False)))
    feed = F.when(strict, F.col("_j.feed")).otherwise(F.when(loose_usable, loose_feed))
    return materialize(df, keep, usable=usable, feed=feed)


def _record(e: Column, symbol: Column, fetched: Column) -> Column:
    """One feed element as a producer record (with its raw title and url)."""
    blank = F.lit("")
    score_text = _s(e, "overall_sentiment_score")
    score = F.when(score_text.isNull(), F.lit(0.0)).otherwise(finite_decimal(score_text))
    title = _s(e, "title")
    return F.struct(
        symbol.alias("symbol"), title.alias("headline"), _s(e, "url").alias("url"), title.alias("title"),
        F.coalesce(_s(e, "summary"), blank).alias("summary"),
        F.coalesce(_s(e, "source"), blank).alias("source"),
        F.coalesce(_s(e, "time_published"), blank).alias("time_published"),
        F.coalesce(_s(e, "overall_sentiment_label"), blank).alias("sentiment"),
        score.alias("sentiment_score"),
        fetched.alias("fetched_at"),
    )


def feed_records(responses: DataFrame) -> DataFrame:
    """Usable responses with ``records``: every feed element as a record, in feed order."""
    parsed = parse_responses(responses).where(F.col("usable") & F.col("feed").isNotNull())
    fetched = format_utc(F.col("fetched_at"), COMPACT_MINUTES_FORMAT)
    return parsed.withColumn(
        "records", F.transform("feed", lambda e: _record(e, F.col("symbol"), fetched)))


def flatten_feed(responses: DataFrame) -> DataFrame:
    """One row per usable article: ``response_id, position`` and the record."""
    recs = feed_records(responses).select("response_id", F.posexplode("records").alias("position", "r"))
    return (recs.where(F.col("r.title").isNotNull() & F.col("r.url").isNotNull())
            .select("response_id", F.col("position").cast("int").alias("position"),
                    *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS]))


def feed_rejects(responses: DataFrame) -> DataFrame:
    """``response_id, position, reason``: ``bad_json`` bodies (position null),
    then elements lacking a title (``missing_title``) or a url (``missing_url``)."""
    parsed = parse_responses(responses)
    # One pass: unusable bodies give one row without a position, usable ones a
    # row per feed element.
    rows = parsed.select("response_id", "usable",
                         F.posexplode_outer(F.when(F.col("usable"), F.col("feed"))).alias("position", "e"))
    rows = rows.where(~F.col("usable") | F.col("position").isNotNull())
    title, url = _s(F.col("e"), "title"), _s(F.col("e"), "url")
    reason = (F.when(~F.col("usable"), "bad_json")
              .when(title.isNull(), "missing_title").when(url.isNull(), "missing_url"))
    return (rows.select("response_id", F.col("position").cast("int").alias("position"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def publish_feed_messages(responses: DataFrame) -> DataFrame:
    """One news message per usable response: ``response_id, symbol,
    n_records, message`` where ``message`` is the JSON array of its usable
    records in feed order (null fields written, not dropped)."""
    recs = feed_records(responses)
    usable = F.filter("records", lambda r: r["title"].isNotNull() & r["url"].isNotNull())
    return recs.select(
        "response_id", "symbol", F.size(usable).cast("int").alias("n_records"),
        F.to_json(usable, {"ignoreNullFields": "false"}).alias("message"))


def feed_news_rows(responses: DataFrame, shift: int = STORED_SHIFT_HOURS) -> tuple[DataFrame, DataFrame]:
    """Flattened records straight to news-table rows, and the records rejected
    for a publication time that is not exactly yyyyMMdd'T'HHmmss."""
    flat = flatten_feed(responses)
    published = compact_seconds_time("time_published")
    good = flat.where(published.isNotNull())
    rejects = flat.where(published.isNull()).select(
        "response_id", "position", F.lit("bad_time").alias("reason"))
    if shift:
        published = published + F.make_dt_interval(F.lit(0), F.lit(int(shift)))
    rows = good.select(
        news_id(F.col("symbol"), F.col("url"), F.col("time_published"), F.col("fetched_at")).alias("news_id"),
        "symbol", "title", F.col("summary").alias("description"), "url", "source",
        published.alias("published_at"),
        F.col("sentiment").alias("alphavantage_sentiment"),
        F.col("sentiment_score").alias("alphavantage_sentiment_score"),
        F.lit(None).cast("string").alias("finbert_sentiment"),
        F.lit(None).cast("double").alias("finbert_score"))
    return rows, rejects


def ticker_entries(responses: DataFrame) -> DataFrame:
    """The articles that responses list for each ticker: ``ticker, url, published_at, relevance, n_responses``.

    An entry needs a ticker (non-empty text), a url, a publication time of fifteen characters and
    a relevance. ``relevance`` is the largest given and ``n_responses`` counts the responses that
    hold the entry, so the entries of separate loads can be merged (:func:`ticker_index`).
    """
    parsed = parse_responses(responses).where(F.col("usable") & F.col("feed").isNotNull())
    articles = parsed.select("response_id", F.explode("feed").alias("e")).select(
        "response_id", F.col("e.url").alias("url"), compact_seconds_time(F.col("e.time_published")).alias("published_at"),
        F.col("e.ticker_sentiment").alias("tickers"))
    entries = articles.where(F.col("url").isNotNull() & F.col("published_at").isNotNull()).select("*", F.explode("tickers").alias("t"))
    entries = entries.select("response_id", json_string(F.col("t.ticker")).alias("ticker"), "url", "published_at",
                             finite_decimal(F.col("t.relevance_score")).alias("relevance"))
    entry = ["ticker", "url", "published_at"]
    once = (entries.where((F.col("ticker") != "") & F.col("relevance").isNotNull())
            .groupBy("response_id", *entry).agg(F.max("relevance").alias("relevance")))
    return once.groupBy(*entry).agg(F.max("relevance").alias("relevance"), F.count("*").alias("n_responses"))


def ticker_index(entries: DataFrame) -> DataFrame:
    """The entries of all loads as one row per ticker, url and publication time."""
    return entries.groupBy("ticker", "url", "published_at").agg(
        F.max("relevance").alias("relevance"), F.sum("n_responses").alias("n_responses"))


def watchlist_from_index(entries: DataFrame, tickers: list[str], start: Column | None = None, end: Column | None = None,
                         n: int = 50) -> DataFrame:
    """Most relevant articles per watch-list ticker, published in ``[start, end]`` (either bound may be omitted).

    Relevance is the largest of a ticker and url over all ``entries`` (:func:`ticker_entries` of
    any loads); the top ``n`` per ticker by relevance, then url, are ranked from 1. Partial
    top-``n`` selection runs before the shuffle, so a hot ticker costs ``n`` rows per partition.
    """
    entries = entries.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        entries = entries.where(F.col("published_at") >= start)
    if end is not None:
        entries = entries.where(F.col("published_at") <= end)
    best = entries.groupBy("ticker", "url").agg(F.max("relevance").alias("relevance"))
    w = Window.partitionBy("ticker").orderBy(F.col("relevance").desc(), F.col("url").asc())
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("ticker", "url", "relevance", F.col("rank").cast("int").alias("rank")))


def watchlist_news(responses: DataFrame, tickers: list[str], start: Column | None = None,
                   end: Column | None = None, n: int = 50) -> DataFrame:
    """:func:`watchlist_from_index` straight from the archived responses."""
    return watchlist_from_index(ticker_entries(responses), tickers, start, end, n)


def ticker_sentiment_daily(responses: DataFrame) -> DataFrame:
    """Per ticker and day, the articles about it and their mean ticker-specific
    score, weighted by relevance: ``ticker, day, n_articles, avg_score``.

    An article counts once per ticker, as the latest response gives it (ties: the
    largest response id, then the first place in the body). It needs a url, a
    valid publication time, a relevance above 0 and a score.
    """
    parsed = parse_responses(responses).where(F.col("usable") & F.col("feed").isNotNull())
    articles = parsed.select("fetched_at", "response_id", F.posexplode("feed").alias("at", "e"))
    articles = articles.select("fetched_at", "response_id", "at", F.col("e.url").alias("url"),
                               compact_seconds_time(F.col("e.time_published")).alias("published"),
                               F.col("e.ticker_sentiment").alias("tickers"))
    entries = (articles.where((F.col("url") != "") & F.col("published").isNotNull())
               .select("*", F.posexplode("tickers").alias("nth", "t")))
    entries = entries.select("url", "published", "fetched_at", "response_id", "at", "nth", json_string(F.col("t.ticker")).alias("ticker"),
                             finite_decimal(F.col("t.relevance_score")).alias("weight"),
                             finite_decimal(F.col("t.ticker_sentiment_score")).alias("score"))
    entries = entries.where((F.col("ticker") != "") & (F.col("weight") > 0) & F.col("score").isNotNull())
    newest = F.max(F.struct("fetched_at", "response_id", (-F.col("at")).alias("at"), (-F.col("nth")).alias("nth"),
                            "published", "weight", "score"))
    used = entries.groupBy("ticker", "url").agg(newest.alias("e")).select("ticker", "e.*")
    return used.groupBy("ticker", utc_date(F.col("published")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        (F.sum(F.col("weight") * F.col("score")) / F.sum("weight")).alias("avg_score"))


def news_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Periods that no provider response covers: ``symbol, gap_start, gap_end, n_failed``.

    A response covers the period it asked for if its body is an object with an array ``feed``.
    A symbol's span runs over the periods of all its responses. ``n_failed`` counts the failed
    responses that asked for a part of the gap: those that start before its end, less those
    that end by its start, so no response is compared with every gap.
    """
    start, end = compact_minutes_time("time_from"), compact_minutes_time("time_to")
    asked = (parse_responses(responses).select("symbol", start.alias("start"), end.alias("end"), F.col("feed").isNotNull().alias("covers"))
             .where(F.col("start") < F.col("end")))
    span = asked.groupBy("symbol").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    edges = span.select("symbol", F.explode(F.array("start", "end")).alias("start")).withColumn("end", F.col("start"))
    covered = asked.where("covers").select("symbol", "start", "end").unionByName(edges)
    in_time = Window.partitionBy("symbol").orderBy("start", "end")
    reached = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    gaps = (covered.select("symbol", reached.alias("gap_start"), F.col("start").alias("gap_end"))
            .where(F.col("gap_start") < F.col("gap_end")))

    def event(df: DataFrame, at: str, turn: int, sign: int, failed: int) -> DataFrame:
        gap = [F.col(c).alias(c) if not failed else F.lit(None).cast("timestamp").alias(c) for c in ("gap_start", "gap_end")]
        return df.select("symbol", F.col(at).alias("at"), F.lit(turn).alias("turn"), F.lit(sign).alias("sign"),
                         F.lit(failed).alias("failed"), *gap)

    failed = asked.where(~F.col("covers"))
    # At equal times, a response that ends counts before a gap starts, and a gap ends before a response starts.
    events = (event(failed, "end", 0, -1, 1).unionByName(event(gaps, "gap_start", 1, -1, 0))
              .unionByName(event(gaps, "gap_end", 1, 1, 0)).unionByName(event(failed, "start", 2, 1, 1)))
    so_far = Window.partitionBy("symbol", "sign").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("n", F.col("sign") * F.sum("failed").over(so_far)).where(F.col("failed") == 0)
    return counted.groupBy("symbol", "gap_start", "gap_end").agg(F.sum("n").alias("n_failed"))
