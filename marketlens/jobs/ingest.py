"""Jobs over the landed news topic, archived provider responses and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.time import utc_literal
from ..operators import feed, news, quotes
from ..session import run_folder
from ..sources.messages import decode_topics, write_messages
from ..sources.sinks import create_table, stored
from ..sources.tables import read_table
from . import backfill

#: The watch list the news producer polls.
WATCHLIST = ["QNTX", "VALO", "BRKZ", "MIRA", "TOLV"]


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics' bytes decoded to text, flagging invalid UTF-8."""
    return decode_topics(kline=read_table(spark, base_dir, "kline_messages"),
                         news=read_table(spark, base_dir, "news_messages", cpu_bound=True))


def explode_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of each usable news message."""
    return news.explode_news(read_table(spark, base_dir, "news_messages", cpu_bound=True))


def news_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """News messages to unscored news-table rows."""
    return news.news_rows(read_table(spark, base_dir, "news_messages", cpu_bound=True))


def news_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected news messages and elements with reasons."""
    return news.news_rejects(read_table(spark, base_dir, "news_messages", cpu_bound=True))


def flatten_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived responses flattened to producer records.

    What can't be flattened goes to the folder ``rejects`` of ``out_dir`` (by default a new
    folder of the run), with its reason.
    """
    responses = read_table(spark, base_dir, "feed_responses", cpu_bound=True)
    feed.feed_rejects(responses).write.parquet(f"{out_dir or run_folder(spark, 'flatten-feed')}/rejects")
    return feed.flatten_feed(responses)


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses and articles that cannot be flattened."""
    return feed.feed_rejects(read_table(spark, base_dir, "feed_responses", cpu_bound=True))


def publish_feed_messages(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """One JSON-array news message per usable response, appended to the text topic ``topic``
    (by default in a new folder of the run)."""
    out = run_folder(spark, "publish-feed")
    messages = stored(feed.publish_feed_messages(read_table(spark, base_dir, "feed_responses", cpu_bound=True)), f"{out}/messages")
    write_messages(messages, topic or f"{out}/topic")
    return messages


def feed_to_news_rows(spark: SparkSession, base_dir: str, news_table: str | None = None) -> DataFrame:
    """Archived responses straight to rows of the existing table ``news_table`` (by default a
    new one in a folder of the run); rejects are kept in the run's folder."""
    out = run_folder(spark, "feed-to-news")
    if news_table is None:
        news_table = f"{out}/news"
        create_table(spark, news_table, schemas.NEWS)
    return backfill.load_feed_news(spark, base_dir, news_table, f"{out}/rejects", f"{out}/rows")


def watchlist_news(spark: SparkSession, base_dir: str, tickers=None, start=None, end=None,
                   n: int = 50) -> DataFrame:
    """Top ``n`` articles per watch-list ticker by relevance; ``start`` and
    ``end`` (timestamps, inclusive) bound the publication time when given."""
    s = utc_literal(start) if start is not None else None
    e = utc_literal(end) if end is not None else None
    return feed.watchlist_news(read_table(spark, base_dir, "feed_responses", cpu_bound=True),
                               tickers or WATCHLIST, s, e, n)


def news_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods to request again: those that no response delivered, per ticker."""
    return feed.news_coverage_gaps(read_table(spark, base_dir, "feed_responses", cpu_bound=True))


def parse_quotes(spark: SparkSession, base_dir: str, quotes_table: str | None = None) -> DataFrame:
    """Typed quotes from archived quote responses, appended to the existing table
    ``quotes_table`` (by default a new one in a folder of the run); rejects are kept in the
    run's folder."""
    out = run_folder(spark, "parse-quotes")
    if quotes_table is None:
        quotes_table = f"{out}/quotes"
        create_table(spark, quotes_table, schemas.QUOTE)
    return backfill.load_quotes(spark, base_dir, quotes_table, f"{out}/rejects")


def ticker_sentiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sentiment per ticker from the provider's ticker-specific scores."""
    return feed.ticker_sentiment_daily(read_table(spark, base_dir, "feed_responses", cpu_bound=True))


def quote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote responses that are not usable quotes."""
    return quotes.quote_rejects(read_table(spark, base_dir, "quote_responses", cpu_bound=True))


def daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last quote and quote count per symbol and trading day."""
    return quotes.daily_quotes(read_table(spark, base_dir, "quote_responses", cpu_bound=True))


# DuckDB statements of the same results ------------------------------------

_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

DECODE_MESSAGES_SQL = r"""
SELECT 'kline' AS topic, message_id, publish_time, TRY(decode(data)) AS text,
       TRY(decode(data)) IS NOT NULL AS valid FROM kline_messages
UNION ALL
SELECT 'news' AS topic, message_id, publish_time, TRY(decode(data)) AS text,
       TRY(decode(data)) IS NOT NULL AS valid FROM news_messages
"""

NEWS_ELEMENTS_SQL = r"""
WITH m AS (
  SELECT message_id, publish_time, TRY(decode(data)) AS txt FROM news_messages
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS doc FROM m
), msg AS (
  SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8' WHEN doc IS NULL THEN 'bad_json'
                 WHEN json_type(doc) <> 'ARRAY' THEN 'not_array' END AS mreason FROM j
), el AS (
  SELECT message_id, publish_time,
         unnest(range(json_array_length(doc)::BIGINT))::INTEGER AS position,
         unnest(json_extract(doc, '$[*]')) AS e
  FROM msg WHERE mreason IS NULL
), f AS (
  SELECT message_id, publish_time, position, json_type(e) = 'OBJECT' AS is_obj,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.symbol') END AS symbol,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.url') END AS url,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.title') END AS title,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.summary') END AS summary,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.source') END AS source,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.time_published') END AS time_published,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.sentiment') END AS sentiment,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.sentiment_score') END AS sentiment_score,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.fetched_at') END AS fetched_at
  FROM el
), g AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_published, '[0-9]{8}T[0-9]{6}')
         THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END AS ts,
    CASE WHEN regexp_full_match(sentiment_score, """ + _DECIMAL + r""")
              AND isfinite(TRY_CAST(sentiment_score AS DOUBLE))
         THEN TRY_CAST(sentiment_score AS DOUBLE) END AS score
  FROM f
), e AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_record' WHEN ts IS NULL THEN 'bad_time'
                 WHEN sentiment_score IS NOT NULL AND score IS NULL THEN 'bad_score' END AS ereason
  FROM g
)
"""

EXPLODE_NEWS_SQL = NEWS_ELEMENTS_SQL + "SELECT message_id, position, symbol, url, time_published FROM e"

NEWS_ROWS_SQL = NEWS_ELEMENTS_SQL + r"""
SELECT
  sha256(concat_ws('|',
    coalesce(strlen(symbol)::VARCHAR || ':' || symbol, '~'),
    coalesce(strlen(url)::VARCHAR || ':' || url, '~'),
    coalesce(strlen(time_published)::VARCHAR || ':' || time_published, '~'),
    coalesce(strlen(fetched_at)::VARCHAR || ':' || fetched_at, '~'))) AS news_id,
  coalesce(symbol, '') AS symbol, coalesce(title, '') AS title, coalesce(summary, '') AS description,
  coalesce(url, '') AS url, coalesce(source, '') AS source,
  timezone('UTC', ts + INTERVAL 8 HOUR) AS published_at,
  coalesce(sentiment, '') AS alphavantage_sentiment, coalesce(score, 0.0) AS alphavantage_sentiment_score,
  NULL::VARCHAR AS finbert_sentiment, NULL::DOUBLE AS finbert_score
FROM e WHERE ereason IS NULL
"""

NEWS_REJECTS_SQL = NEWS_ELEMENTS_SQL + r"""
SELECT message_id, publish_time, NULL::INTEGER AS position, mreason AS reason FROM msg WHERE mreason IS NOT NULL
UNION ALL
SELECT message_id, publish_time, position, ereason AS reason FROM e WHERE ereason IS NOT NULL
"""

FEED_RECORDS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
  FROM feed_responses
), f AS (
  SELECT *, CASE WHEN json_type(doc, '$.feed') = 'ARRAY' THEN json_extract(doc, '$.feed') END AS feed FROM r
), el AS (
  SELECT response_id, symbol, fetched_at,
         unnest(range(json_array_length(feed)::BIGINT))::INTEGER AS position,
         unnest(json_extract(feed, '$[*]')) AS e
  FROM f WHERE feed IS NOT NULL
), rec AS (
  SELECT response_id, position, symbol,
    json_extract_string(e, '$.title') AS headline, json_extract_string(e, '$.url') AS url,
    json_extract_string(e, '$.title') AS title,
    coalesce(json_extract_string(e, '$.summary'), '') AS summary,
    coalesce(json_extract_string(e, '$.source'), '') AS source,
    coalesce(json_extract_string(e, '$.time_published'), '') AS time_published,
    coalesce(json_extract_string(e, '$.overall_sentiment_label'), '') AS sentiment,
    CASE WHEN json_extract_string(e, '$.overall_sentiment_score') IS NULL THEN 0.0
         WHEN regexp_full_match(json_extract_string(e, '$.overall_sentiment_score'), """ + _DECIMAL + r""")
              AND isfinite(TRY_CAST(json_extract_string(e, '$.overall_sentiment_score') AS DOUBLE))
         THEN TRY_CAST(json_extract_string(e, '$.overall_sentiment_score') AS DOUBLE) END AS sentiment_score,
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M') AS fetched_at
  FROM el
)
"""

FLATTEN_FEED_SQL = FEED_RECORDS_SQL + r"""
SELECT * FROM rec WHERE title IS NOT NULL AND url IS NOT NULL
"""

FEED_REJECTS_SQL = FEED_RECORDS_SQL + r"""
SELECT response_id, NULL::INTEGER AS position, 'bad_json' AS reason FROM r WHERE doc IS NULL
UNION ALL
SELECT response_id, position, CASE WHEN title IS NULL THEN 'missing_title' ELSE 'missing_url' END AS reason
FROM rec WHERE title IS NULL OR url IS NULL
"""

FEED_TO_NEWS_ROWS_SQL = FEED_RECORDS_SQL + r"""
, ok AS (
  SELECT *, try_strptime(time_published, '%Y%m%dT%H%M%S') AS ts FROM rec
  WHERE title IS NOT NULL AND url IS NOT NULL AND regexp_full_match(time_published, '[0-9]{8}T[0-9]{6}')
)
SELECT
  sha256(concat_ws('|',
    coalesce(strlen(symbol)::VARCHAR || ':' || symbol, '~'),
    coalesce(strlen(url)::VARCHAR || ':' || url, '~'),
    coalesce(strlen(time_published)::VARCHAR || ':' || time_published, '~'),
    coalesce(strlen(fetched_at)::VARCHAR || ':' || fetched_at, '~'))) AS news_id,
  symbol, title, summary AS description, url, source,
  timezone('UTC', ts + INTERVAL 8 HOUR) AS published_at,
  sentiment AS alphavantage_sentiment, sentiment_score AS alphavantage_sentiment_score,
  NULL::VARCHAR AS finbert_sentiment, NULL::DOUBLE AS finbert_score
FROM ok WHERE ts IS NOT NULL
"""

WATCHLIST_NEWS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
  FROM feed_responses
), f AS (
  SELECT CASE WHEN json_type(doc, '$.feed') = 'ARRAY' THEN json_extract(doc, '$.feed') END AS feed FROM r
), el AS (
  SELECT unnest(json_extract(feed, '$[*]')) AS e FROM f WHERE feed IS NOT NULL
), a AS (
  SELECT json_extract_string(e, '$.url') AS url,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.time_published'), '[0-9]{8}T[0-9]{6}')
         THEN try_strptime(json_extract_string(e, '$.time_published'), '%Y%m%dT%H%M%S') END AS ts,
    CASE WHEN json_type(e, '$.ticker_sentiment') = 'ARRAY' THEN json_extract(e, '$.ticker_sentiment[*]') END AS tl
  FROM el
), p AS (
  SELECT url, unnest(tl) AS t FROM a WHERE url IS NOT NULL AND ts IS NOT NULL AND tl IS NOT NULL
), q AS (
  SELECT json_extract_string(t, '$.ticker') AS ticker, url,
    CASE WHEN regexp_full_match(json_extract_string(t, '$.relevance_score'), """ + _DECIMAL + r""")
         THEN TRY_CAST(json_extract_string(t, '$.relevance_score') AS DOUBLE) END AS rel
  FROM p
), best AS (
  SELECT ticker, url, max(rel) AS relevance FROM q
  WHERE ticker IN ('QNTX', 'VALO', 'BRKZ', 'MIRA', 'TOLV') AND rel IS NOT NULL AND isfinite(rel)
  GROUP BY ticker, url
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY relevance DESC, url ASC))::INTEGER AS rank FROM best
)
SELECT ticker, url, relevance, rank FROM ranked WHERE rank <= 50
"""

TICKER_SENTIMENT_DAILY_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM feed_responses
), f AS (
  SELECT response_id, fetched_at, CASE WHEN json_type(doc, '$.feed') = 'ARRAY' THEN json_extract(doc, '$.feed') END AS feed FROM r
), el AS (
  SELECT response_id, fetched_at, unnest(range(json_array_length(feed)::BIGINT)) AS place, unnest(json_extract(feed, '$[*]')) AS e
  FROM f WHERE feed IS NOT NULL
), t AS (
  SELECT response_id, fetched_at, place, json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.time_published') AS tp,
    unnest(range(json_array_length(e, '$.ticker_sentiment')::BIGINT)) AS nth, unnest(json_extract(e, '$.ticker_sentiment[*]')) AS t
  FROM el WHERE json_type(e, '$.ticker_sentiment') = 'ARRAY'
), v AS (
  SELECT *, json_extract_string(t, '$.ticker') AS ticker, json_extract_string(t, '$.relevance_score') AS rs,
    json_extract_string(t, '$.ticker_sentiment_score') AS ss FROM t
), n AS (
  SELECT *, CASE WHEN regexp_full_match(rs, """ + _DECIMAL + r""") THEN TRY_CAST(rs AS DOUBLE) END AS weight,
    CASE WHEN regexp_full_match(ss, """ + _DECIMAL + r""") THEN TRY_CAST(ss AS DOUBLE) END AS score,
    CASE WHEN regexp_full_match(tp, '[0-9]{8}T[0-9]{6}') THEN try_strptime(tp, '%Y%m%dT%H%M%S') END AS ts FROM v
), k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, url ORDER BY fetched_at DESC, response_id DESC, place, nth) AS pick
  FROM n WHERE ticker <> '' AND url <> '' AND ts IS NOT NULL AND weight > 0 AND isfinite(weight) AND isfinite(score)
)
SELECT ticker, ts::DATE AS day, count(*) AS n_articles, sum(weight * score) / sum(weight) AS avg_score
FROM k WHERE pick = 1 GROUP BY ALL
"""

QUOTES_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
  FROM quote_responses
), q AS (
  SELECT *, CASE WHEN json_type(doc, '$."Global Quote"') = 'OBJECT' THEN json_extract(doc, '$."Global Quote"') END AS gq
  FROM r
), v AS (
  SELECT *,
    CASE WHEN json_type(gq, '$."05. price"') = 'VARCHAR' THEN json_extract_string(gq, '$."05. price"') END AS p,
    CASE WHEN json_type(gq, '$."06. volume"') = 'VARCHAR' THEN json_extract_string(gq, '$."06. volume"') END AS vol,
    CASE WHEN json_type(gq, '$."07. latest trading day"') = 'VARCHAR'
         THEN json_extract_string(gq, '$."07. latest trading day"') END AS d
  FROM q
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(p, """ + _DECIMAL + r""") AND isfinite(TRY_CAST(p AS DOUBLE))
         THEN TRY_CAST(p AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(vol, '[0-9]+') THEN TRY_CAST(vol AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS day
  FROM v
), k AS (
  SELECT *, CASE WHEN doc IS NULL THEN 'bad_json'
                 WHEN gq IS NULL OR len(json_keys(gq)) = 0 THEN 'no_quote'
                 WHEN price IS NULL THEN 'bad_price' WHEN volume IS NULL THEN 'bad_volume'
                 WHEN day IS NULL THEN 'bad_date' END AS reason
  FROM c
)
"""

PARSE_QUOTES_SQL = QUOTES_SQL + r"""
SELECT response_id, symbol, price, volume, day AS timestamp FROM k WHERE reason IS NULL
"""

QUOTE_REJECTS_SQL = QUOTES_SQL + r"""
SELECT response_id, symbol, reason FROM k WHERE reason IS NOT NULL
"""

DAILY_QUOTES_SQL = QUOTES_SQL + r"""
, ok AS (SELECT * FROM k WHERE reason IS NULL)
SELECT symbol, day AS timestamp, count(*) AS n_quotes,
  arg_max(price, (fetched_at, response_id)) AS price,
  arg_max(volume, (fetched_at, response_id)) AS volume,
  max(fetched_at) AS last_fetched_at
FROM ok GROUP BY symbol, day
"""

NEWS_COVERAGE_GAPS_SQL = """
WITH r AS (
  SELECT symbol, CASE WHEN regexp_full_match(time_from, '[0-9]{8}T[0-9]{4}') THEN try_strptime(time_from, '%Y%m%dT%H%M') END AS f,
    CASE WHEN regexp_full_match(time_to, '[0-9]{8}T[0-9]{4}') THEN try_strptime(time_to, '%Y%m%dT%H%M') END AS t,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN coalesce(json_type(body::JSON, '$.feed') = 'ARRAY', false)
         ELSE false END AS covers
  FROM feed_responses
), ok AS (
  SELECT * FROM r WHERE f < t
), moments AS (
  SELECT symbol, f AS m FROM ok UNION SELECT symbol, t FROM ok
), pieces AS (
  SELECT symbol, m AS f, lead(m) OVER (PARTITION BY symbol ORDER BY m) AS t FROM moments
), bare AS (
  SELECT * FROM pieces p WHERE t IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ok WHERE covers AND ok.symbol = p.symbol AND ok.f < p.t AND ok.t > p.f)
), runs AS (
  SELECT *, sum(new) OVER (PARTITION BY symbol ORDER BY f) AS run FROM (
    SELECT *, CASE WHEN lag(t) OVER (PARTITION BY symbol ORDER BY f) = f THEN 0 ELSE 1 END AS new FROM bare)
), gaps AS (
  SELECT symbol, min(f) AS gap_start, max(t) AS gap_end FROM runs GROUP BY symbol, run
)
SELECT g.symbol, g.gap_start, g.gap_end,
  (SELECT count(*) FROM ok WHERE NOT covers AND ok.symbol = g.symbol AND ok.f < g.gap_end AND ok.t > g.gap_start) AS n_failed
FROM gaps g
"""
