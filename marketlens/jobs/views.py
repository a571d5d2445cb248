"""Jobs for the price and news pages' views over the stored tables.

Defaults: ``as_of="latest"`` (the newest stored time of the table, i.e. the
archive's own clock; pass a timestamp or ``None`` for the current time),
``hours=24``, no symbol filter, ``n=20`` articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..functions.time import utc_date
from ..operators.quotes import daily_quotes as _daily_quotes
from ..plans import news_views as nv
from ..plans import prices as pv
from ..plans.timeframe import as_of_column, cutoff
from ..sources.tables import newest_day, read_table
from . import ingest as _ingest


def recent_rows(spark: SparkSession, base_dir: str, name: str, column: str, as_of="latest", hours: int = 24) -> tuple[DataFrame, Column]:
    """A stored table that holds at least the last ``hours`` before ``as_of``, and that time.

    Of tables laid out by day, only the days in question are read.
    """
    newest = newest_day(spark, base_dir, name) if as_of == "latest" else None
    ref = as_of_column(as_of, read_table(spark, base_dir, name, since=newest), column)
    return read_table(spark, base_dir, name, since=utc_date(cutoff(ref, hours))), ref


def _bars(spark, base_dir, as_of, hours):
    return recent_rows(spark, base_dir, "price_bars", "window_start", as_of, hours)


def _rollup(spark, base_dir, as_of, hours, unit="minute"):
    bars, ref = _bars(spark, base_dir, as_of, hours)
    return pv.rollup(pv.bars_lookback(bars, ref, hours), unit)


def bars_lookback(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Stored bars of the last ``hours``."""
    bars, ref = _bars(spark, base_dir, as_of, hours)
    return pv.bars_lookback(bars, ref, hours)


def minute_rollup(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Per symbol and minute rollup of recent stored bars, by time."""
    bars, ref = _bars(spark, base_dir, as_of, hours)
    return pv.minute_rollup(bars, ref, "minute", hours)


def hourly_rollup(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """The same rollup per hour (the ``minute`` column holds the hour)."""
    bars, ref = _bars(spark, base_dir, as_of, hours)
    return pv.minute_rollup(bars, ref, "hour", hours)


def list_price_symbols(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Symbols of the price page in first-seen order, first two marked default."""
    return pv.list_price_symbols(_rollup(spark, base_dir, as_of, hours))


def price_series(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                 symbols=None) -> DataFrame:
    """Rollup series of the selected symbols (all by default) with candle direction."""
    return pv.price_series(_rollup(spark, base_dir, as_of, hours), symbols)


def series_ranges(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Per symbol price and volume spans and padded axis ranges."""
    return pv.series_ranges(_rollup(spark, base_dir, as_of, hours))


def latest_price_change(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Per symbol latest rolled-up price and change from the row before."""
    return pv.latest_price_change(_rollup(spark, base_dir, as_of, hours))


def price_metric_cards(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                       symbols=None) -> DataFrame:
    """Formatted price and percent change of the selected symbols; with no
    selection, of the page's two default symbols."""
    roll = _rollup(spark, base_dir, as_of, hours)
    changes = pv.latest_price_change(roll)
    if symbols:
        return pv.price_metric_cards(changes, symbols)
    defaults = pv.default_symbols(roll)
    return pv.price_metric_cards(changes.join(defaults, "symbol", "left_semi"), [])


def bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing five-minute windows per symbol over all stored bars."""
    return pv.bar_gaps(read_table(spark, base_dir, "price_bars"))


def bar_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars whose symbol and window occur more than once."""
    return pv.bar_conflicts(read_table(spark, base_dir, "price_bars"))


# News page ----------------------------------------------------------------

def _news(spark, base_dir, as_of, hours):
    return recent_rows(spark, base_dir, "news_articles", "published_at", as_of, hours)


def _filtered(spark, base_dir, as_of, hours, symbols):
    news, ref = _news(spark, base_dir, as_of, hours)
    return nv.filter_news(news, ref, hours, symbols)


def recent_news(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Stored news of the last 24 hours, newest first."""
    news, ref = _news(spark, base_dir, as_of, hours)
    return nv.recent_news(news, ref, hours)


def filtered_news(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                  symbols=None) -> DataFrame:
    """Stored news narrowed by hour window and symbol selection."""
    return _filtered(spark, base_dir, as_of, hours, symbols)


def list_news_symbols(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24) -> DataFrame:
    """Symbols of the news page by newest article, first three marked default."""
    return nv.list_news_symbols(_filtered(spark, base_dir, as_of, hours, None))


def top_articles_newest(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                        symbols=None, n: int = 20) -> DataFrame:
    """First ``n`` filtered articles, newest first."""
    return nv.top_articles(_filtered(spark, base_dir, as_of, hours, symbols), "newest", n)


def top_articles_highest(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                         symbols=None, n: int = 20) -> DataFrame:
    """First ``n`` filtered articles by highest model confidence."""
    return nv.top_articles(_filtered(spark, base_dir, as_of, hours, symbols), "highest", n)


def top_articles_lowest(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                        symbols=None, n: int = 20) -> DataFrame:
    """First ``n`` filtered articles by lowest model confidence."""
    return nv.top_articles(_filtered(spark, base_dir, as_of, hours, symbols), "lowest", n)


def article_cards(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                  symbols=None, n: int = 20) -> DataFrame:
    """Display text of the newest filtered articles."""
    top = nv.top_articles(_filtered(spark, base_dir, as_of, hours, symbols), "newest", n)
    return nv.article_cards(top)


def sentiment_distribution_model(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                                 symbols=None) -> DataFrame:
    """Count and share per model label."""
    return nv.sentiment_distribution(_filtered(spark, base_dir, as_of, hours, symbols), "finbert_sentiment")


def sentiment_distribution_provider(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                                    symbols=None) -> DataFrame:
    """Count and share per provider label."""
    return nv.sentiment_distribution(_filtered(spark, base_dir, as_of, hours, symbols),
                                     "alphavantage_sentiment")


def sentiment_by_symbol_model(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                              symbols=None) -> DataFrame:
    """Zero-filled symbol by model label counts."""
    return nv.sentiment_by_symbol(_filtered(spark, base_dir, as_of, hours, symbols), "finbert_sentiment")


def sentiment_by_symbol_provider(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                                 symbols=None) -> DataFrame:
    """Zero-filled symbol by provider label counts."""
    return nv.sentiment_by_symbol(_filtered(spark, base_dir, as_of, hours, symbols),
                                  "alphavantage_sentiment")


def sentiment_timeline_model(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                             symbols=None) -> DataFrame:
    """One point per model-labelled article."""
    return nv.sentiment_timeline(_filtered(spark, base_dir, as_of, hours, symbols),
                                 "finbert_sentiment", "finbert_score")


def sentiment_timeline_provider(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                                symbols=None) -> DataFrame:
    """One point per provider-labelled article."""
    return nv.sentiment_timeline(_filtered(spark, base_dir, as_of, hours, symbols),
                                 "alphavantage_sentiment", "alphavantage_sentiment_score")


def news_summary(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                 symbols=None) -> DataFrame:
    """One-row overview of the filtered news."""
    return nv.news_summary(_filtered(spark, base_dir, as_of, hours, symbols))


def model_provider_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model label against provider band over all stored news."""
    return nv.model_provider_agreement(read_table(spark, base_dir, "news_articles"))


def daily_sentiment_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and stored day article and label counts."""
    return nv.daily_sentiment_by_symbol(read_table(spark, base_dir, "news_articles"))


def duplicate_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles stored more than once for a symbol and url."""
    return nv.duplicate_articles(read_table(spark, base_dir, "news_articles"))


def sentiment_vs_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quotes beside the day's stored news sentiment."""
    daily = _daily_quotes(read_table(spark, base_dir, "quote_responses"))
    return nv.sentiment_vs_quote(read_table(spark, base_dir, "news_articles"), daily)


# DuckDB statements of the same results ------------------------------------

_RECENT_BARS = """
WITH recent AS (
  SELECT * FROM price_bars
  WHERE window_start >= (SELECT max(window_start) FROM price_bars) - INTERVAL 24 HOUR
)
"""


def _rollup_sql(unit: str) -> str:
    return _RECENT_BARS + f"""
, rollup AS (
  SELECT symbol, timezone('UTC', date_trunc('{unit}', window_start AT TIME ZONE 'UTC')) AS minute,
    avg(close_price) AS avg_price, sum(total_volume) AS total_volume,
    min(min_low) AS low_price, max(max_high) AS high_price,
    first(open_price ORDER BY window_start, open_price NULLS LAST) AS open_price,
    first(close_price ORDER BY window_start DESC, close_price NULLS LAST) AS close_price
  FROM recent GROUP BY 1, 2
)
"""


BARS_LOOKBACK_SQL = _RECENT_BARS + "SELECT * FROM recent"
MINUTE_ROLLUP_SQL = _rollup_sql("minute") + "SELECT * FROM rollup ORDER BY minute, symbol"
HOURLY_ROLLUP_SQL = _rollup_sql("hour") + "SELECT * FROM rollup ORDER BY minute, symbol"

LIST_PRICE_SYMBOLS_SQL = _rollup_sql("minute") + """
SELECT symbol, min(minute) AS first_minute,
  (row_number() OVER (ORDER BY min(minute), symbol))::INTEGER AS rank,
  row_number() OVER (ORDER BY min(minute), symbol) <= 2 AS is_default
FROM rollup GROUP BY symbol
"""

PRICE_SERIES_SQL = _rollup_sql("minute") + """
SELECT *, sign(close_price - open_price)::INTEGER AS direction FROM rollup
"""

SERIES_RANGES_SQL = _rollup_sql("minute") + """
, a AS (SELECT symbol, min(avg_price) AS min_price, max(avg_price) AS max_price,
               min(total_volume) AS min_volume, max(total_volume) AS max_volume FROM rollup GROUP BY symbol)
SELECT symbol, min_price, max_price, min_price - 0.3 * (max_price - min_price) AS price_low,
  max_price + 0.3 * (max_price - min_price) AS price_high, min_volume, max_volume,
  min_volume AS volume_low, max_volume + 3 * (max_volume - min_volume) AS volume_high
FROM a
"""

_PRICE_CHANGE = """
, ranked AS (
  SELECT symbol, minute, avg_price,
    row_number() OVER (PARTITION BY symbol ORDER BY minute DESC) AS rn,
    lead(avg_price) OVER (PARTITION BY symbol ORDER BY minute DESC) AS prev_raw,
    lead(minute) OVER (PARTITION BY symbol ORDER BY minute DESC) AS prev_minute
  FROM rollup
), picked AS (
  SELECT symbol, minute, avg_price,
    CASE WHEN prev_minute IS NULL THEN avg_price ELSE prev_raw END AS prev
  FROM ranked WHERE rn = 1
), changes AS (
  SELECT symbol, minute, avg_price, avg_price - prev AS price_change,
    CASE WHEN avg_price - prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
         ELSE 100 * (avg_price - prev) / prev END AS price_change_pct
  FROM picked
)
"""

LATEST_PRICE_CHANGE_SQL = _rollup_sql("minute") + _PRICE_CHANGE + "SELECT * FROM changes"

PRICE_METRIC_CARDS_SQL = _rollup_sql("minute") + _PRICE_CHANGE + """
, defaults AS (
  SELECT symbol FROM (SELECT symbol, row_number() OVER (ORDER BY min(minute), symbol) AS r
                      FROM rollup GROUP BY symbol) WHERE r <= 2
)
SELECT symbol,
  '$' || coalesce(printf('%.2f', avg_price), 'nan') AS price_text,
  CASE WHEN price_change_pct IS NULL THEN '+nan%'
       ELSE (CASE WHEN price_change_pct < 0 THEN '-' ELSE '+' END) || printf('%.2f', abs(price_change_pct)) || '%'
  END AS change_text
FROM changes WHERE symbol IN (SELECT symbol FROM defaults)
"""

BAR_CONFLICTS_SQL = """
WITH v AS (
  SELECT symbol, window_start, window_end, open_price, close_price, avg_close, max_high, min_low,
         total_volume, count(*) AS copies
  FROM price_bars WHERE symbol IS NOT NULL AND window_start IS NOT NULL
  GROUP BY ALL
)
SELECT symbol, window_start, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
       max(total_volume) - min(total_volume) AS volume_spread
FROM v GROUP BY symbol, window_start HAVING sum(copies) > 1
"""

BAR_GAPS_SQL = """
WITH a AS (
  SELECT symbol, min(window_start) AS first_window, max(window_start) AS last_window,
         count(DISTINCT window_start) AS n_windows
  FROM price_bars WHERE symbol IS NOT NULL AND window_start IS NOT NULL GROUP BY symbol
)
SELECT symbol, first_window, last_window, n_windows,
  (floor((epoch(last_window) - epoch(first_window)) / 300) + 1)::BIGINT AS n_expected,
  (floor((epoch(last_window) - epoch(first_window)) / 300) + 1)::BIGINT - n_windows AS n_missing
FROM a
"""

_FILTERED = """
WITH filtered AS (
  SELECT * FROM news_articles
  WHERE published_at IS NOT NULL
    AND published_at >= (SELECT max(published_at) FROM news_articles) - INTERVAL 24 HOUR
)
"""

FILTERED_NEWS_SQL = _FILTERED + "SELECT * FROM filtered"
RECENT_NEWS_SQL = _FILTERED + "SELECT * FROM filtered ORDER BY published_at DESC"

LIST_NEWS_SYMBOLS_SQL = _FILTERED + """
SELECT symbol, max(published_at) AS latest,
  (row_number() OVER (ORDER BY max(published_at) DESC, symbol))::INTEGER AS rank,
  row_number() OVER (ORDER BY max(published_at) DESC, symbol) <= 3 AS is_default
FROM filtered GROUP BY symbol
"""


def _top_sql(order: str) -> str:
    return _FILTERED + f"""
SELECT *, (row_number() OVER (ORDER BY {order}, news_id))::INTEGER AS rank
FROM filtered ORDER BY {order}, news_id LIMIT 20
"""


TOP_ARTICLES_NEWEST_SQL = _top_sql("published_at DESC NULLS LAST")
TOP_ARTICLES_HIGHEST_SQL = _top_sql("finbert_score DESC NULLS LAST")
TOP_ARTICLES_LOWEST_SQL = _top_sql("finbert_score ASC NULLS LAST")

_DISPLAY = ("array_to_string(list_transform(string_split(lower({c}), '-'), "
            "lambda x: upper(x[1:1]) || x[2:]), '-')")

ARTICLE_CARDS_SQL = _FILTERED + f"""
, top AS (
  SELECT *, (row_number() OVER (ORDER BY published_at DESC NULLS LAST, news_id))::INTEGER AS rank
  FROM filtered ORDER BY published_at DESC NULLS LAST, news_id LIMIT 20
)
SELECT news_id, rank,
  CASE WHEN length(title) > 80 THEN substring(title, 1, 80) || '...' ELSE title END AS short_title,
  coalesce(CASE WHEN length(description) > 300 THEN substring(description, 1, 300) || '...'
                ELSE description END, 'None') AS short_description,
  coalesce({_DISPLAY.format(c='finbert_sentiment')}, 'None') AS model_label,
  coalesce(printf('%.3f', finbert_score), 'nan') AS model_score_text,
  coalesce({_DISPLAY.format(c='alphavantage_sentiment')}, 'None') AS provider_label,
  coalesce(printf('%.3f', alphavantage_sentiment_score), 'nan') AS provider_score_text,
  strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS published_text
FROM top
"""


def _distribution_sql(col: str) -> str:
    return _FILTERED + f"""
, kept AS (SELECT * FROM filtered WHERE {col} IS NOT NULL)
SELECT {col} AS label, count(*) AS n_articles,
       count(*) * 100.0 / (SELECT count(*) FROM kept) AS pct
FROM kept GROUP BY {col} ORDER BY n_articles DESC, label
"""


SENTIMENT_DISTRIBUTION_MODEL_SQL = _distribution_sql("finbert_sentiment")
SENTIMENT_DISTRIBUTION_PROVIDER_SQL = _distribution_sql("alphavantage_sentiment")


def _by_symbol_sql(col: str) -> str:
    return _FILTERED + f"""
, kept AS (SELECT * FROM filtered WHERE {col} IS NOT NULL)
, syms AS (SELECT DISTINCT symbol FROM kept), labs AS (SELECT DISTINCT {col} AS label FROM kept)
SELECT s.symbol, l.label,
  (SELECT count(*) FROM kept k WHERE k.symbol = s.symbol AND k.{col} = l.label) AS n_articles
FROM syms s, labs l
"""


SENTIMENT_BY_SYMBOL_MODEL_SQL = _by_symbol_sql("finbert_sentiment")
SENTIMENT_BY_SYMBOL_PROVIDER_SQL = _by_symbol_sql("alphavantage_sentiment")


def _timeline_sql(col: str, score: str) -> str:
    return _FILTERED + f"""
SELECT news_id, symbol, published_at, title, {_DISPLAY.format(c=col)} AS label, {score} AS score
FROM filtered WHERE {col} IS NOT NULL
"""


SENTIMENT_TIMELINE_MODEL_SQL = _timeline_sql("finbert_sentiment", "finbert_score")
SENTIMENT_TIMELINE_PROVIDER_SQL = _timeline_sql("alphavantage_sentiment", "alphavantage_sentiment_score")

NEWS_SUMMARY_SQL = _FILTERED + """
SELECT count(*) AS total_articles,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(alphavantage_sentiment_score) END AS avg_alphavantage_score,
  coalesce((SELECT alphavantage_sentiment FROM filtered WHERE alphavantage_sentiment IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS most_common_alphavantage_sentiment,
  coalesce((SELECT finbert_sentiment FROM filtered WHERE finbert_sentiment IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS most_common_finbert_sentiment,
  max(published_at) AS latest_article_time
FROM filtered
"""

MODEL_PROVIDER_AGREEMENT_SQL = """
WITH c AS (
  SELECT finbert_sentiment, alphavantage_sentiment, count(*) AS n_articles FROM news_articles
  WHERE finbert_sentiment IS NOT NULL AND alphavantage_sentiment IS NOT NULL GROUP BY 1, 2
)
SELECT *, n_articles * 100.0 / sum(n_articles) OVER (PARTITION BY alphavantage_sentiment) AS pct_of_provider
FROM c
"""

DAILY_SENTIMENT_BY_SYMBOL_SQL = """
SELECT symbol, (published_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_articles,
  avg(alphavantage_sentiment_score) AS avg_provider_score,
  count(*) FILTER (WHERE finbert_sentiment = 'positive') AS n_positive,
  count(*) FILTER (WHERE finbert_sentiment = 'negative') AS n_negative,
  count(*) FILTER (WHERE finbert_sentiment = 'neutral') AS n_neutral,
  count(*) FILTER (WHERE finbert_sentiment IS NULL) AS n_unscored
FROM news_articles WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_ARTICLES_SQL = """
WITH v AS (
  SELECT *, count(*) AS copies FROM news_articles WHERE url IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, url, sum(copies)::BIGINT AS n_rows, count(DISTINCT news_id) AS n_ids,
  (sum(copies) - count(*))::BIGINT AS n_exact,
  max(alphavantage_sentiment_score) - min(alphavantage_sentiment_score) AS score_spread
FROM v GROUP BY symbol, url HAVING sum(copies) > 1
"""

SENTIMENT_VS_QUOTE_SQL = _ingest.DAILY_QUOTES_SQL.replace(
    "SELECT symbol, day AS timestamp, count(*) AS n_quotes,",
    ", daily AS (SELECT symbol, day AS timestamp, count(*) AS n_quotes,") .replace(
    "FROM ok GROUP BY symbol, day", "FROM ok GROUP BY symbol, day)") + """
, dq AS (
  SELECT symbol, timestamp, price,
         lag(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS prev_price FROM daily
), dn AS (
  SELECT symbol, ((published_at AT TIME ZONE 'UTC') - INTERVAL 8 HOUR)::DATE AS timestamp,
         count(*) AS n_articles, avg(alphavantage_sentiment_score) AS avg_score
  FROM news_articles WHERE published_at IS NOT NULL GROUP BY 1, 2
)
SELECT dq.symbol, dq.timestamp, dq.price, dq.prev_price,
  CASE WHEN dq.prev_price IS NULL OR dq.prev_price = 0 THEN NULL
       ELSE 100 * (dq.price - dq.prev_price) / dq.prev_price END AS change_pct,
  coalesce(dn.n_articles, 0) AS n_articles, dn.avg_score
FROM dq LEFT JOIN dn ON dq.symbol = dn.symbol AND dq.timestamp = dn.timestamp
"""
