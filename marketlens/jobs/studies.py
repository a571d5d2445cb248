"""Studies over the whole stored history: price indicators, and news beside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quotes import daily_quotes as _daily_quotes
from ..plans import news_and_quotes as nq
from ..plans.prices import price_indicators as _indicators
from ..plans.prices import symbol_comparison as _comparison
from ..sources.tables import read_table
from .ingest import DAILY_QUOTES_SQL


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return _daily_quotes(read_table(spark, base_dir, "quote_responses", cpu_bound=True))


def price_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving average, price bands and relative strength at every stored window."""
    return _indicators(read_table(spark, base_dir, "price_bars"))


def news_after_quote_move(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Articles that followed a trading day with a large quote change."""
    return nq.news_after_quote_move(read_table(spark, base_dir, "news_articles"), _daily(spark, base_dir), threshold)


def sentiment_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How quotes moved by the next trading day, per label of the news. Refetched articles count once."""
    articles = nq.first_fetched(read_table(spark, base_dir, "news_articles"), read_table(spark, base_dir, "news_fetches"))
    return nq.sentiment_backtest(articles, _daily(spark, base_dir))


def news_price_reaction(spark: SparkSession, base_dir: str, hours: int = 1) -> DataFrame:
    """How the ticker's price moved in the hours after each stored article."""
    return nq.news_price_reaction(read_table(spark, base_dir, "news_articles"), read_table(spark, base_dir, "stock_bars"), hours)


def symbol_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return, volatility, deepest fall and market correlation of every symbol."""
    return _comparison(read_table(spark, base_dir, "price_bars"))


# DuckDB statements of the same results ------------------------------------

PRICE_INDICATORS_SQL = """
WITH p AS (
  SELECT symbol, window_start, avg(close_price) AS price FROM price_bars GROUP BY ALL HAVING avg(close_price) IS NOT NULL
), c AS (
  SELECT *, row_number() OVER w AS n, price - lag(price) OVER w AS d FROM p WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
), m AS (
  SELECT *, avg(price) OVER a AS mean, stddev_pop(price) OVER a AS sd,
    sum(greatest(d, 0)) OVER b AS up, sum(greatest(-d, 0)) OVER b AS down
  FROM c WINDOW a AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING),
                b AS (PARTITION BY symbol ORDER BY window_start ROWS 13 PRECEDING)
)
SELECT symbol, window_start, price, CASE WHEN n >= 20 THEN mean END AS sma_20,
  CASE WHEN n >= 20 THEN mean + 2 * sd END AS upper_band, CASE WHEN n >= 20 THEN mean - 2 * sd END AS lower_band,
  CASE WHEN n > 14 THEN CASE WHEN up + down = 0 THEN 50.0 ELSE 100 * up / (up + down) END END AS rsi_14
FROM m
"""

NEWS_AFTER_QUOTE_MOVE_SQL = "WITH daily AS (" + DAILY_QUOTES_SQL + """
), days AS (
  SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS prev FROM daily
), a AS (
  SELECT DISTINCT ON (news_id) * FROM news_articles WHERE published_at IS NOT NULL
), j AS (
  SELECT a.*, d.timestamp, d.price, 100 * (d.price - d.prev) / nullif(d.prev, 0) AS change_pct,
    row_number() OVER (PARTITION BY a.news_id ORDER BY d.last_fetched_at DESC, d.timestamp DESC) AS n
  FROM a JOIN days d ON a.symbol = d.symbol AND d.last_fetched_at < a.published_at - INTERVAL 8 HOUR
)
SELECT symbol, timestamp, price, change_pct, news_id, published_at, title, url, alphavantage_sentiment_score
FROM j WHERE n = 1 AND abs(change_pct) > 2
"""

#: Every article once per symbol, as first fetched, as a common table ``kept``.
FIRST_FETCHED_CTE = """
WITH fetched AS (
  SELECT news_id, min(fetched_at) AS f FROM news_fetches GROUP BY ALL
), once AS (
  SELECT DISTINCT ON (news_id) * FROM news_articles
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY f NULLS LAST, news_id) AS n FROM once LEFT JOIN fetched USING (news_id)
), kept AS (
  SELECT * EXCLUDE (f, n) FROM ordered WHERE n = 1 OR url IS NULL OR url = ''
)
"""

SENTIMENT_BACKTEST_SQL = FIRST_FETCHED_CTE + ", daily AS (" + DAILY_QUOTES_SQL + """
), a AS (
  SELECT symbol, (timezone('UTC', published_at) - INTERVAL 8 HOUR)::DATE AS day, finbert_sentiment AS m, alphavantage_sentiment AS p
  FROM kept WHERE published_at IS NOT NULL
), priced AS (
  SELECT *, (SELECT arg_max(price, timestamp) FROM daily d WHERE d.symbol = a.symbol AND d.timestamp <= a.day) AS base,
    (SELECT arg_min(price, timestamp) FROM daily d WHERE d.symbol = a.symbol AND d.timestamp > a.day) AS next FROM a
), labelled AS (
  SELECT 'model' AS source, m AS label, base, next FROM priced UNION ALL SELECT 'provider', p, base, next FROM priced
)
SELECT source, label, count(*) AS n_articles, avg(100 * (next - base) / base) AS avg_move,
  100.0 * count(*) FILTER (next > base) / count(*) AS pct_up
FROM labelled WHERE label IS NOT NULL AND base <> 0 AND next IS NOT NULL GROUP BY ALL
"""

NEWS_PRICE_REACTION_SQL = """
WITH p AS (
  SELECT symbol, window_start + INTERVAL 5 MINUTE AS at, avg(close_price) AS price FROM stock_bars GROUP BY ALL HAVING price IS NOT NULL
), a AS (
  SELECT DISTINCT news_id, symbol, published_at FROM news_articles WHERE published_at IS NOT NULL
), b AS (
  SELECT a.*, p.price AS base_price FROM a ASOF JOIN p ON a.symbol = p.symbol AND a.published_at >= p.at
)
SELECT b.*, p.price AS later_price, CASE WHEN base_price <> 0 THEN 100 * (p.price - base_price) / base_price END AS move_pct
FROM b ASOF JOIN p ON b.symbol = p.symbol AND b.published_at + INTERVAL 1 HOUR <= p.at
"""

SYMBOL_COMPARISON_SQL = """
WITH p AS (
  SELECT symbol, window_start AS t, avg(close_price) AS price FROM price_bars GROUP BY ALL HAVING price > 0
), c AS (
  SELECT p.*, 100 * (p.price - q.price) / q.price AS change
  FROM p LEFT JOIN p q ON p.symbol = q.symbol AND q.t = p.t - INTERVAL 5 MINUTE
), m AS (
  SELECT t, avg(change) AS market FROM c GROUP BY t
), f AS (
  SELECT c.*, CASE WHEN change IS NOT NULL THEN market END AS market,
    max(price) OVER (PARTITION BY symbol ORDER BY t) AS peak FROM c JOIN m USING (t)
)
SELECT symbol, count(*) AS n_points, 100 * (arg_max(price, t) - arg_min(price, t)) / arg_min(price, t) AS return_pct,
  stddev_pop(change) AS volatility, max(100 * (peak - price) / peak) AS max_fall_pct,
  CASE WHEN min(change) < max(change) AND min(market) < max(market) THEN corr(change, market) END AS market_correlation
FROM f GROUP BY symbol
"""
