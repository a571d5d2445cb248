"""One-off batch loads into existing tables: bars, news and quotes, with rejects kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import feed, quotes
from ..operators.bars import ohlcv_bars
from ..operators.enrich import enrich_sentiment
from ..operators.klines import classify_klines, rejects_from, ticks_from
from ..operators.news import news_rejects, news_rows
from ..session import run_folder
from ..sources.sinks import append_bars, append_news, append_quotes, check_table, read_stored, stored
from ..sources.tables import read_table


def backfill_bars(spark: SparkSession, base_dir: str, bars_table: str, rejects_path: str,
                  run_dir: str) -> DataFrame:
    """Append the bars of all landed kline messages to an existing bars table.

    The run's bars are first written to ``run_dir`` (a fresh folder on shared
    storage), then appended from there, so the returned rows are exactly the
    appended ones and the parse runs once. Rejects go to ``rejects_path``.
    """
    check_table(spark, bars_table, schemas.BARS)
    classified = stored(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)),
                        run_folder(spark, "backfill-bars"))
    appended = stored(ohlcv_bars(ticks_from(classified), "5 minutes", 8), run_dir)
    rejects_from(classified).write.mode("append").parquet(rejects_path)
    append_bars(appended, bars_table)
    return appended


def backfill_news(spark: SparkSession, base_dir: str, news_table: str, rejects_path: str,
                  run_dir: str, make_scorer: Callable, batch_size: int = 10) -> DataFrame:
    """Append scored rows of all landed news messages to an existing news table."""
    check_table(spark, news_table, schemas.NEWS)
    messages = read_table(spark, base_dir, "news_messages", cpu_bound=True)
    rows = enrich_sentiment(news_rows(messages), make_scorer, "description", batch_size)
    rows.write.mode("errorifexists").parquet(run_dir)
    news_rejects(messages).write.mode("append").parquet(rejects_path)
    appended = spark.read.parquet(run_dir)
    append_news(appended, news_table)
    return appended


def load_quotes(spark: SparkSession, base_dir: str, quotes_table: str, rejects_path: str) -> DataFrame:
    """Parse archived quote responses once, append the quotes to an existing quotes
    table and the rejects (with reasons) to ``rejects_path``. Returns the
    parsed quotes."""
    check_table(spark, quotes_table, schemas.QUOTE)
    responses = read_table(spark, base_dir, "quote_responses", cpu_bound=True)
    classified = stored(quotes.classify_quotes(responses), run_folder(spark, "load-quotes"))
    parsed = quotes.quotes_from(classified)
    append_quotes(parsed, quotes_table)
    quotes.rejects_from(classified).write.mode("append").parquet(rejects_path)
    return parsed


def load_feed_news(spark: SparkSession, base_dir: str, news_table: str, rejects_path: str,
                   run_dir: str, make_scorer: Callable | None = None, batch_size: int = 10) -> DataFrame:
    """Archived provider responses straight into an existing news table,
    optionally scored; unusable responses and articles (``bad_json``,
    ``missing_title``, ``missing_url``, ``bad_time``) go to ``rejects_path``.
    Returns the appended rows."""
    check_table(spark, news_table, schemas.NEWS)
    responses = read_table(spark, base_dir, "feed_responses", cpu_bound=True)
    rows, time_rejects = feed.feed_news_rows(responses)
    if make_scorer is not None:
        rows = enrich_sentiment(rows, make_scorer, "description", batch_size)
    rows.write.mode("errorifexists").parquet(run_dir)
    feed.feed_rejects(responses).unionByName(time_rejects).write.mode("append").parquet(rejects_path)
    appended = spark.read.parquet(run_dir)
    append_news(appended, news_table)
    return appended


def append_history(ticks: DataFrame, bars_table: str, run_dir: str) -> None:
    """Append the bars of ``ticks`` to an existing bars table, except those it already holds.

    Before a stream starts this loads its history; after the stream has ended, the windows
    that it left open.
    """
    known = read_stored(ticks.sparkSession, bars_table, schemas.BARS).select("symbol", "window_start")
    append_bars(stored(ohlcv_bars(ticks, "5 minutes", 8).join(known, ["symbol", "window_start"], "left_anti"), run_dir), bars_table)
