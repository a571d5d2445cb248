"""Jobs that keep stored tables in order: daily candles, the ticker index, and the layout by day.

The candle table and the index take each load of new rows once, under the load's name, and
never read earlier input again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import candles
from ..operators.feed import ticker_entries
from ..plans.news_views import filter_news
from ..plans.prices import bars_lookback
from ..session import run_folder
from ..sources.sinks import append_once
from ..sources.tables import read_table, table_path, write_by_day
from .views import recent_rows

#: The stored tables of the dashboard's pages, and the time that orders each.
PAGE_TABLES = {"price_bars": "window_start", "news_articles": "published_at"}

INDEX = "ticker string, url string, published_at timestamp, relevance double, n_responses long"


def update_daily_candles(new_bars: DataFrame, table: str, load: str) -> None:
    """Add the bars of one load to the candle table. The same ``load`` again changes nothing."""
    append_once(candles.partial_days(new_bars), table, load, partition_by="day")


def read_daily_candles(spark: SparkSession, table: str) -> DataFrame:
    """One candle per symbol and day, from the bars of all loads so far."""
    return candles.daily_candles(spark.read.schema(candles.CANDLES).parquet(table))


def extend_ticker_index(new_responses: DataFrame, table: str, load: str) -> None:
    """Add the articles of one load of provider responses to the index. The same ``load`` again changes nothing.

    Files are sorted by ticker, so a look-up skips those without its tickers.
    """
    entries = ticker_entries(new_responses).repartitionByRange("ticker", "published_at").sortWithinPartitions("ticker", "published_at")
    append_once(entries, table, load)


def read_ticker_entries(spark: SparkSession, table: str) -> DataFrame:
    """The index's entries, for ``ticker_index`` and ``watchlist_from_index``."""
    return spark.read.schema(INDEX).parquet(table)


def tables_by_day(spark: SparkSession, base_dir: str, out_dir: str | None = None, hours: int = 24) -> DataFrame:
    """Write the stored bars and news anew with a folder for each day: ``table_name, day, n_rows, n_recent``.

    ``out_dir`` (by default a new folder of the run) then serves as ``base_dir`` for the page
    views, which read recent days only. ``n_recent`` counts what the ``hours`` view returns of a day.
    """
    out, counts = out_dir or run_folder(spark, "by-day"), []
    for name, column in PAGE_TABLES.items():
        write_by_day(read_table(spark, base_dir, name), table_path(out, name), column)
        recent, ref = recent_rows(spark, out, name, column, hours=hours)
        view = bars_lookback(recent, ref, hours) if name == "price_bars" else filter_news(recent, ref, hours)
        day = utc_date(F.col(column)).alias("day")
        both = read_table(spark, out, name).select(day, F.lit(0).alias("recent")).unionByName(view.select(day, F.lit(1).alias("recent")))
        counts.append(both.groupBy(F.lit(name).alias("table_name"), "day").agg(
            F.count_if(F.col("recent") == 0).alias("n_rows"), F.count_if(F.col("recent") == 1).alias("n_recent")))
    return counts[0].unionByName(counts[1])


# DuckDB statement of the same result ---------------------------------------

TABLES_BY_DAY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, {column}::DATE AS day, count(*) AS n_rows,
  count(*) FILTER ({column} >= (SELECT max({column}) FROM {name}) - INTERVAL 24 HOUR) AS n_recent
FROM {name} GROUP BY ALL""" for name, column in PAGE_TABLES.items())
