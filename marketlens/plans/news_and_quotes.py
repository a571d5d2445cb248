"""Stored news beside the quotes of the same tickers.

``daily`` is the table of last quotes per symbol and trading day
(:func:`marketlens.operators.quotes.daily_quotes`). Stored publication times carry a
wall-clock shift, which is taken off before they are compared with quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators.asof import nearest_prices
from ..operators.bars import shift_hours


def first_fetched(news: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every article once per symbol, as it was first fetched.

    Rows equal in ``news_id`` are copies. Of the rows that share symbol and url the one
    fetched first stays; equal times go to the smallest id, and rows without a fetch time
    (``fetches``: news_id, fetched_at) come last. Rows without a url all stay. Each
    partition keeps only its own first row of an article before the shuffle.
    """
    times = fetches.groupBy("news_id").agg(F.min("fetched_at").alias("_fetched"))
    url = F.when(F.col("url") != "", F.col("url"))
    order = Window.partitionBy("symbol", url, F.when(url.isNull(), F.col("news_id"))) \
        .orderBy(F.col("_fetched").asc_nulls_last(), "news_id")
    return (news.join(times, "news_id", "left").withColumn("_nth", F.row_number().over(order))
            .where(F.col("_nth") == 1).select(*news.columns))


def news_after_quote_move(news: DataFrame, daily: DataFrame, threshold: float = 2.0, shift: int = 8) -> DataFrame:
    """Articles published after a day whose quote changed by more than ``threshold``
    percent, and before the next day's quote.

    An article belongs to the day whose last quote was fetched latest before it (ties: the
    later day). Each day's span is spread over its calendar dates, so the join is on equal
    symbol and date; the last span of a symbol has no end and is joined by symbol alone.
    """
    by_day = Window.partitionBy("symbol").orderBy("timestamp")
    by_fetch = Window.partitionBy("symbol").orderBy("last_fetched_at", "timestamp")
    before = F.lag("price").over(by_day)
    days = daily.select("symbol", "timestamp", "price", F.col("last_fetched_at").alias("_from"),
                        F.when(before != 0, F.try_divide(100 * (F.col("price") - before), before)).alias("change_pct"),
                        F.lead("last_fetched_at").over(by_fetch).alias("_to"))
    days = days.where(F.abs("change_pct") > threshold)
    articles = (news.where(F.col("published_at").isNotNull()).dropDuplicates(["news_id"])
                .withColumn("_at", shift_hours(F.col("published_at"), -shift)).withColumn("_date", utc_date(F.col("_at"))))
    dates = F.explode(F.sequence(utc_date(F.col("_from")), utc_date(F.col("_to"))))
    closed = articles.join(days.where("_to > _from").withColumn("_date", dates), ["symbol", "_date"]) \
        .where("_at > _from and _at <= _to")
    latest = articles.join(days.where("_to is null"), "symbol").where("_at > _from")
    return closed.unionByName(latest).select("symbol", "timestamp", "price", "change_pct", "news_id", "published_at",
                                             "title", "url", "alphavantage_sentiment_score")


def sentiment_backtest(articles: DataFrame, daily: DataFrame, shift: int = 8) -> DataFrame:
    """How quotes moved by the next trading day, per source and label of the news:
    ``source, label, n_articles, avg_move, pct_up``.

    The move runs from the last trading day on or before the article's date to the first one
    after it. Articles are counted per symbol, date and label before the join with prices.
    """
    by_day = Window.partitionBy("symbol").orderBy("timestamp")
    moves = daily.select("symbol", "timestamp", F.col("price").alias("base"), F.lead("timestamp").over(by_day).alias("until"),
                         F.lead("price").over(by_day).alias("next")).where("until is not null and base != 0")
    moves = moves.select("symbol", (100 * (F.col("next") - F.col("base")) / F.col("base")).alias("move"),
                         F.explode(F.sequence("timestamp", F.date_sub("until", 1))).alias("date"))
    labels = F.inline(F.array(*[F.struct(F.lit(source).alias("source"), F.col(column).alias("label")) for source, column in
                                (("model", "finbert_sentiment"), ("provider", "alphavantage_sentiment"))]))
    counts = (articles.where(F.col("published_at").isNotNull())
              .select("symbol", utc_date(shift_hours(F.col("published_at"), -shift)).alias("date"), labels)
              .where(F.col("label").isNotNull()).groupBy("symbol", "date", "source", "label").agg(F.count("*").alias("n")))
    n = F.sum("n")
    return counts.join(moves, ["symbol", "date"]).groupBy("source", "label").agg(
        n.alias("n_articles"), (F.sum(F.col("n") * F.col("move")) / n).alias("avg_move"),
        (100 * F.sum(F.when(F.col("move") > 0, F.col("n")).otherwise(0)) / n).alias("pct_up"))


def news_price_reaction(news: DataFrame, bars: DataFrame, hours: int = 1) -> DataFrame:
    """How the ticker's price moved in the ``hours`` after each article: ``news_id, symbol,
    published_at, base_price, later_price, move_pct``.

    The base is the latest price known at publication, the later price the earliest that is known
    when the hours are over, so news from outside trading hours meets the next trading day.
    Articles that lack either are left out, and copies of an article count once.
    """
    points = (bars.groupBy("symbol", "window_start").agg(F.avg("close_price").alias("price")).where(F.col("price").isNotNull())
              .select("symbol", (F.col("window_start") + F.expr("interval 5 minutes")).alias("at"), "price"))
    articles = news.where(F.col("published_at").isNotNull()).groupBy("news_id").agg(
        F.first("symbol").alias("symbol"), F.first("published_at").alias("published_at"))
    probes = articles.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("later"))
    wait = F.when(F.col("later"), F.make_dt_interval(F.lit(0), F.lit(int(hours)))).otherwise(F.make_dt_interval())
    found = nearest_prices(probes.withColumn("at", F.col("published_at") + wait), points)
    both = found.groupBy("news_id", "symbol", "published_at").agg(
        F.max(F.when(~F.col("later"), F.col("price"))).alias("base_price"),
        F.max(F.when(F.col("later"), F.col("price"))).alias("later_price"))
    move = F.try_divide(100 * (F.col("later_price") - F.col("base_price")), F.col("base_price"))
    return both.where(F.col("base_price").isNotNull() & F.col("later_price").isNotNull()).withColumn("move_pct", move)
