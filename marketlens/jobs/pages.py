"""Scheduled jobs that compute the views of whole pages and store them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import news_views as nv
from ..plans import prices as pv
from ..plans.news_and_quotes import first_fetched
from ..plans.timeframe import as_of_column
from ..session import run_folder
from ..sources.sinks import stored
from ..sources.tables import read_table
from .studies import FIRST_FETCHED_CTE
from .views import recent_rows

MODEL, PROVIDER = "finbert_sentiment", "alphavantage_sentiment"


def _label_views(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "news_summary": nv.news_summary(rows),
        "sentiment_distribution_model": nv.sentiment_distribution(rows, MODEL),
        "sentiment_distribution_provider": nv.sentiment_distribution(rows, PROVIDER),
        "sentiment_by_symbol_model": nv.sentiment_by_symbol(rows, MODEL),
        "sentiment_by_symbol_provider": nv.sentiment_by_symbol(rows, PROVIDER),
    }


def refresh_dashboard(spark: SparkSession, base_dir: str, hours: int = 24, n: int = 20) -> DataFrame:
    """Compute every view of the price and the news page: ``page, view, n_rows``.

    Each run writes new folders, and the catalog's views ``<page>_<view>`` are then pointed at
    them, so readers never see a half-written table and only the last run's rows. Both pages
    end at their newest stored time. The rows that a page's views share are computed once.
    """
    out = run_folder(spark, "dashboard")
    bars, bars_end = recent_rows(spark, base_dir, "price_bars", "window_start", hours=hours)
    news, news_end = recent_rows(spark, base_dir, "news_articles", "published_at", hours=hours)
    rollup = stored(pv.rollup(pv.bars_lookback(bars, bars_end, hours)), f"{out}/rollup")
    recent = stored(nv.filter_news(news, news_end, hours), f"{out}/recent")
    newest = nv.top_articles(recent, "newest", n)
    pages = {
        "prices": {
            "list_price_symbols": pv.list_price_symbols(rollup),
            "price_metric_cards": pv.price_metric_cards(pv.latest_price_change(rollup), []),
            "price_series": pv.price_series(rollup),
            "series_ranges": pv.series_ranges(rollup),
        },
        "news": _label_views(recent) | {
            "list_news_symbols": nv.list_news_symbols(recent),
            "sentiment_timeline_model": nv.sentiment_timeline(recent, MODEL, "finbert_score"),
            "sentiment_timeline_provider": nv.sentiment_timeline(recent, PROVIDER, "alphavantage_sentiment_score"),
            "top_articles_newest": newest,
            "top_articles_highest": nv.top_articles(recent, "highest", n),
            "top_articles_lowest": nv.top_articles(recent, "lowest", n),
            "article_cards": nv.article_cards(newest),
        },
    }
    counts = None
    for page, views in pages.items():
        for name, rows in views.items():
            path = f"{out}/{page}/{name}"
            table = stored(rows, path)
            spark.sql(f"CREATE OR REPLACE VIEW {page}_{name} AS SELECT * FROM parquet.`{path}`")
            count = table.agg(F.lit(page).alias("page"), F.lit(name).alias("view"), F.count("*").alias("n_rows"))
            counts = count if counts is None else counts.unionByName(count)
    return counts


def news_dedup_view(spark: SparkSession, base_dir: str, hours: int = 24, out_dir: str | None = None) -> DataFrame:
    """Stored news with every article once per symbol, as first fetched.

    ``out_dir`` (by default a new folder of the run) gets these ``rows`` and, computed from
    the last ``hours`` of them, the summary and the label counts of the news page.
    """
    out = out_dir or run_folder(spark, "news-dedup")
    rows = stored(first_fetched(read_table(spark, base_dir, "news_articles"), read_table(spark, base_dir, "news_fetches")),
                  f"{out}/rows")
    recent = nv.filter_news(rows, as_of_column("latest", rows, "published_at"), hours)
    for name, view in _label_views(recent).items():
        view.write.parquet(f"{out}/{name}")
    return rows


# DuckDB statement of the same result ---------------------------------------

NEWS_DEDUP_VIEW_SQL = FIRST_FETCHED_CTE + "SELECT * FROM kept"
