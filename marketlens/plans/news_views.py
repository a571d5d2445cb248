"""News views over the stored news table.

The page's views work on the same filtered rows: a non-null ``published_at``
at or after ``as_of - hours`` (stored times, already shifted) and, when a
symbol list is given, a symbol in it. Repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import display_case, fixed_decimals, preview
from ..functions.time import format_utc, utc_date
from ..operators.ranking import with_global_position
from ..schemas import NEWS_COLUMNS
from .timeframe import cutoff

#: Sort modes of the article list: column and direction.
SORT_MODES = {
    "newest": ("published_at", "desc"),
    "highest": ("finbert_score", "desc"),
    "lowest": ("finbert_score", "asc"),
}


def filter_news(news: DataFrame, as_of: Column, hours: int = 24,
                symbols: list[str] | None = None) -> DataFrame:
    """The page's filter: recent rows, optionally of the listed symbols."""
    out = news.where(F.col("published_at").isNotNull() & (F.col("published_at") >= cutoff(as_of, hours)))
    if symbols:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


def recent_news(news: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """All columns of recent news, newest first."""
    return filter_news(news, as_of, hours).orderBy(F.col("published_at").desc())


def list_news_symbols(recent: DataFrame, defaults: int = 3) -> DataFrame:
    """Distinct symbols by newest article: ``symbol, latest, rank, is_default``."""
    latest = recent.groupBy("symbol").agg(F.max("published_at").alias("latest"))
    ranked = with_global_position(latest, [F.col("latest").desc(), F.col("symbol").asc()])
    return ranked.select("symbol", "latest", "rank", (F.col("rank") <= defaults).alias("is_default"))


def top_articles(filtered: DataFrame, mode: str = "newest", n: int = 20) -> DataFrame:
    """First ``n`` articles in the list's sort mode, nulls last, ties by
    ``news_id``; ``rank`` 1 to n. A distributed top-k: each partition keeps its
    best ``n`` before the final merge."""
    column, direction = SORT_MODES[mode]
    key = F.col(column).desc_nulls_last() if direction == "desc" else F.col(column).asc_nulls_last()
    order = [key, F.col("news_id").asc()]
    top = filtered.orderBy(*order).limit(int(n))
    # At most n rows remain, so one ordered window over them is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def article_cards(top: DataFrame) -> DataFrame:
    """Display text of ranked articles: shortened title (80) and description
    (300), labels in display case, three-decimal scores and the time."""
    def label(c):
        return F.coalesce(display_case(F.lower(F.col(c))), F.lit("None"))
    return top.select(
        "news_id", "rank",
        preview("title", 80).alias("short_title"),
        F.coalesce(preview("description", 300), F.lit("None")).alias("short_description"),
        label("finbert_sentiment").alias("model_label"),
        fixed_decimals("finbert_score", 3).alias("model_score_text"),
        label("alphavantage_sentiment").alias("provider_label"),
        fixed_decimals("alphavantage_sentiment_score", 3).alias("provider_score_text"),
        format_utc(F.col("published_at"), "yyyy-MM-dd HH:mm:ss").alias("published_text"))


def sentiment_distribution(filtered: DataFrame, label_col: str) -> DataFrame:
    """Count and percent share per non-null label (the empty string is a
    label), largest first, then by label."""
    kept = filtered.where(F.col(label_col).isNotNull())
    total = kept.select(F.count(F.lit(1))).scalar()
    counts = kept.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_articles"))
    return (counts.select("label", "n_articles", (F.col("n_articles") * 100.0 / total).alias("pct"))
            .orderBy(F.col("n_articles").desc(), F.col("label").asc()))


def sentiment_by_symbol(filtered: DataFrame, label_col: str) -> DataFrame:
    """Zero-filled symbol-by-label article counts in long form.

    The pairs of all symbols with all labels are the result's rows; the counts are
    taken first, so no article row is repeated. Symbols whose labels are all null
    give no rows.
    """
    kept = filtered.where(F.col(label_col).isNotNull()).select("symbol", F.col(label_col).alias("label"))
    counts = kept.groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("n"))
    pairs = kept.select("symbol").distinct().crossJoin(kept.select("label").distinct()).alias("p")
    same = F.col("p.symbol").eqNullSafe(F.col("c.symbol")) & (F.col("p.label") == F.col("c.label"))
    return pairs.join(counts.alias("c"), same, "left").select(
        "p.symbol", "p.label", F.coalesce("c.n", F.lit(0)).alias("n_articles"))


def sentiment_timeline(filtered: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """One point per labelled article: time, display-case label and score."""
    return filtered.where(F.col(label_col).isNotNull()).select(
        "news_id", "symbol", "published_at", "title",
        display_case(label_col).alias("label"), F.col(score_col).alias("score"))


def news_summary(filtered: DataFrame) -> DataFrame:
    """One row: count, mean provider score (0.0 with no rows), the most
    frequent provider and model labels (ties to the smallest, ``N/A`` when
    none) and the latest publication time. Labels are counted as groups, so no
    task holds all of them."""
    def most_common(column: str) -> Column:
        counts = filtered.where(F.col(column).isNotNull()).groupBy(column).agg((-F.count("*")).alias("n"))
        return F.coalesce(counts.agg(F.min(F.struct("n", column)).getField(column)).scalar(), F.lit("N/A"))

    n = F.count(F.lit(1))
    totals = filtered.agg(
        n.alias("total_articles"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.avg("alphavantage_sentiment_score")).alias("avg_alphavantage_score"),
        F.max("published_at").alias("latest_article_time"))
    return totals.select("total_articles", "avg_alphavantage_score",
                         most_common("alphavantage_sentiment").alias("most_common_alphavantage_sentiment"),
                         most_common("finbert_sentiment").alias("most_common_finbert_sentiment"), "latest_article_time")


def model_provider_agreement(news: DataFrame) -> DataFrame:
    """Model label against provider band over all stored news, with the
    share of each provider band's rows."""
    both = news.where(F.col("finbert_sentiment").isNotNull() & F.col("alphavantage_sentiment").isNotNull())
    counts = both.groupBy("finbert_sentiment", "alphavantage_sentiment").agg(
        F.count(F.lit(1)).alias("n_articles"))
    per_band = F.sum("n_articles").over(Window.partitionBy("alphavantage_sentiment"))
    return counts.select("finbert_sentiment", "alphavantage_sentiment", "n_articles",
                         (F.col("n_articles") * 100.0 / per_band).alias("pct_of_provider"))


def daily_sentiment_by_symbol(news: DataFrame) -> DataFrame:
    """Per symbol and stored day: counts, mean provider score and model label counts."""
    rows = news.where(F.col("published_at").isNotNull())
    label = F.col("finbert_sentiment")
    return rows.groupBy("symbol", utc_date(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("alphavantage_sentiment_score").alias("avg_provider_score"),
        F.count_if(label == "positive").alias("n_positive"),
        F.count_if(label == "negative").alias("n_negative"),
        F.count_if(label == "neutral").alias("n_neutral"),
        F.count_if(label.isNull()).alias("n_unscored"))


def duplicate_articles(news: DataFrame) -> DataFrame:
    """Symbol and url pairs held by more than one row: rows, distinct ids,
    exact copies and the spread of the provider score."""
    keyed = news.where(F.col("url").isNotNull() & F.col("symbol").isNotNull())
    # Distinct rows are told apart by a digest of the whole row, so the
    # shuffle carries 32 bytes per version instead of the article text.
    # JSON keeps only milliseconds of a time, so the exact time is added.
    digest = F.sha2(F.to_json(F.struct(*NEWS_COLUMNS, F.unix_micros("published_at").alias("_micros"))), 256)
    versions = keyed.groupBy("symbol", "url", "news_id", "alphavantage_sentiment_score",
                             digest.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("symbol", "url")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count_distinct("news_id").alias("n_ids"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("n_exact"),
                 (F.max("alphavantage_sentiment_score") - F.min("alphavantage_sentiment_score"))
                 .alias("score_spread"))
            .where(F.col("n_rows") > 1))


def sentiment_vs_quote(news: DataFrame, daily: DataFrame, shift: int = 8) -> DataFrame:
    """Per quoted symbol and trading day: the day's last price, the previous
    quoted day's price and the change in percent, beside that day's article
    count and mean provider score (news days are taken before the stored
    wall-clock shift)."""
    w = Window.partitionBy("symbol").orderBy("timestamp")
    quotes = daily.select("symbol", "timestamp", "price", F.lag("price").over(w).alias("prev_price"))
    day = utc_date(F.col("published_at") - F.make_dt_interval(F.lit(0), F.lit(int(shift))))
    per_day = (news.where(F.col("published_at").isNotNull())
               .groupBy("symbol", day.alias("timestamp"))
               .agg(F.count(F.lit(1)).alias("n_articles"),
                    F.avg("alphavantage_sentiment_score").alias("avg_score")))
    change = F.when(F.col("prev_price").isNull() | (F.col("prev_price") == 0), F.lit(None).cast("double")) \
        .otherwise(F.try_divide(100 * (F.col("price") - F.col("prev_price")), F.col("prev_price")))
    return (quotes.join(per_day, ["symbol", "timestamp"], "left")
            .select("symbol", "timestamp", "price", "prev_price", change.alias("change_pct"),
                    F.coalesce("n_articles", F.lit(0)).cast("long").alias("n_articles"), "avg_score"))
