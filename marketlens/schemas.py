"""Explicit schemas for every boundary: landed inputs, payloads and tables.

Nothing is inferred. Payload fields that may hold either a JSON number or a
string are declared as strings and cast afterwards, so that a quoted number
and a bare one parse the same way.
"""

from pyspark.sql import types as T

#: A landed broker message (both the kline and the news topic).
MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

#: The kline keys the tick parser reads: seven that a tick needs and the quote
#: volume ``q``. Only lower-case names are declared because the payload also
#: carries upper-case keys (``T`` is the close time) and field matching is
#: case-sensitive. ``s`` is a VARIANT, which tells text from other JSON types.
KLINE_PAYLOAD_DDL = (
    "k STRUCT<t: STRING, s: VARIANT, o: STRING, c: STRING, h: STRING, "
    "l: STRING, v: STRING, q: STRING>, _corrupt STRING"
)

TICK = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

#: The stored five-minute bars table.
BARS = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("window_start", T.TimestampType(), False),
    T.StructField("window_end", T.TimestampType(), False),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("avg_close", T.DoubleType()),
    T.StructField("max_high", T.DoubleType()),
    T.StructField("min_low", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])
BARS_REQUIRED = ("symbol", "window_start", "window_end")

#: Bars that closed far from the symbol's previous one.
ALERTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
])

ROLLUP = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
])

#: The stored news table.
NEWS = T.StructType([
    T.StructField("news_id", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("alphavantage_sentiment", T.StringType()),
    T.StructField("alphavantage_sentiment_score", T.DoubleType()),
    T.StructField("finbert_sentiment", T.StringType()),
    T.StructField("finbert_score", T.DoubleType()),
])
NEWS_REQUIRED = ("news_id", "symbol")
NEWS_COLUMNS = [f.name for f in NEWS.fields]

#: One flattened article as the news producer publishes it.
NEWS_RECORD_FIELDS = ("symbol", "headline", "url", "title", "summary", "source",
                      "time_published", "sentiment", "sentiment_score", "fetched_at")

FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("time_from", T.StringType()),
    T.StructField("time_to", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

QUOTE_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUOTE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("timestamp", T.DateType()),
])

#: The fields of a message on the stock topic, and the columns of the table it fills.
STOCK = T.StructType(QUOTE.fields[1:])

#: When each stored article was fetched.
NEWS_FETCH = T.StructType([
    T.StructField("news_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

#: What each micro-batch of an ingest branch read and rejected, and how old its newest message was.
BATCH_LOG = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_rejects", T.LongType()),
    T.StructField("newest_message", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
])

QUOTE_REQUIRED = ("response_id", "symbol", "timestamp")

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

#: The part of a provider response body the jobs read. Scores and
#: relevances are strings in the payload; a JSON number also parses, as its text. A ticker
#: must be a JSON string, and VARIANT tells those from numbers.
FEED_ARTICLE_DDL = (
    "STRUCT<title: STRING, url: STRING, time_published: STRING, summary: STRING, source: STRING, "
    "overall_sentiment_score: STRING, overall_sentiment_label: STRING, "
    "ticker_sentiment: ARRAY<STRUCT<ticker: VARIANT, relevance_score: STRING, ticker_sentiment_score: STRING>>>"
)
FEED_BODY_DDL = f"feed ARRAY<{FEED_ARTICLE_DDL}>, _corrupt STRING"

#: The quote fields of a quote response body; names are quoted as written. They must
#: be JSON strings, and VARIANT tells those from bare numbers.
QUOTE_BODY_DDL = (
    "`Global Quote` STRUCT<`05. price`: VARIANT, `06. volume`: VARIANT, "
    "`07. latest trading day`: VARIANT>, _corrupt STRING"
)
