"""Whole paths through a text topic: publish, read back as a stream, append to a table.

Each path has a folder with the topic, the stream's checkpoint, the table and the rejects, by
default a new one. A path that was stopped goes on where it was when started again with the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.feed import feed_rejects, publish_feed_messages
from ..operators.quotes import classify_quotes, quotes_from, rejects_from
from ..operators.scorers import letter_count_scorer
from ..session import run_folder
from ..sources.messages import read_topic, write_messages
from ..sources.sinks import create_table, read_stored, write_once
from ..sources.tables import read_table
from ..streaming.jobs import start_news_stream, start_quote_stream
from .ingest import FEED_TO_NEWS_ROWS_SQL, PARSE_QUOTES_SQL
from .scoring import STAND_IN_LABELS, UNSCORED_COLUMNS


def feed_topic_to_news_table(spark: SparkSession, base_dir: str, make_scorer: Callable = letter_count_scorer,
                             folder: str | None = None) -> DataFrame:
    """Archived provider responses through the news topic into a scored news table.

    Returns the table's rows once the whole topic is read.
    """
    out = folder or run_folder(spark, "news-topic")
    responses = read_table(spark, base_dir, "feed_responses", cpu_bound=True)
    write_once(spark, f"{out}/news", lambda path: create_table(spark, path, schemas.NEWS))
    write_once(spark, f"{out}/topic", lambda path: write_messages(publish_feed_messages(responses), path))
    write_once(spark, f"{out}/unpublished", feed_rejects(responses).write.parquet)
    for query in start_news_stream(spark, read_topic(spark, f"{out}/topic"), f"{out}/news", f"{out}/rejects",
                                   f"{out}/checkpoint", make_scorer, available_now=True):
        query.awaitTermination()
    return read_stored(spark, f"{out}/news", schemas.NEWS)


def quote_topic_to_table(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Usable quote responses through the stock topic into a quotes table.

    Returns the table's rows once the whole topic is read; other responses are kept as rejects.
    """
    out = folder or run_folder(spark, "stock-topic")
    responses = classify_quotes(read_table(spark, base_dir, "quote_responses", cpu_bound=True))
    write_once(spark, f"{out}/parsed", responses.write.parquet)
    parsed = spark.read.schema(responses.schema).parquet(f"{out}/parsed")
    message = F.to_json(F.struct(*schemas.STOCK.names), {"ignoreNullFields": "false"})
    write_once(spark, f"{out}/quotes", lambda path: create_table(spark, path, schemas.STOCK))
    write_once(spark, f"{out}/unpublished", rejects_from(parsed).write.parquet)
    write_once(spark, f"{out}/topic", lambda path: write_messages(quotes_from(parsed).select(message.alias("message")), path))
    for query in start_quote_stream(spark, read_topic(spark, f"{out}/topic"), f"{out}/quotes", f"{out}/rejects",
                                    f"{out}/checkpoint", available_now=True):
        query.awaitTermination()
    return read_stored(spark, f"{out}/quotes", schemas.STOCK)


# DuckDB statements of the same results ------------------------------------

FEED_TOPIC_TO_NEWS_TABLE_SQL = (f"WITH scored_input AS ({FEED_TO_NEWS_ROWS_SQL})" + STAND_IN_LABELS
                                + f"SELECT {UNSCORED_COLUMNS}, label AS finbert_sentiment, score AS finbert_score FROM lab")

QUOTE_TOPIC_TO_TABLE_SQL = "SELECT symbol, price, volume, timestamp FROM (" + PARSE_QUOTES_SQL + ")"
