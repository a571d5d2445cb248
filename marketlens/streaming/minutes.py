"""Scoring a news stream in as few calls as possible.

The articles of a minute are gathered across messages and micro-batches. Ten of them make a
call as soon as they are there; what is left when the minute is over makes a smaller one. The
waiting articles are the stream's state, which survives a restart.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..functions.sentiment import label_from_logits
from ..functions.time import truncate_utc
from ..operators.enrich import score_calls
from ..operators.news import news_elements, parse_news, rejects_from, to_news_rows
from ..sources.sinks import append_news, append_once, check_table
from .jobs import start_batches

CALL = "minute timestamp, call long, article string"

#: Beside the news table: the scoring calls made, and the messages that gave articles.
CALLS = "minute timestamp, call long, n_articles long"
MESSAGES = "minute timestamp, n_messages long"


def gather_calls(articles: DataFrame, size: int = 10) -> DataFrame:
    """Number the scoring calls of each minute: ``minute, call, article``.

    ``articles`` is a stream of ``minute`` and ``article`` (any text) with a watermark on
    ``publish_time``. A minute is over when the watermark has passed its end.
    """
    def gather(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, calls = state.get if state.exists else ("[]", 0)
        waiting = json.loads(waiting)
        if state.hasTimedOut:
            ready = len(waiting)
            state.remove()
        else:
            # Sorted, so that a repeated micro-batch makes the same calls.
            waiting = waiting + sorted(text for frame in frames for text in frame["article"])
            ready = len(waiting) // size * size
            state.update((json.dumps(waiting[ready:]), calls + ready // size))
            end = int(key[0].timestamp() * 1000) + 60_000
            state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))
        if ready:
            yield pd.DataFrame({"minute": key[0], "call": [calls + i // size for i in range(ready)], "article": waiting[:ready]})

    return articles.groupBy("minute").applyInPandasWithState(
        gather, CALL, "waiting string, calls long", "append", GroupStateTimeout.EventTimeTimeout)


def start_minute_scoring(spark: SparkSession, messages: DataFrame, news_table: str, side_outputs: str, checkpoint: str,
                         make_scorer: Callable, batch_size: int = 10, delay: str = "1 minute", available_now: bool = False,
                         interval: str = "10 seconds") -> list[StreamingQuery]:
    """Append scored news to an existing table, gathered by the minute of ``publish_time``.

    ``side_outputs`` gets the folders ``rejects``, ``calls`` and ``messages`` (see
    :func:`read_minutes`). Messages may be out of order by ``delay`` at most. A minute ends when
    later messages arrive, so a quiet topic needs a heartbeat: an empty array is a message
    without articles.
    """
    check_table(spark, news_table, schemas.NEWS)
    minute = truncate_utc(F.col("publish_time"), "minute").alias("minute")
    rows = to_news_rows(news_elements(messages.withWatermark("publish_time", delay)), extra=("publish_time",))
    # Times are kept as numbers, which JSON gives back exactly.
    rows = rows.select("publish_time", minute, F.to_json(F.struct(
        *[F.unix_micros(c).alias(c) if c == "published_at" else F.col(c) for c in schemas.NEWS_COLUMNS])).alias("article"))
    kept = ", ".join(f"{f.name} {'long' if f.name == 'published_at' else f.dataType.simpleString()}" for f in schemas.NEWS.fields)

    def score(batch: DataFrame, key: str) -> None:
        batch = batch.persist()
        scored = score_calls(batch, ["minute", "call"], make_scorer, F.get_json_object("article", "$.description"))
        label, confidence = label_from_logits("logits")
        news = scored.select(F.from_json("article", kept).alias("a"), label.alias("finbert_sentiment"), confidence.alias("finbert_score"))
        append_news(news.select(*[F.timestamp_micros("a.published_at").alias(c) if c == "published_at" else f"a.{c}"
                                  for c in schemas.NEWS_COLUMNS[:-2]], *schemas.NEWS_COLUMNS[-2:]), news_table, key)
        append_once(batch.groupBy("minute", "call").agg(F.count("*").alias("n_articles")), f"{side_outputs}/calls", key)
        batch.unpersist()

    def count(batch: DataFrame, key: str) -> None:
        # Repeated messages share their identifier, so each row gets a number of its own.
        parsed = parse_news(batch.withColumn("message_id", F.struct(F.monotonically_increasing_id().alias("row"), "message_id"))).persist()
        append_once(rejects_from(parsed).withColumn("message_id", F.col("message_id.message_id")), f"{side_outputs}/rejects", key)
        good = parsed.where(F.col("position").isNotNull() & F.col("element_reason").isNull())
        append_once(good.groupBy(minute).agg(F.count_distinct("message_id.row").alias("n_messages")), f"{side_outputs}/messages", key)
        parsed.unpersist()

    return [start_batches(gather_calls(rows, batch_size), score, os.path.join(checkpoint, "scored"), "minute-scoring", available_now, interval),
            start_batches(messages, count, os.path.join(checkpoint, "counted"), "minute-messages", available_now, interval)]


def read_minutes(spark: SparkSession, side_outputs: str) -> DataFrame:
    """``minute, n_messages, n_articles, n_calls`` of :func:`start_minute_scoring`, for minutes with scored articles."""
    calls = spark.read.schema(CALLS).parquet(f"{side_outputs}/calls").groupBy("minute").agg(
        F.sum("n_articles").alias("n_articles"), F.count("*").alias("n_calls"))
    messages = spark.read.schema(MESSAGES).parquet(f"{side_outputs}/messages").groupBy("minute").agg(F.sum("n_messages").alias("n_messages"))
    return messages.join(calls, "minute").select("minute", "n_messages", "n_articles", "n_calls")
