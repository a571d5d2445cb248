"""A message topic whose messages have positions, as a Parquet log.

Equal messages at different positions stay separate. A reader can start at any position and
knows from the table that it fills which positions are loaded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import enrich_sentiment
from ..operators.news import parse_news, rejects_from, rows_from
from ..operators.ranking import with_global_position
from ..sources.sinks import append_news, append_once, appended_keys

LOG = "position long, message_id string, publish_time timestamp, data binary"


def publish_log(messages: DataFrame, path: str) -> None:
    """Write messages to a new topic in the order of their publish time, at positions from 1.

    Messages of one time and id are ordered by a hash of their data, which keeps the sort keys short.
    """
    order = [F.col("publish_time"), F.col("message_id"), F.xxhash64("data")]
    with_global_position(messages, order, "position", kind="long").select("position", "message_id", "publish_time", "data").write.parquet(path)


def read_log(spark: SparkSession, path: str, start: int = 1, stop: int | None = None) -> DataFrame:
    """The topic's messages from position ``start`` to ``stop`` (included; by default the end)."""
    rows = spark.read.schema(LOG).parquet(path).where(F.col("position") >= start)
    return rows if stop is None else rows.where(F.col("position") <= stop)


def missing_ranges(spark: SparkSession, table: str, first: int, last: int) -> list[tuple[int, int]]:
    """The ranges of positions from ``first`` to ``last`` that :func:`load_news` has not appended to ``table``."""
    found = [re.fullmatch(r"positions-(\d+)-(\d+)", key) for key in appended_keys(spark, table)]
    missing, at = [], first
    for start, end in [*sorted((int(m[1]), int(m[2])) for m in found if m), (last + 1, last + 1)]:
        if at < start and at <= last:
            missing.append((at, min(start - 1, last)))
        at = max(at, end + 1)
    return missing


def load_news(spark: SparkSession, topic: str, news_table: str, rejects_path: str, make_scorer: Callable, start: int = 1,
              stop: int | None = None, batch_size: int = 10) -> None:
    """Append the scored news of a topic from ``start`` to ``stop``, without the positions that the table has.

    Each range that is missing is one append under the name of its positions. A run that breaks
    off is simply run again, with any range: an append that was cut short is completed, and no
    position is loaded twice. The same goes for the rejects in ``rejects_path``.
    """
    last = read_log(spark, topic, start, stop).agg(F.max("position")).first()[0] or 0
    rejects, news = (missing_ranges(spark, path, start, last) for path in (rejects_path, news_table))
    for first, end in sorted({*rejects, *news}):
        key, parsed = f"positions-{first:019d}-{end:019d}", parse_news(read_log(spark, topic, first, end)).persist()
        if (first, end) in rejects:
            append_once(rejects_from(parsed), rejects_path, key)
        if (first, end) in news:
            append_news(enrich_sentiment(rows_from(parsed), make_scorer, "description", batch_size), news_table, key)
        parsed.unpersist()
