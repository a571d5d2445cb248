"""Continuous ingest jobs.

``start_bar_stream``, ``start_news_stream`` and ``start_ingest`` read any stream of landed
messages (``message_id, publish_time, data``) and append to the same tables as batch jobs,
with a checkpoint per query and a rejects side output. Restarting a query from its
checkpoint resumes where it stopped. A micro-batch that was written but not yet recorded
then runs again and adds nothing, so its rows land exactly once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..operators import klines
from ..operators.bars import ohlcv_bars
from ..operators.candles import BARS as PARTIAL_BARS
from ..operators.candles import corrected_bars, partial_bars
from ..operators.enrich import enrich_sentiment
from ..operators.klines import classify_klines, ticks_from
from ..operators.news import parse_news, rejects_from, rows_from
from ..sources.sinks import append_bars, append_news, append_once, check_table
from ..sources.tables import read_stream_table


def on_time(ticks: DataFrame, lateness: str, duration: str = "5 minutes") -> DataFrame:
    """The ticks published by ``lateness`` after their window's end.

    Unlike a watermark, which moves between micro-batches only, this doesn't depend on how
    the input is divided. ``ticks`` also hold ``publish_time``.
    """
    return ticks.where(F.col("publish_time") <= F.window("event_time", duration).end + F.expr(f"interval {lateness}"))


def bar_stream(messages: DataFrame, delay: str = "7 hours", duration: str = "5 minutes",
               shift: int = 8, lateness: str | None = None) -> DataFrame:
    """Bars from a message stream (append mode: each window once, after the watermark
    passes its end). Ticks later than ``delay`` behind the newest tick are dropped, and
    with ``lateness`` all that were published later than this after their window's end."""
    ticks = ticks_from(classify_klines(messages), "publish_time")
    ticks = (on_time(ticks, lateness, duration) if lateness else ticks).withWatermark("event_time", delay)
    return ohlcv_bars(ticks, duration, shift)


def start_batches(df: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, name: str, available_now: bool,
                  interval: str = "60 seconds") -> StreamingQuery:
    """Call ``write(rows, key)`` for each micro-batch.

    A micro-batch that is repeated after a failure has the same key, made of the identity that
    Spark keeps in the checkpoint and the batch's number. ``available_now`` drains what has
    landed and stops (backfill), otherwise a micro-batch runs every ``interval``.
    """
    @cache
    def identity() -> str:
        return json.loads(df.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]

    def run(rows: DataFrame, number: int) -> None:
        write(rows, f"{identity()}-{number:09d}")

    writer = df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _log_batch(figures: DataFrame, branch: str, key: str, log_path: str) -> None:
    """``figures`` is one row: n_messages, n_rejects, newest_message."""
    append_once(figures.select(
        F.lit(branch).alias("branch"), F.lit(key).alias("batch"), "n_messages", "n_rejects", "newest_message",
        F.current_timestamp().alias("stored_at")), log_path, key)


def _store_kline_rejects(batch: DataFrame, rejects_path: str, key: str) -> DataFrame:
    """Append the rejects of a micro-batch; its figures for the log.

    They are counted while the rejects are written, so the messages are read once. If an
    earlier attempt has written the rejects, the figures are computed when they are used.
    """
    read = F.count("*").alias("n_messages"), F.max(F.unix_micros("publish_time")).alias("newest")
    rejected = F.count("*").alias("n_rejects")
    on_reading, on_writing = Observation(), Observation()
    rejects = klines.kline_rejects(batch.observe(on_reading, *read)).observe(on_writing, rejected)
    if append_once(rejects, rejects_path, key):
        counted = on_reading.get | on_writing.get
        figures = batch.sparkSession.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counted.items()])
    else:
        figures = batch.agg(*read).crossJoin(klines.kline_rejects(batch).agg(rejected))
    return figures.withColumn("newest_message", F.timestamp_micros("newest"))


def _messages(spark: SparkSession, source, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """A landing folder of Parquet messages, or any streaming frame of
    ``message_id, publish_time, data`` (for example ``from_kafka(...)``)."""
    if isinstance(source, DataFrame):
        return source
    return read_stream_table(spark, source, table, max_files_per_trigger)


def start_bar_stream(spark: SparkSession, source, bars_table: str, rejects_path: str,
                     checkpoint: str, delay: str = "7 hours", max_files_per_trigger: int | None = None,
                     available_now: bool = False, interval: str = "60 seconds",
                     lateness: str | None = None, log_path: str | None = None) -> list[StreamingQuery]:
    """Start the bar stream over kline messages (a landing folder or a
    streaming frame). The bars table must exist with the nine-column schema.
    ``log_path`` gets a row for each micro-batch of messages (``schemas.BATCH_LOG``)."""
    check_table(spark, bars_table, schemas.BARS)
    messages = _messages(spark, source, "kline_messages", max_files_per_trigger)

    def keep_rejects(batch: DataFrame, key: str) -> None:
        figures = _store_kline_rejects(batch, rejects_path, key)
        if log_path:
            _log_batch(figures, "bars", key, log_path)

    return [start_batches(bar_stream(messages, delay, lateness=lateness), lambda bars, key: append_bars(bars, bars_table, key),
                   os.path.join(checkpoint, "bars"), "bars", available_now, interval),
            start_batches(messages, keep_rejects, os.path.join(checkpoint, "kline_rejects"), "kline_rejects", available_now, interval)]


def start_corrected_bar_stream(spark: SparkSession, source, bars_table: str, rejects_path: str, checkpoint: str, grace: int = 10,
                               max_files_per_trigger: int | None = None, available_now: bool = False,
                               interval: str = "10 seconds", log_path: str | None = None) -> list[StreamingQuery]:
    """Start a bar stream that corrects its bars when late ticks arrive, however late, instead of dropping these.

    Each micro-batch is parsed once and adds the partial state of its ticks to ``bars_table``,
    from which :func:`read_corrected_bars` gives every bar once. No open windows are kept in memory,
    and no old message is read again. ``grace`` is the number of seconds after a window's end
    from which a tick counts as late.
    """
    def store(batch: DataFrame, key: str) -> None:
        parsed = classify_klines(batch).persist()
        append_once(partial_bars(ticks_from(parsed, "publish_time"), grace), bars_table, key, partition_by="day")
        append_once(klines.rejects_from(parsed), rejects_path, key)
        if log_path:
            _log_batch(parsed.agg(F.count("*").alias("n_messages"), F.count("reject_reason").alias("n_rejects"),
                                  F.max("publish_time").alias("newest_message")), "bars", key, log_path)
        parsed.unpersist()

    messages = _messages(spark, source, "kline_messages", max_files_per_trigger)
    return [start_batches(messages, store, os.path.join(checkpoint, "corrected-bars"), "corrected-bars", available_now, interval)]


def read_corrected_bars(spark: SparkSession, bars_table: str, ended_by: Column | None = None) -> DataFrame:
    """The bars of :func:`start_corrected_bar_stream` with ``n_late``, each once, as corrected so far.

    With ``ended_by`` (a stored time), only those whose window has ended by then.
    """
    return corrected_bars(spark.read.schema(PARTIAL_BARS).parquet(bars_table), ended_by)


def start_news_stream(spark: SparkSession, source, news_table: str, rejects_path: str,
                      checkpoint: str, make_scorer: Callable, batch_size: int = 10,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = False, interval: str = "60 seconds", log_path: str | None = None,
                      after_batch: Callable[[str], None] | None = None) -> list[StreamingQuery]:
    """Start the news stream over news messages (a landing folder or a
    streaming frame). The news table must exist with the eleven-column schema.

    Each micro-batch is parsed once for its rows and its rejects. ``log_path`` gets a row for
    each (``schemas.BATCH_LOG``). ``after_batch`` is called with the micro-batch's key when all of
    it is stored, before Spark records the progress; what it raises stops the stream.
    """
    check_table(spark, news_table, schemas.NEWS)

    def store(batch: DataFrame, key: str) -> None:
        parsed = parse_news(batch).persist()
        append_news(enrich_sentiment(rows_from(parsed), make_scorer, "description", batch_size), news_table, key)
        append_once(rejects_from(parsed), rejects_path, key)
        if log_path:
            # Every message has one row that is its first element or has no position.
            _log_batch(parsed.agg(F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_messages"),
                                  F.count(F.coalesce("message_reason", "element_reason")).alias("n_rejects"),
                                  F.max("publish_time").alias("newest_message")), "news", key, log_path)
        parsed.unpersist()
        if after_batch:
            after_batch(key)

    messages = _messages(spark, source, "news_messages", max_files_per_trigger)
    return [start_batches(messages, store, os.path.join(checkpoint, "news"), "news", available_now, interval)]


def start_quote_stream(spark: SparkSession, messages: DataFrame, quotes_table: str, rejects_path: str, checkpoint: str,
                       available_now: bool = False, interval: str = "60 seconds") -> list[StreamingQuery]:
    """Append the quotes of the stock topic (``schemas.STOCK`` as JSON objects) to an existing table.

    Messages of any other form go to ``rejects_path``.
    """
    check_table(spark, quotes_table, schemas.STOCK)

    def store(batch: DataFrame, key: str) -> None:
        text = F.col("data").cast("string")
        parsed = batch.select("message_id", "publish_time", F.from_json(text, schemas.STOCK).alias("q")).persist()
        whole = F.col("q").isNotNull()
        for name in schemas.STOCK.names:
            whole = whole & F.col(f"q.{name}").isNotNull()
        append_once(parsed.where(whole).select("q.*"), quotes_table, key)
        append_once(parsed.where(~whole).select("message_id", "publish_time", F.lit("not_quote").alias("reason")),
                    rejects_path, key)
        parsed.unpersist()

    return [start_batches(messages, store, os.path.join(checkpoint, "quotes"), "quotes", available_now, interval)]


def price_alerts(bars: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Bars that close more than ``threshold`` percent from their symbol's previous bar.

    ``bars`` is a stream in which a symbol's windows never go back in time from one micro-batch
    to the next, as the bar stream writes them. The state is one closing price per symbol.
    """
    def compare(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values("window_start")
        rows["previous_close"] = rows["close_price"].shift()
        if state.exists:
            rows.iloc[0, rows.columns.get_loc("previous_close")] = state.get[0]
        state.update((float(rows["close_price"].iloc[-1]),))
        rows = rows[rows["previous_close"].notna() & (rows["previous_close"] != 0)]
        change = 100 * (rows["close_price"] - rows["previous_close"]) / rows["previous_close"]
        far = rows.assign(change_pct=change)[change.abs() > threshold]
        if len(far):
            yield far

    return bars.select("symbol", "window_start", "close_price").groupBy("symbol").applyInPandasWithState(
        compare, schemas.ALERTS, "close double", "append", GroupStateTimeout.NoTimeout)


def start_alert_stream(spark: SparkSession, bars_table: str, alerts_table: str, checkpoint: str, threshold: float = 0.5,
                       available_now: bool = False, interval: str = "60 seconds") -> list[StreamingQuery]:
    """Append alerts on the bars that arrive in ``bars_table`` to an existing alerts table.

    Every micro-batch takes all bars written since the last one, so none overtakes another.
    """
    check_table(spark, alerts_table, schemas.ALERTS)
    bars = spark.readStream.schema(schemas.BARS).parquet(bars_table)
    return [start_batches(price_alerts(bars, threshold), lambda alerts, key: append_once(alerts, alerts_table, key),
                   checkpoint, "alerts", available_now, interval)]


def start_ingest(spark: SparkSession, config: dict) -> list[StreamingQuery]:
    """Start both branches as one ingest application.

    ``config`` keys: ``kline_source``, ``news_source``, ``bars_table``,
    ``news_table``, ``rejects_root``, ``checkpoint_root``, ``make_scorer`` and
    optionally ``delay``, ``batch_size``, ``available_now``, ``interval``,
    ``max_files_per_trigger``.
    """
    ckpt, rej = config["checkpoint_root"], config["rejects_root"]
    opts = {"max_files_per_trigger": config.get("max_files_per_trigger"),
            "available_now": config.get("available_now", False),
            "interval": config.get("interval", "60 seconds")}
    return (start_bar_stream(spark, config["kline_source"], config["bars_table"],
                             os.path.join(rej, "kline"), os.path.join(ckpt, "klines"),
                             config.get("delay", "7 hours"), **opts)
            + start_news_stream(spark, config["news_source"], config["news_table"],
                                os.path.join(rej, "news"), os.path.join(ckpt, "news"),
                                config["make_scorer"], config.get("batch_size", 10), **opts))
