"""Streams that survive failures: shared tables, late corrections, gathered scoring calls, supervision and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.jobs import topic_log, views
from marketlens.operators.bars import ohlcv_bars
from marketlens.operators.enrich import calls_within, enrich_sentiment
from marketlens.operators.klines import parse_klines
from marketlens.operators.news import news_rows
from marketlens.operators.scorers import letter_count_scorer
from marketlens.sources import sinks
from marketlens.streaming import jobs as sj
from marketlens.streaming.minutes import read_minutes, start_minute_scoring
from marketlens.streaming.supervision import read_batch_log, supervise

START = dt.datetime(2024, 1, 1)


def news(number, seconds, articles=1, text="a note"):
    """A message made up for the test, published ``seconds`` after the start."""
    rows = [{"symbol": "AAA", "url": f"u{number}-{i}", "title": "t", "summary": text, "source": "s", "sentiment": "Neutral",
             "time_published": "20240101T010203", "sentiment_score": 0.1, "fetched_at": "20240101T0200"} for i in range(articles)]
    return (f"n{number}", START + dt.timedelta(seconds=seconds), json.dumps(rows).encode())


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, name="news_messages"):
    return sj.read_stream_table(spark, folder, name, 1)


def test_append_is_made_once_and_completed(spark, scratch_dir, monkeypatch):
    table, rows = os.path.join(scratch_dir, "table"), spark.range(10, numPartitions=5)
    rows.limit(0).write.parquet(table)
    moved = sinks._move_into_table
    monkeypatch.setattr(sinks, "_move_into_table", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up crash before the move")))
    with pytest.raises(RuntimeError):
        sinks.append_once(rows, table, "load 1")
    assert spark.read.parquet(table).count() == 0
    monkeypatch.setattr(sinks, "_move_into_table", moved)
    # Files that a crash left behind are moved, whoever comes first.
    assert sinks.appended_keys(spark, table) == ["load 1"]
    sinks.append_once(rows, table, "load 1")
    sinks.append_once(rows.withColumn("day", F.col("id") % 2), os.path.join(scratch_dir, "days"), "a", partition_by="day")
    sinks.append_once(rows, table, "load-2")
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == sorted(2 * list(range(10)))
    assert spark.read.parquet(os.path.join(scratch_dir, "days")).where("day = 1").count() == 5


def test_stored_and_streamed_news_after_a_crash(spark, scratch_dir):
    table, landing = os.path.join(scratch_dir, "news_articles.parquet"), os.path.join(scratch_dir, "in")
    messages = [news(i, i, articles=3) for i in range(6)]
    for part in (messages[:3], messages[3:]):
        land(spark, landing, part)
    batch = enrich_sentiment(news_rows(spark.createDataFrame(messages, schemas.MESSAGE)), letter_count_scorer)
    sinks.create_table(spark, table, schemas.NEWS)
    sinks.append_news(batch.limit(5), table)
    seen, log = [], os.path.join(scratch_dir, "log")

    def crash_once(key):
        seen.append(spark.read.parquet(table).count())
        if len(seen) == 1:
            raise RuntimeError("made-up crash before the progress is recorded")

    def start():
        return sj.start_news_stream(spark, landing, table, os.path.join(scratch_dir, "rejects"), os.path.join(scratch_dir, "ckpt"),
                                    letter_count_scorer, max_files_per_trigger=1, available_now=True, log_path=log, after_batch=crash_once)

    assert supervise({"news": start}, pause=0.1) == {"news": 1}
    # The first micro-batch runs twice and adds its nine rows once.
    assert seen == [14, 14, 23]
    assert views.daily_sentiment_by_symbol(spark, scratch_dir).first()["n_articles"] == 23
    assert read_batch_log(spark, log).agg(F.count("*"), F.sum("n_messages"), F.sum("n_rejects"), F.count("lag")).first()[:] == (2, 6, 0, 2)


def _counted(spark, messages):
    """A stream of messages, and how many of them were read so far, by all readers together."""
    n_read = spark.sparkContext.accumulator(0)

    def count(data):
        n_read.add(1)
        return data

    return messages.withColumn("data", F.udf(count, "binary")("data")), n_read


def _log(spark, path):
    return [tuple(r) for r in read_batch_log(spark, path).orderBy("newest_message").select("branch", "n_messages", "n_rejects", "newest_message").collect()]


def test_news_log_needs_no_second_reading(spark, scratch_dir):
    landing, table, rejects, ckpt, log = (os.path.join(scratch_dir, name) for name in ("in", "news", "rejects", "ckpt", "log"))
    # Made up for the test: two articles, none, an array with a number, a broken text, bytes that aren't text.
    odd = [b"[]", b"[1]", b"[", b"\xff"]
    land(spark, landing, [news(0, 0, articles=2), *[(f"odd{i}", START + dt.timedelta(seconds=i), data) for i, data in enumerate(odd, 1)]])
    land(spark, landing, [("empty", START + dt.timedelta(seconds=9), b"[]")] * 2)
    sinks.create_table(spark, table, schemas.NEWS)
    messages, n_read = _counted(spark, stream(spark, landing))
    for query in sj.start_news_stream(spark, messages, table, rejects, ckpt, letter_count_scorer, available_now=True, log_path=log):
        query.awaitTermination()
    assert _log(spark, log) == [("news", 5, 3, START + dt.timedelta(seconds=4)), ("news", 2, 0, START + dt.timedelta(seconds=9))]
    assert (spark.read.parquet(table).count(), spark.read.parquet(rejects).count(), n_read.value) == (2, 3, 7)


def test_kline_log_needs_no_second_reading(spark, scratch_dir, monkeypatch):
    landing, table, rejects, ckpt, log = (os.path.join(scratch_dir, name) for name in ("in", "bars", "rejects", "ckpt", "log"))
    # Made up for the test: a tick, and texts that are none.
    tick = b'{"k": {"t": 1704067200000, "s": "A", "o": "1", "c": "1", "h": "1", "l": "1", "v": "1"}}'
    land(spark, landing, [(f"m{i}", START + dt.timedelta(seconds=i), data) for i, data in enumerate([tick, tick, b"{}", b"["])])
    sinks.create_table(spark, table, schemas.BARS)
    messages, n_read = _counted(spark, stream(spark, landing, "kline_messages"))

    def start():
        return sj.start_bar_stream(spark, messages, table, rejects, ckpt, available_now=True, log_path=log)

    write, crashes = sj._log_batch, [RuntimeError("made-up crash between the rejects and their log")]
    monkeypatch.setattr(sj, "_log_batch", lambda *batch: (_ for _ in ()).throw(crashes.pop()) if crashes else write(*batch))
    assert supervise({"bars": start}, pause=0.1) == {"bars": 1}
    expected = [("bars", 4, 2, START + dt.timedelta(seconds=3))]
    assert (_log(spark, log), spark.read.parquet(rejects).count()) == (expected, 2)

    before = n_read.value
    rejects, ckpt, log = (f"{path}-again" for path in (rejects, ckpt, log))
    for query in start():
        query.awaitTermination()
    # Once for the bars and once for the rejects.
    assert (_log(spark, log), n_read.value - before) == (expected, 8)


def test_stream_identity_is_read_once(spark, scratch_dir, monkeypatch):
    landing, keys, reads = os.path.join(scratch_dir, "in"), [], []
    for i in range(3):
        land(spark, landing, [news(i, i)])
    monkeypatch.setattr(sj, "json", SimpleNamespace(loads=lambda text: reads.append(text) or json.loads(text)))
    sj.start_batches(stream(spark, landing), lambda rows, key: keys.append(key), os.path.join(scratch_dir, "ckpt"), "keys", True).awaitTermination()
    identity = json.loads(reads[0])["id"]
    assert (keys, len(reads)) == ([f"{identity}-{i:09d}" for i in range(3)], 1)


def test_supervision_gives_up(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "in")
    land(spark, landing, [news(1, 1)])

    def fail(rows, key):
        raise ValueError("made-up failure")

    def start():
        return [sj.start_batches(stream(spark, landing), fail, os.path.join(scratch_dir, "ckpt"), "failing", False)]

    with pytest.raises(Exception, match="made-up failure"):
        supervise({"failing": start}, restarts=1, pause=0.1)
    assert not [q for q in spark.streams.active if q.name == "failing"]


def test_late_ticks_correct_their_own_bar(spark, scratch_dir):
    def tick(number, second, published, price):
        payload = {"k": {"t": 1704067200000 + second * 1000, "s": "AAA", "o": price, "c": price, "h": price, "l": price, "v": "1"}}
        return (f"k{number}", START + dt.timedelta(seconds=published), json.dumps(payload).encode())

    landing, table = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "bars")
    loads = [[tick(1, 10, 11, "5"), tick(2, 290, 311, "6"), tick(3, 310, 312, "7")],
             [tick(4, 5, 90_000, "4"), ("bad", START, b"{")], [tick(5, 299, 90_001, "9")]]
    seen = []
    for rows in loads:
        land(spark, landing, rows)
        for query in sj.start_corrected_bar_stream(spark, landing, table, os.path.join(scratch_dir, "rejects"),
                                                   os.path.join(scratch_dir, "ckpt"), available_now=True):
            query.awaitTermination()
        seen.append([tuple(r)[3:] for r in sj.read_corrected_bars(spark, table).orderBy("window_start").collect()])
    other = (7.0, 7.0, 7.0, 7.0, 7.0, 1.0, 0)
    assert seen == [[(5.0, 6.0, 5.5, 6.0, 5.0, 2.0, 1), other], [(4.0, 6.0, 5.0, 6.0, 4.0, 3.0, 2), other],
                    [(4.0, 9.0, 6.0, 9.0, 4.0, 4.0, 3), other]]
    ended = F.lit(START + dt.timedelta(hours=8, minutes=5))
    assert sj.read_corrected_bars(spark, table, ended).count() == 1
    batch = ohlcv_bars(parse_klines(spark.createDataFrame(sum(loads, []), schemas.MESSAGE)))
    assert sorted(batch.collect()) == sorted(sj.read_corrected_bars(spark, table).drop("n_late").collect())


def test_articles_of_a_minute_share_calls(spark, scratch_dir):
    """25 messages of one article take three calls, also when the stream restarts amid the minute."""
    calls_seen, landing, table, side = [], *(os.path.join(scratch_dir, n) for n in ("in", "news", "side"))
    messages = [news(i, 2 * i) for i in range(25)] + [news(30, 61, articles=11), ("bad", START, b"{}"), news(30, 61, articles=11)]
    sinks.create_table(spark, table, schemas.NEWS)
    for part in (messages[:7], messages[7:16], messages[16:], [("beat", START + dt.timedelta(hours=1), b"[]")]):
        land(spark, landing, part)
        for query in start_minute_scoring(spark, stream(spark, landing), table, side, os.path.join(scratch_dir, "ckpt"),
                                          letter_count_scorer, available_now=True):
            query.awaitTermination()
        calls_seen.append(spark.read.parquet(f"{side}/calls").count())
    minutes = read_minutes(spark, side).orderBy("minute").collect()
    assert [tuple(r)[1:] for r in minutes] == [(25, 25, 3), (2, 22, 3)]
    assert calls_seen == [0, 1, 4, 6]
    batch = enrich_sentiment(news_rows(spark.createDataFrame(messages, schemas.MESSAGE)), letter_count_scorer)
    assert sorted(sinks.read_stored(spark, table, schemas.NEWS).collect()) == sorted(batch.collect())
    assert [r["reason"] for r in spark.read.parquet(f"{side}/rejects").collect()] == ["not_array"]


def test_calls_that_hang_are_given_up():
    def score(texts):
        if texts[0] == "hang":
            threading.Event().wait()
        if texts[0] == "fail":
            raise ValueError("made-up failure")
        return [[1, 2, 3]] * len(texts)

    start = time.monotonic()
    replies = calls_within(score, [["a", "b"], ["hang"], ["fail"], ["hang"], ["c"]], limit=0.3, at_once=2)
    assert replies == [[[1.0, 2.0, 3.0]] * 2, None, None, None, [[1.0, 2.0, 3.0]]]
    assert time.monotonic() - start < 5
    assert calls_within(score, [], 1, 2) == []


def test_replay_adds_only_what_is_missing(spark, scratch_dir):
    topic, table, rejects = (os.path.join(scratch_dir, n) for n in ("topic", "news", "rejects"))
    messages = [news(i, i, articles=i % 3) for i in range(9)] + [news(4, 4, articles=1)] * 2 + [("bad", START, b"{}")]
    topic_log.publish_log(spark.createDataFrame(messages, schemas.MESSAGE), topic)
    sinks.create_table(spark, table, schemas.NEWS)
    whole = sorted(enrich_sentiment(news_rows(spark.createDataFrame(messages, schemas.MESSAGE)), letter_count_scorer).collect())
    for start, stop in ((4, 6), (9, 9), (2, 8), (1, None), (1, None)):
        topic_log.load_news(spark, topic, table, rejects, letter_count_scorer, start, stop)
        positions = topic_log.missing_ranges(spark, table, 1, 12)
    assert positions == [] and topic_log.missing_ranges(spark, table, 1, 20) == [(13, 20)]
    assert sorted(sinks.read_stored(spark, table, schemas.NEWS).collect()) == whole
    assert spark.read.parquet(rejects).count() == 1


def test_long_messages_stay_off_the_driver(scratch_dir):
    """A session whose driver accepts 1 MB of results publishes 20 MB of messages, which are made up for the test."""
    job = f"""
from pyspark.sql import functions as F
from marketlens.jobs.topic_log import publish_log, read_log
from marketlens.session import build_session

spark = build_session("local[2]", conf={{
    "spark.driver.maxResultSize": "1m", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
    "spark.checkpoint.dir": "{scratch_dir}/checkpoints", "spark.sql.warehouse.dir": "{scratch_dir}/warehouse"}})
text = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 100_000))
messages = spark.range(200).select(F.lit("same").alias("message_id"), F.timestamp_seconds(F.col("id") % 50).alias("publish_time"),
                                   text.cast("binary").alias("data"))
publish_log(messages, "{scratch_dir}/topic")
rows = read_log(spark, "{scratch_dir}/topic").select("position", F.unix_timestamp("publish_time"), F.sha2("data", 256)).collect()
assert [(position, time) for position, time, _ in sorted(rows)] == [(i + 1, i // 4) for i in range(200)]
assert len({{data for _, _, data in rows}}) == 200
"""
    run = subprocess.run([sys.executable, "-c", job], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)},
                         capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-3000:]
